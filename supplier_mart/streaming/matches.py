"""Dropped file lines matched with changes of their order while both feeds run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from supplier_mart.functions.measures import trimmed_upper
from supplier_mart.streaming.silence import EPOCH


def _moment(column: str) -> Column:
    """A time without time zone as an instant, which watermarks need."""
    return F.timestamp_micros(F.expr(f"timestampdiff(MICROSECOND, {EPOCH}, {column})"))


def match_lines(lines: DataFrame, changes: DataFrame, hours: int = 168,
                lateness: str = "1 day") -> DataFrame:
    """Pairs of a line and a change of its order that arrived at most ``hours`` apart.

    ``lines`` are typed file lines with their file's first ``arrived_at``.  Both
    streams come in order of arrival, up to ``lateness``.  The slower stream
    sets the watermark, so one may be read far ahead of the other: its rows wait
    until nothing can match them any more, and are then forgotten.  A line or
    change that is delivered again adds nothing.
    """
    lines = (lines.select("file_name", "line_no", "l_orderkey", "l_linenumber", "arrived_at",
                          _moment("arrived_at").alias("line_moment"))
             .withWatermark("line_moment", lateness)
             .dropDuplicates(["file_name", "line_no", "line_moment"]))
    changes = (changes.select("o_orderkey", "change_id", trimmed_upper("change_op").alias("change_op"),
                              "ingested_at", _moment("ingested_at").alias("change_moment"))
               .withWatermark("change_moment", lateness)
               .dropDuplicates(["change_id", "change_moment"]))
    near = F.expr(f"l_orderkey = o_orderkey "
                  f"AND line_moment >= change_moment - INTERVAL {int(hours)} HOURS "
                  f"AND line_moment <= change_moment + INTERVAL {int(hours)} HOURS")
    return lines.join(changes, near).select(
        "file_name", "line_no", "l_orderkey", "l_linenumber", "arrived_at",
        "change_id", "change_op", "ingested_at")


def start_line_matches(lines: DataFrame, changes: DataFrame, checkpoint: str, path: str,
                       hours: int = 168, available_now: bool = False) -> StreamingQuery:
    """Append matches to a Parquet folder as they arise, each once, also after restarts."""
    writer = (match_lines(lines, changes, hours).writeStream.outputMode("append")
              .format("parquet").option("path", path).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()
