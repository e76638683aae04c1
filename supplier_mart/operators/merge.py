"""Upsert of parsed file lines into the landed line items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplier_mart.functions.schemas import LINEITEM_COLUMNS

LINE_KEY = ["l_orderkey", "l_linenumber"]


def latest_file_lines(lines: DataFrame) -> DataFrame:
    """The winning version of every (order, line number) among file lines.

    Latest arrived_at wins, then greater file_name, then greater line_no;
    ``max`` over a struct led by those fields is a partial aggregation.
    """
    keyed = lines.where(F.col("l_orderkey").isNotNull() & F.col("l_linenumber").isNotNull())
    win = F.max(F.struct("arrived_at", "file_name", "line_no",
                         *[F.col(c) for c in LINEITEM_COLUMNS])).alias("w")
    return keyed.groupBy(*[F.col(c).alias(f"__{c}") for c in LINE_KEY]).agg(win) \
                .select(*[F.col(f"w.{c}") for c in LINEITEM_COLUMNS])


def merge_lines(target: DataFrame, lines: DataFrame) -> DataFrame:
    """Target rows with their keyed versions replaced by the winning file lines.

    Target rows whose key is absent from the file lines, or holds a NULL,
    stay as they are (repeats included).  Applying it twice changes nothing.
    """
    winners = latest_file_lines(lines)
    kept = target.join(winners.select(*LINE_KEY), LINE_KEY, "left_anti")
    return kept.select(*LINEITEM_COLUMNS).unionByName(winners)
