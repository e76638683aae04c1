"""Pipe-delimited line-item text files dropped by suppliers.

Files arrive as rows ``(file_name, arrived_at, line_no, line)``.  A file
may arrive several times; only its earliest copy counts.  Each line is
split into the sixteen line-item fields plus a trailing empty piece and
checked against the line-item schema; valid lines become typed line-item
rows, invalid ones go to quarantine with the first rule they break.
Parsing is pure Spark SQL expressions (split, regular expressions,
``try_cast``), so it runs inside the scan's code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplier_mart.functions.schemas import LINEITEM_COLUMNS, LINEITEM_TYPES

INTEGER = r"^[+-]?[0-9]+\z"
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
FIELDS = len(LINEITEM_COLUMNS)


def earliest_copies(files: DataFrame) -> DataFrame:
    """Lines of the earliest arrival of every file name.

    The per-file earliest arrival is a small aggregate (one row per file);
    lines are kept by a join on (file_name, arrived_at).
    """
    first = files.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
    return files.join(first, ["file_name", "arrived_at"], "left_semi")


def _piece(i: int) -> Column:
    return F.col("__p")[i]


def parse_lines(files: DataFrame) -> DataFrame:
    """Split and check every line; adds ``reason`` (NULL when valid) and typed fields."""
    stripped = F.regexp_replace(F.col("line"), r"\r\z", "")
    df = files.withColumn("__p", F.split(stripped, r"\|", -1))
    shape_ok = (F.size("__p") == FIELDS + 1) & (_piece(FIELDS) == "")
    key_missing = F.exists(F.slice("__p", 1, 4), lambda x: x == "")
    typed = {}
    for i, name in enumerate(LINEITEM_COLUMNS):
        t = LINEITEM_TYPES[name]
        p = _piece(i)
        if t == "date":
            typed[name] = F.when(p == "", F.lit(None)).otherwise(
                F.to_date(F.try_to_timestamp(p, F.lit("yyyy-MM-dd"))))
        elif t == "string":
            typed[name] = p
        else:
            typed[name] = F.expr(f"try_cast(__p[{i}] as {t})")
    ints_ok = F.lit(True)
    for i in range(4):
        ints_ok = ints_ok & _piece(i).rlike(INTEGER) & typed[LINEITEM_COLUMNS[i]].isNotNull()
    nums_ok = ints_ok
    for i in range(4, 8):
        nums_ok = nums_ok & _piece(i).rlike(DECIMAL) & typed[LINEITEM_COLUMNS[i]].isNotNull()

    def real_date(i: int) -> Column:
        return _piece(i).rlike(ISO_DATE) & typed[LINEITEM_COLUMNS[i]].isNotNull()

    dates_ok = real_date(10) & real_date(11) & ((_piece(12) == "") | real_date(12))
    reason = (F.when(~shape_ok, "field_count")
               .when(key_missing, "missing_key")
               .when(~nums_ok, "bad_number")
               .when(~dates_ok, "bad_date"))
    out = df.withColumn("reason", reason)
    return out.select("file_name", "arrived_at", "line_no", "line", "reason",
                      *[F.when(F.col("reason").isNull(), typed[c]).alias(c)
                        for c in LINEITEM_COLUMNS])


def valid_lines(parsed: DataFrame) -> DataFrame:
    """Well-formed lines as line-item rows plus file_name and line_no."""
    return (parsed.where(F.col("reason").isNull())
                  .select(*LINEITEM_COLUMNS, "file_name", "line_no"))


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Malformed lines with their stored text and the first rule they break."""
    return (parsed.where(F.col("reason").isNotNull())
                  .select("file_name", "line_no", "line", "reason"))


def ingest(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid lines, quarantine) of the earliest copy of every file."""
    parsed = parse_lines(earliest_copies(files))
    return valid_lines(parsed), quarantined_lines(parsed)
