"""Per-key sequence operators that stay balanced when one key is huge.

A window partitioned by a key sends every row of that key to one task.  These
operators take a block column that never falls along the order, such as the
day of a timestamp.  Windows run inside each (key, block), and values are
carried from one block to another with a summary of one row for each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _carry(df: DataFrame, key: str, summary: DataFrame) -> DataFrame:
    """Join a (key, block) summary to its rows, null keys and blocks included."""
    named = summary.withColumnsRenamed({key: "__key", "__block": "__summary_block"})
    return df.join(named, F.col(key).eqNullSafe(F.col("__key"))
                   & F.col("__block").eqNullSafe(F.col("__summary_block")), "left").drop(
                       "__key", "__summary_block")


def next_by_key(df: DataFrame, key: str, order: list[str], value: str, out: str,
                block: Column) -> DataFrame:
    """Add ``out``: ``value`` of the next row with the same key in
    ``(key, *order)`` order, NULL for the key's last row."""
    rows = df.withColumn("__block", block)
    within = Window.partitionBy(key, "__block").orderBy(*order)
    first = F.min(F.struct(*order, F.col(value).alias("__value")))["__value"]
    following = (rows.groupBy(key, "__block").agg(first.alias("__first"))
                 .withColumn("__first", F.lead("__first").over(
                     Window.partitionBy(key).orderBy("__block"))))
    # The struct tells a next row whose value is NULL from no next row.
    rows = rows.withColumn("__next", F.lead(F.struct(F.col(value).alias("v"))).over(within))
    return _carry(rows, key, following).withColumn(
        out, F.when(F.col("__next").isNotNull(), F.col("__next.v")).otherwise(F.col("__first"))
    ).drop("__block", "__next", "__first")


def min_of_later_by_key(df: DataFrame, key: str, order: list[str], value: str, out: str,
                        block: Column) -> DataFrame:
    """Add ``out``: the smallest ``value`` over all later rows of the same key
    in ``(key, *order)`` order, NULL when there is none."""
    def after(*by: str):
        # From the last row back, so that each step adds one row to the minimum.
        return [F.desc(c) for c in by]

    rows = df.withColumn("__block", block)
    sofar = (Window.unboundedPreceding, -1)
    later = (rows.groupBy(key, "__block").agg(F.min(value).alias("__low"))
             .withColumn("__low", F.min("__low").over(
                 Window.partitionBy(key).orderBy(*after("__block")).rowsBetween(*sofar))))
    rows = rows.withColumn("__here", F.min(value).over(
        Window.partitionBy(key, "__block").orderBy(*after(*order)).rowsBetween(*sofar)))
    return _carry(rows, key, later).withColumn(out, F.least("__here", "__low")).drop(
        "__block", "__here", "__low")
