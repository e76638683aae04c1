"""Gold rows replaced grain by grain inside their ship-month partitions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplier_mart.functions.schemas import GRAIN
from supplier_mart.sources.store import Mart

MONTHS = ["ship_year", "ship_month"]


def in_months(rows: DataFrame) -> Column:
    """Filter on the ship months of ``rows``, as literals so that scans prune partitions.

    There are as many as calendar months with shipments.
    """
    months = rows.select(*MONTHS).distinct().collect()
    return reduce(lambda a, b: a | b, [
        F.col("ship_year").eqNullSafe(F.lit(y)) & F.col("ship_month").eqNullSafe(F.lit(m))
        for y, m in months], F.lit(False))


def same_grain(a: str, b: str) -> Column:
    return reduce(lambda x, y: x & y,
                  [F.col(f"{a}.{k}").eqNullSafe(F.col(f"{b}.{k}")) for k in GRAIN])


def replace_grains(mart: Mart, table: str, updated: DataFrame) -> None:
    """Put the rows of ``updated`` in place of the stored rows of their grains.

    Reads and rewrites only the ship months of ``updated``; the other grains
    of these months keep their rows.  Repeating it changes nothing, and so does
    stopping it at any moment and starting it again.
    """
    mart.finish_replacements(table, MONTHS)
    stored = mart.read(table).where(in_months(updated))
    kept = stored.alias("s").join(updated.alias("u"), same_grain("s", "u"), "left_anti")
    mart.replace_partitions(kept.unionByName(updated.select(*stored.columns)), table, MONTHS)
