"""Upkeep of the stored mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplier_mart.plans import mart as M
from supplier_mart.plans.files import refresh_with_feeds
from supplier_mart.sources.compact import FILE_BYTES, compact, data_files
from supplier_mart.sources.store import Mart, mart_for

COMPACTED = [M.BRONZE["lineitem"], M.BRONZE["orders"], M.SILVER, M.GOLD]


def compact_tables(mart: Mart, tables: list[str], file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge the small files of tables; return rows and data files before and after."""
    figures = []
    for table in tables:
        before = data_files(mart, table).count()
        compact(mart, table, file_bytes)
        figures.append((table, mart.read(table).count(), before, data_files(mart, table).count()))
    return mart.spark.createDataFrame(
        figures, "table_name string, row_count long, files_before long, files_after long")


def compact_stored_tables(spark: SparkSession, source_location: str) -> DataFrame:
    """Refresh the mart from the feeds, then compact its large tables.

    A refresh rewrites every table as a whole, so no replaced or deleted rows
    are left in files, however many loads came before.
    """
    mart = mart_for(spark, source_location, "upkeep")
    refresh_with_feeds(mart, source_location)
    return compact_tables(mart, COMPACTED)
