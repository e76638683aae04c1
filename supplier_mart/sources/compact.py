"""Merging the small files of stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplier_mart.sources.store import Mart

FILE_BYTES = 128 << 20


def _partition_columns(mart: Mart, table: str) -> list[str]:
    return [c.name for c in mart.spark.catalog.listColumns(f"{mart.database}.{table}")
            if c.isPartition]


def _partition(columns: list[str]) -> Column:
    """One string for the partition of a row; all rows of an unpartitioned table share it."""
    return F.concat_ws("/", F.lit(""), *[F.coalesce(F.col(c).cast("string"), F.lit(""))
                                         for c in columns])


def data_files(mart: Mart, table: str) -> DataFrame:
    """``partition`` and ``length`` of each data file of a table; no file is opened."""
    files = (mart.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
             .load(mart.location(table)))
    columns = [c for c in _partition_columns(mart, table) if c in files.columns]
    return files.select(_partition(columns).alias("partition"), "length")


def scattered_partitions(mart: Mart, table: str, file_bytes: int = FILE_BYTES) -> dict[str, int]:
    """Partitions with two files that together are smaller than ``file_bytes``.

    Each comes with the number of files that it should have, which is always
    less than it has now.
    """
    smallest = F.slice(F.array_sort(F.collect_list("length")), 1, 2)
    found = data_files(mart, table).groupBy("partition").agg(
        F.count("*").alias("files"), F.sum("length").alias("bytes"), smallest.alias("two"))
    return {r["partition"]: max(1, min(r["files"] - 1, r["bytes"] // file_bytes))
            for r in found.where((F.col("files") > 1) & (
                F.col("two")[0] + F.try_element_at("two", F.lit(2)) < file_bytes)).collect()}


def compact(mart: Mart, table: str, file_bytes: int = FILE_BYTES) -> None:
    """Rewrite the partitions of ``table`` that have small files; readers get the same rows.

    Merged files can turn out smaller than the sum of their parts, so this
    repeats until no partition has two files to merge.  Other partitions keep
    their files.  After a stop at any moment, a rerun completes the work.
    """
    columns = _partition_columns(mart, table)
    partition = _partition(columns)
    mart.finish_replacements(table, columns)
    while wanted := scattered_partitions(mart, table, file_bytes):
        def laid_out(rows: DataFrame, wanted: dict[str, int] = wanted) -> DataFrame:
            if not columns:  # whole parts of the table go together, so rows need not move
                return rows.coalesce(sum(wanted.values()))
            files = F.coalesce(*[F.when(partition == p, n) for p, n in wanted.items() if n > 1],
                               F.lit(1))
            return rows.repartition(sum(wanted.values()), *columns,
                                    F.pmod(F.xxhash64(*rows.columns), files))

        mart.replace_partitions(mart.read(table).where(partition.isin(list(wanted))), table,
                                columns, laid_out)
