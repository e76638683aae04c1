"""Compaction of stored tables: same rows, few files, safe to stop."""

from __future__ import annotations

import os
import uuid
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from supplier_mart.sources.compact import compact, data_files, scattered_partitions
from supplier_mart.sources.store import Mart

SMALL = 20_000  # bytes


@pytest.fixture()
def mart(spark, tmp_path):
    return Mart(spark, str(tmp_path / "mart"), f"t_{uuid.uuid4().hex[:8]}")


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(params=[[], ["part", "load"]], ids=["whole", "partitioned"])
def scattered(spark, mart, request):
    """A table of many small files, with repeated rows, a large and a null partition."""
    lines = spark.range(0, 30_000, 1, 12).select(
        F.xxhash64("id").alias("v"), F.when(F.col("id") % 50 == 0, F.col("id") % 3).alias("part"),
        F.lit("a b/c").alias("load"))
    mart.write(lines.union(lines.where("v % 7 = 0")), "t", "kept", partition_by=request.param)
    return mart


def listed(mart):
    return sorted(mart.read("t").inputFiles())


def test_compaction_keeps_rows_and_leaves_no_small_files(scattered):
    before, files = rows(scattered.read("t")), data_files(scattered, "t").count()
    compact(scattered, "t", SMALL)
    assert_same_rows(rows(scattered.read("t")), before)
    assert 1 < data_files(scattered, "t").count() < files
    for partition in data_files(scattered, "t").groupBy("partition").agg(
            F.array_sort(F.collect_list("length")).alias("sizes")).collect():
        assert len(partition.sizes) == 1 or sum(partition.sizes[:2]) >= SMALL
    after = listed(scattered)
    compact(scattered, "t", SMALL)
    assert listed(scattered) == after
    assert scattered.table_comment("t") == "kept"


def test_rows_of_a_whole_table_stay_together(spark, mart):
    """Files are merged as they are, without dividing their rows anew."""
    mart.write(spark.range(0, 30_000, 1, 12).select(
        F.xxhash64("id").alias("v"), F.spark_partition_id().alias("file")), "t")
    compact(mart, "t", 60_000)
    assert 1 < data_files(mart, "t").count() < 12
    places = mart.read("t").select("file", F.input_file_name()).distinct()
    assert places.count() == 12


class Stopped(Exception):
    """Stands for a job that is killed."""


@pytest.mark.parametrize("moment", ["before", "inside"])
def test_stopped_compaction_is_completed(scattered, monkeypatch, moment):
    """Stop before the new files replace the old ones, or once the old ones are gone."""
    before = rows(scattered.read("t"))

    def stop(df, name):
        if moment == "inside":
            for file in {f.removeprefix("file://") for f in listed(scattered)}:
                os.remove(unquote(file))
        raise Stopped

    with monkeypatch.context() as patched, pytest.raises(Stopped):
        patched.setattr(scattered, "overwrite_partitions", stop)
        compact(scattered, "t", SMALL)
    compact(scattered, "t", SMALL)
    assert_same_rows(rows(scattered.read("t")), before)
    assert not scattered_partitions(scattered, "t", SMALL)


def test_empty_table_stays_empty(spark, mart):
    mart.write(spark.range(0).repartition(3), "t")
    compact(mart, "t")
    assert mart.read("t").count() == 0
