"""Suppliers of one firm: precision and recall on variants planted among the others."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from supplier_mart.operators.firms import same_firm
from supplier_mart.sources.tables import read_table


def pairs(firms: dict[int, int]) -> set[tuple[int, int]]:
    return {(a, b) for a in firms for b in firms if a < b and firms[a] == firms[b]}


def found(suppliers) -> dict[int, int]:
    return {r.s_suppkey: r.firm_key for r in same_firm(suppliers).collect()}


@pytest.fixture(scope="module")
def suppliers(spark, request):
    folder = request.getfixturevalue("sf001").replace("sf0.01", "sf0.1")
    return read_table(spark, folder, "src_supplier").select(
        "s_suppkey", "s_name", "s_address", "s_phone")


def test_planted_variants_are_found_and_others_left_alone(suppliers):
    """Made-up variants: a slip in the name, a word less in the address, another phone layout."""
    key = F.col("s_suppkey")
    copies = suppliers.where("s_suppkey % 4 = 0").dropDuplicates(["s_suppkey"]).select(
        (key + 1_000_000).alias("s_suppkey"),
        F.when(key % 3 == 0, F.concat(F.lit("Suplier "), F.substring("s_name", 10, 99)))
        .otherwise(F.upper("s_name")).alias("s_name"),
        F.when(key % 3 == 1, F.lit("moved elsewhere lately")).otherwise(
            F.regexp_replace("s_address", r"^\w+\W", "")).alias("s_address"),
        F.when(key % 3 == 2, None).otherwise(
            F.regexp_replace("s_phone", r"^\d\d-(\d+)-(\d+)-", "($1) $2 ")).alias("s_phone"))
    got = pairs(found(suppliers.union(copies)))
    planted = {(r[0] - 1_000_000, r[0]) for r in copies.select("s_suppkey").collect()}
    recall, precision = len(got & planted) / len(planted), len(got & planted) / len(got)
    assert recall >= 0.9 and precision >= 0.95, (recall, precision)


def test_one_shared_value_proves_nothing_but_a_large_firm_is_whole(spark):
    """Made-up rows: firms that share a switchboard and a street, and one with a third of all rows."""
    rows = [(i, hashlib.md5(str(i).encode()).hexdigest()[:12], f"harbour road {i}",
             "10-555-555-5555" if i % 2 else f"11-{i + 200}-{i * 7 % 900 + 100}-{i * 37 % 9000 + 1000}")
            for i in range(200)]
    rows += [(1000 + i, "Great Northern", f"depot{i} quay{i * 3}", "20-123-456-7890")
             for i in range(100)]
    rows += [(5000, None, None, None), (5001, "", "", "n/a"), (5001, "", "", "n/a"),
             (5002, "", "", "n/a")]
    got = found(spark.createDataFrame(
        rows, "s_suppkey long, s_name string, s_address string, s_phone string"))
    assert {got[1000 + i] for i in range(100)} == {1000}
    assert [got[i] for i in range(200)] == list(range(200))
    assert [got[k] for k in (5000, 5001, 5002)] == [5000, 5001, 5002]


def test_empty_table(suppliers):
    assert found(suppliers.limit(0)) == {}
