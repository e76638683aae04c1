"""The blocked sequence operators equal a plain per-key window, also when one
key holds most rows and spans many blocks."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from supplier_mart.operators.sequence import min_of_later_by_key, next_by_key


def _rows(seed: int, n: int):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = 1 if rnd.random() < 0.5 else rnd.randint(2, 40)
        out.append((key, rnd.randint(0, 50), i, rnd.randint(0, 1000)))
    return out


def _brute(rows):
    df = pd.DataFrame(rows, columns=["k", "t", "id", "v"]).sort_values(["k", "t", "id"])
    df["next_v"] = df.groupby("k").v.shift(-1)
    df["later_min"] = df.iloc[::-1].groupby("k").v.transform(
        lambda s: s.cummin().shift(1)).iloc[::-1]
    return df


@pytest.mark.parametrize("seed,width", [(1, 7), (2, 1), (3, 100)])
def test_sequence_operators_match_brute_force(spark, seed, width):
    rows = _rows(seed, 600)
    df = spark.createDataFrame(rows, "k long, t int, id long, v long")
    want = _brute(rows).set_index("id")
    got = next_by_key(df, "k", ["t", "id"], "v", "next_v", F.expr(f"t div {width}"))
    got = min_of_later_by_key(got, "k", ["t", "id"], "v", "later_min",
                              F.expr(f"t div {width}")).toPandas()
    assert len(got) == len(rows)
    got = got.set_index("id").loc[want.index]
    assert (got.next_v.fillna(-1) == want.next_v.fillna(-1)).all()
    assert (got.later_min.fillna(-1) == want.later_min.fillna(-1)).all()


def test_large_feed_with_a_hot_order(spark):
    """300,000 changes, a tenth of them to one order, against a window per order."""
    feed = spark.range(300_000, numPartitions=16).selectExpr(
        "id as change_id", "if(id % 10 = 0, 1, 2 + id % 3000) as o_orderkey",
        "timestamp_ntz'2024-01-01' + make_interval(0, 0, 0, 0, 0, 0, xxhash64(id) % 9000000) as changed_at",
        "timestamp_ntz'2024-06-01' + make_interval(0, 0, 0, 0, 0, 0, xxhash64(id, 7) % 9000000) as ingested_at")
    order = ["changed_at", "change_id"]
    got = next_by_key(feed, "o_orderkey", order, "changed_at", "next", F.to_date("changed_at"))
    got = min_of_later_by_key(got, "o_orderkey", order, "ingested_at", "low",
                              F.to_date("changed_at")).toPandas()
    want = got.sort_values(["o_orderkey", *order])
    per_order = want.groupby("o_orderkey")
    assert want.next.equals(per_order.changed_at.shift(-1).rename("next"))
    back = want.iloc[::-1].groupby("o_orderkey").ingested_at
    low = back.transform(lambda s: s.cummin().shift(1)).iloc[::-1]
    assert want.low.equals(low.rename("low"))
