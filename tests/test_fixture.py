"""A hand-built ten-line fixture with expected results worked out by hand.

The rows are made up for the test: they cover early, on-time and late
lines, NULL keys, dates and rates, a missing order, supplier, nation and
region, and a leap day.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from supplier_mart.operators import layers
from supplier_mart.operators import profile as P

d = dt.date


@pytest.fixture(scope="module")
def src(spark):
    region = spark.createDataFrame([(0, "R0", "c"), (1, "R1", "c")],
                                   "r_regionkey int, r_name string, r_comment string")
    nation = spark.createDataFrame([(10, "N10", 0, "c"), (11, "N11", 1, "c"), (12, "N12", 9, "c")],
                                   "n_nationkey int, n_name string, n_regionkey int, n_comment string")
    supplier = spark.createDataFrame(
        [(k, f"Supplier#{k:09d}", "addr", n, "10-000-000-0000", 1.0, "c")
         for k, n in [(1, 10), (2, 11), (3, 12), (4, 99), (5, None)]],
        "s_suppkey bigint, s_name string, s_address string, s_nationkey int, s_phone string,"
        " s_acctbal double, s_comment string")
    orders = spark.createDataFrame(
        [(k, 1, "F", 100.0, d(2020, 1, 1), "1-URGENT", "Clerk#1", 0, "c") for k in (100, 101, 102)],
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,"
        " o_orderdate date, o_orderpriority string, o_clerk string, o_shippriority int,"
        " o_comment string")
    lines = [
        (100, 1, 10, 1000.00, 0.10, 0.05, d(2020, 1, 10), d(2020, 1, 15), d(2020, 1, 12)),
        (100, 1, 5, 500.00, 0.00, 0.08, d(2020, 1, 10), d(2020, 1, 15), d(2020, 1, 20)),
        (100, 1, 1, 99.99, 0.07, 0.00, d(2020, 1, 10), d(2020, 1, 15), d(2020, 1, 15)),
        (100, 2, 2, 200.00, 0.05, 0.02, d(2020, 1, 11), d(2020, 1, 20), d(2020, 1, 13)),
        (101, 1, 3, 300.00, None, 0.01, d(2020, 2, 1), d(2020, 2, 5), None),
        (101, 2, 4, 400.00, 0.02, 0.03, None, d(2020, 2, 28), d(2020, 3, 1)),
        (999, 1, 6, 600.00, 0.01, 0.04, d(2020, 3, 1), d(2020, 3, 5), d(2020, 3, 6)),
        (101, 3, 7, 700.00, 0.03, 0.02, d(2020, 2, 2), d(2020, 2, 10), d(2020, 2, 9)),
        (101, 77, 8, 800.00, 0.04, 0.06, d(2020, 2, 3), d(2020, 2, 10), d(2020, 2, 11)),
        (None, None, 9, 900.00, 0.06, 0.07, d(2020, 2, 4), d(2020, 2, 10), d(2020, 2, 12)),
    ]
    lineitem = spark.createDataFrame(
        [(o, 7, s, i + 1, float(q), p, disc, tax, "N", "O", sh, cm, rc, "NONE", "AIR", "c")
         for i, (o, s, q, p, disc, tax, sh, cm, rc) in enumerate(lines)],
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int,"
        " l_quantity double, l_extendedprice double, l_discount double, l_tax double,"
        " l_returnflag string, l_linestatus string, l_shipdate date, l_commitdate date,"
        " l_receiptdate date, l_shipinstruct string, l_shipmode string, l_comment string")
    return {"lineitem": lineitem, "orders": orders, "supplier": supplier, "nation": nation,
            "region": region}


def _by_key(df):
    return {(r.supplier_key, r.order_key, r.ship_date): r for r in df.collect()}


def test_silver_keeps_lines_with_a_full_match(src):
    silver = layers.enrich_lines(src["lineitem"], src["orders"], src["supplier"], src["nation"],
                                 src["region"])
    assert silver.count() == 6


def test_gold_by_hand(src):
    gold = _by_key(layers.supplier_metrics(layers.enrich_lines(
        src["lineitem"], src["orders"], src["supplier"], src["nation"], src["region"])))
    assert len(gold) == 4
    g = gold[(1, 100, d(2020, 1, 10))]
    assert (g.nation_key, g.region_key, g.total_line_items, g.total_orders) == (10, 0, 3, 1)
    assert g.total_quantity == D("16.00") and g.gross_revenue == D("1599.99")
    assert g.net_revenue == D("1492.99070000")
    assert g.average_discount == D("0.0566666667") and g.average_tax == D("0.0433333333")
    assert (g.on_time_shipments, g.late_shipments) == (2, 1)
    assert g.average_ship_delay_days == pytest.approx(5 / 3) and g.maximum_ship_delay_days == 5
    g = gold[(1, 101, d(2020, 2, 1))]
    assert g.net_revenue is None and g.average_discount is None
    assert (g.on_time_shipments, g.late_shipments, g.maximum_ship_delay_days) == (0, 0, 0)
    g = gold[(2, 101, None)]
    assert (g.late_shipments, g.maximum_ship_delay_days, g.net_revenue) == (1, 2, D("392.00000000"))
    g = gold[(2, 100, d(2020, 1, 11))]
    assert (g.on_time_shipments, g.average_ship_delay_days) == (1, 0.0)


def test_preview_by_hand(src):
    prev = _by_key(layers.preview_metrics(src["lineitem"], src["supplier"], src["nation"],
                                          src["region"]))
    assert len(prev) == 5
    assert prev[(1, 100, d(2020, 1, 10))].average_ship_delay_days == pytest.approx(2 / 3)
    assert prev[(2, 100, d(2020, 1, 11))].maximum_ship_delay_days == -7
    assert prev[(1, 101, d(2020, 2, 1))].average_ship_delay_days is None
    assert prev[(1, 999, d(2020, 3, 1))].net_revenue == D("594.00000000")


def test_profiles_by_hand(src):
    counts = {r.table_name: r.row_count for r in P.row_counts(src).collect()}
    assert counts == {"lineitem": 10, "nation": 3, "orders": 3, "region": 2, "supplier": 5}
    q = P.key_quality(src["lineitem"],
                      {"a": "l_orderkey", "b": "l_suppkey", "c": "l_shipdate"},
                      {"g": ["l_orderkey", "l_suppkey", "l_shipdate"]}).first()
    assert tuple(q) == (1, 1, 1, 6)
    cov = P.join_coverage(src["lineitem"], src["orders"], "l_orderkey", "o_orderkey",
                          "r", "u", "ratio").first()
    assert tuple(cov) == (10, 2, 0.2)
    geo = P.path_coverage(src["supplier"], src["nation"], src["region"]).first()
    assert tuple(geo) == (5, 2, 3)
    summ = P.grain_summary(P.grain_counts(src["lineitem"])).first()
    assert tuple(summ) == (8, 1, 3)
    stats = {r.summary: r.l_quantity
             for r in P.numeric_summary(src["lineitem"], ["l_quantity"]).collect()}
    assert (stats["count"], stats["min"], stats["max"], stats["mean"]) == (10, 1, 10, 5.5)
    assert stats["stddev"] == pytest.approx(3.0277, abs=1e-4)


def test_duplicate_order_inflates_coverage_and_silver(src):
    orders = src["orders"].unionByName(src["orders"].where("o_orderkey = 100"))
    silver = layers.enrich_lines(src["lineitem"], orders, src["supplier"], src["nation"],
                                 src["region"])
    assert silver.count() == 10
    cov = P.join_coverage(src["lineitem"], orders, "l_orderkey", "o_orderkey", "r", "u",
                          "ratio").first()
    assert (cov.r, cov.u) == (14, 2) and cov.ratio == pytest.approx(1 / 7)


def test_empty_lines_give_empty_layers(src):
    empty = src["lineitem"].limit(0)
    silver = layers.enrich_lines(empty, src["orders"], src["supplier"], src["nation"],
                                 src["region"])
    assert silver.count() == 0 and layers.supplier_metrics(silver).count() == 0
    cov = P.join_coverage(empty, src["orders"], "l_orderkey", "o_orderkey", "r", "u",
                          "ratio").first()
    assert tuple(cov) == (0, 0, None)


def test_rollup_has_a_total_row_without_lines(src):
    from supplier_mart.operators.analytics import geography_rollup
    empty = layers.enrich_lines(src["lineitem"].limit(0), src["orders"], src["supplier"],
                                src["nation"], src["region"])
    rows = geography_rollup(empty).collect()
    assert [(r.level, r.region_key, r.nation_key, r.total_line_items) for r in rows] == \
        [("total", None, None, 0)]


def test_cube_has_a_grand_total_without_lines(src):
    from supplier_mart.operators.analytics import revenue_cube
    empty = layers.enrich_lines(src["lineitem"].limit(0), src["orders"], src["supplier"],
                                src["nation"], src["region"])
    rows = revenue_cube(empty).collect()
    assert [(r.grouping_id, r.total_line_items, r.net_revenue) for r in rows] == [(7, 0, None)]


def test_geography_coverage_of_no_suppliers_is_zero(src):
    row = P.path_coverage(src["supplier"].limit(0), src["nation"], src["region"]).first()
    assert tuple(row) == (0, 0, 0)
