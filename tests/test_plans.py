"""Physical plans: no Python in the hot path, no cartesian products, filters
and column pruning reach the Parquet scan; and the layer invariants."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from supplier_mart.operators import layers
from supplier_mart.plans import changes, mart, profiling, reports
from supplier_mart.sources.store import mart_for
from supplier_mart.sources.tables import read_sources

PURE_QUERIES = [
    (reports, "supplier_scorecard"), (reports, "geography_rollup"),
    (reports, "revenue_cube"), (reports, "delay_outliers"), (reports, "quality_gate"),
    (reports, "order_total_reconciliation"), (profiling, "column_profile"),
    (profiling, "join_key_skew"), (changes, "late_changes"), (mart, "preview_metrics"),
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", PURE_QUERIES)
def test_no_python_and_no_cartesian(spark, sf001, module, name):
    text = plan_text(getattr(module, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in text, (name, bad)


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(profiling.key_quality_orders(spark, sf001))
    assert "ReadSchema: struct<o_orderkey:bigint>" in text or \
        "struct<o_orderkey:bigint>" in text


def test_silver_scan_pushes_join_key_filters(spark, sf001):
    text = plan_text(reports.silver_lines(spark, sf001))
    assert "IsNotNull(l_orderkey)" in text and "IsNotNull(l_suppkey)" in text
    assert "l_comment" not in text and "l_partkey" not in text


def test_gold_totals_equal_silver_totals(spark, sf001):
    silver = reports.silver_lines(spark, sf001)
    gold = layers.supplier_metrics(silver)
    s = silver.agg(F.count(F.lit(1)), F.sum("quantity"), F.sum("gross_revenue"),
                   F.sum("net_revenue")).first()
    g = gold.agg(F.sum("total_line_items"), F.sum("total_quantity"), F.sum("gross_revenue"),
                 F.sum("net_revenue")).first()
    assert tuple(s) == tuple(g)


def test_gold_law_bounds(spark, sf001):
    gold = layers.supplier_metrics(reports.silver_lines(spark, sf001))
    bad = gold.where(
        (F.col("on_time_shipments") + F.col("late_shipments") > F.col("total_line_items"))
        | (F.col("average_ship_delay_days") < 0)
        | (F.col("average_ship_delay_days") > F.col("maximum_ship_delay_days")))
    assert bad.count() == 0


def test_dropped_plus_kept_equals_input(spark, sf001):
    s = read_sources(spark, sf001)
    dropped = reports.Q.dropped_lines(s["lineitem"], s["orders"], s["supplier"], s["nation"],
                                      s["region"]).count()
    ok_orders = s["orders"].select(F.col("o_orderkey").alias("k")).distinct()
    geo = layers.supplier_geography(s["supplier"], s["nation"], s["region"]) \
        .select(F.col("supplier_key").alias("sk")).distinct()
    kept = (s["lineitem"].join(ok_orders, F.col("l_orderkey") == F.col("k"), "left_semi")
            .join(geo, F.col("l_suppkey") == F.col("sk"), "left_semi").count())
    assert dropped + kept == s["lineitem"].count()


def test_dropped_lines_meet_few_stored_keys_without_moving(spark, sf0001):
    s = read_sources(spark, sf0001)
    stored = mart_for(spark, sf0001, "test_dropped").write
    text = plan_text(reports.Q.dropped_lines(*[s[t] for t in (
        "lineitem", "orders", "supplier", "nation", "region")], stored))
    assert "Exchange hashpartitioning" not in text


def test_line_measure_laws(spark, sf001):
    rev = mart.line_revenue(spark, sf001)
    assert rev.where(F.col("net_revenue") > F.col("gross_revenue")).count() == 0
    flags = mart.delivery_flags(spark, sf001)
    assert flags.where(F.col("on_time_flag") + F.col("late_flag") > 1).count() == 0
    src = read_sources(spark, sf001)["lineitem"]
    both = src.where(F.col("l_commitdate").isNotNull() & F.col("l_receiptdate").isNotNull())
    assert flags.where(F.col("on_time_flag") + F.col("late_flag") == 1).count() == both.count()
    delay = mart.ship_delay(spark, sf001)
    assert delay.where(F.col("ship_delay_days") < 0).count() == 0
    assert delay.where((F.col("signed_delay_days") > 0)
                       & (F.col("ship_delay_days") != F.col("signed_delay_days"))).count() == 0


def test_gold_lines_move_once(spark, sf0001):
    silver = reports.silver_lines(spark, sf0001).checkpoint()
    assert plan_text(mart.gold_by_month(silver)).count("Exchange hashpartitioning") == 1


def test_preview_does_not_gather_the_lines_of_a_supplier(spark, sf0001):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        text = plan_text(mart.preview_sample(spark, sf0001))
    finally:
        spark.conf.set(key, before)
    assert not re.search(r"hashpartitioning\(supplier_key#\d+L, \d+\)", text)


def test_silver_measures_are_added_after_lines_are_laid_out(spark, sf0001):
    laid_out = []
    s = read_sources(spark, sf0001)
    layers.enrich_lines(*s.values(), lambda lines: laid_out.append(lines.columns) or lines)
    assert "ship_date" in laid_out[0] and "net_revenue" not in laid_out[0]


def test_lines_do_not_move_for_stored_places(spark, sf0001):
    s = read_sources(spark, sf0001)
    parents = [s[t] for t in ("supplier", "nation", "region")]
    with mart_for(spark, sf0001, "test_places").staged(layers.supplier_places(*parents)) as places:
        text = plan_text(layers.enrich_lines(s["lineitem"], s["orders"], *parents, places=places))
    assert "hashpartitioning(supplier_key" not in text


def test_silver_lines_are_laid_out_without_places(spark, sf0001):
    s, laid_out = read_sources(spark, sf0001), []
    late = layers.enrich_lines(*[s[t] for t in ("lineitem", "orders", "supplier", "nation", "region")],
                               lambda lines: laid_out.append(lines.columns) or lines, places_last=True)
    assert "order_date" in laid_out[0] and "supplier_name" not in laid_out[0]
    early = reports.silver_lines(spark, sf0001)
    assert late.columns == early.columns and early.count()
    assert late.exceptAll(early).isEmpty() and early.exceptAll(late).isEmpty()


def test_distinct_rows_are_counted_by_short_codes(spark):
    rows = [(None, 1.0, "a"), (1.0, None, "a"), (None, 1.0, "a"), (0.0, None, None), (-0.0, None, None),
            (None, None, ""), (None, None, None), (None, None, None)]
    table = spark.createDataFrame(rows, "`a b` double, c double, d string").repartition(3)
    found = reports.Q._distinct_rows(table)
    assert found.first()[0] == table.distinct().count() == 5
    assert "hashpartitioning(code_1" in plan_text(found)
