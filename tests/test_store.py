"""Stored layers: refresh semantics, comments, definitions, partitions,
idempotent merges and the quality gate."""

from __future__ import annotations

import os
import shutil
import uuid

import pytest
from pyspark.sql import functions as F

from supplier_mart.functions.schemas import GOLD_COLUMNS, LINEITEM_COLUMNS
from supplier_mart.operators import changes as C
from supplier_mart.operators import layers
from supplier_mart.operators.merge import merge_lines
from supplier_mart.plans import files as FP
from supplier_mart.plans import mart as M
from supplier_mart.operators import quality as Q
from supplier_mart.plans import reports
from supplier_mart.sources import lineitem_files as LF
from supplier_mart.sources.keyed import create_keyed, merge_updates, read_keyed, upsert
from supplier_mart.sources.months import in_months, replace_grains
from supplier_mart.sources.store import Mart
from supplier_mart.sources.tables import read_sources, read_table

from compare import assert_same_rows


@pytest.fixture()
def mart(spark, tmp_path):
    return Mart(spark, str(tmp_path / "mart"), f"t_{uuid.uuid4().hex[:8]}")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_orders_comment_survives_every_refresh(spark, sf0001, mart):
    sources = read_sources(spark, sf0001)
    for _ in range(2):
        M.land_table(mart, sources, "orders")
        assert mart.table_comment(M.BRONZE["orders"]) == M.ORDERS_COMMENT


def test_landing_replaces_contents_and_definition(spark, sf0001, mart):
    sources = read_sources(spark, sf0001)
    widened = sources["lineitem"].withColumn("extra", F.lit(1)).limit(3)
    mart.write(widened, M.BRONZE["lineitem"])
    assert "extra" in mart.read(M.BRONZE["lineitem"]).columns
    landed = M.land_table(mart, sources, "lineitem")
    assert landed.columns == LINEITEM_COLUMNS
    assert_same_rows(rows(landed), rows(sources["lineitem"]))


def test_refresh_twice_changes_nothing(spark, sf0001, mart):
    first = rows(M.refresh_all(mart, sf0001)[M.GOLD])
    second = M.refresh_all(mart, sf0001)
    assert_same_rows(rows(second[M.GOLD]), first)
    assert second[M.GOLD].columns == GOLD_COLUMNS


def test_refresh_after_source_change_equals_new_source(spark, sf0001, mart, tmp_path):
    M.refresh_all(mart, sf0001)
    changed = str(tmp_path / "changed")
    for name in ["src_lineitem", "src_orders", "src_supplier", "src_nation", "src_region"]:
        df = read_table(spark, sf0001, name)
        if name == "src_lineitem":
            df = df.where(F.col("l_suppkey") % 2 == 0)
        df.write.parquet(os.path.join(changed, f"{name}.parquet"))
    gold = M.refresh_all(mart, changed)[M.GOLD]
    s = read_sources(spark, changed)
    want = layers.supplier_metrics(layers.enrich_lines(
        s["lineitem"], s["orders"], s["supplier"], s["nation"], s["region"]))
    assert_same_rows(rows(gold), rows(want))


def test_month_partition_read_returns_that_month(spark, sf0001, mart):
    M.refresh_all(mart, sf0001)
    silver = mart.read(M.SILVER)
    month = silver.where((F.col("ship_year") == 2022) & (F.col("ship_month") == 3))
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "ship_year" in plan
    want = M.read_silver(mart).where(
        (F.year("ship_date") == 2022) & (F.month("ship_date") == 3))
    assert_same_rows(rows(month.select(*want.columns)), rows(want))


def test_merge_file_lines_is_idempotent(spark, sf0001):
    target = read_table(spark, sf0001, "src_lineitem")
    parsed = LF.parse_lines(LF.earliest_copies(read_table(spark, sf0001, "lineitem_files")))
    valid = parsed.where(F.col("reason").isNull())
    once = merge_lines(target, valid).checkpoint()
    twice = merge_lines(once, valid)
    assert_same_rows(rows(twice), rows(once))


def test_applying_the_change_feed_twice_changes_nothing(spark, sf0001):
    base = C.order_base(read_table(spark, sf0001, "src_orders"))
    feed = read_table(spark, sf0001, "order_changes")
    once = C.apply_changes(base, feed).checkpoint()
    twice = C.apply_changes(C.order_base(once), feed)
    assert_same_rows(rows(twice), rows(once))


def test_history_current_rows_equal_applied_feed(spark, sf0001):
    base = C.order_base(read_table(spark, sf0001, "src_orders"))
    feed = read_table(spark, sf0001, "order_changes")
    current = C.order_history(base, feed).where("is_current").select(
        "o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate",
        "o_orderpriority", "o_clerk", "o_shippriority", "o_comment")
    assert_same_rows(rows(current), rows(C.apply_changes(base, feed)))


def test_as_of_bounds(spark, sf0001):
    base = C.order_base(read_table(spark, sf0001, "src_orders"))
    feed = read_table(spark, sf0001, "order_changes")
    assert_same_rows(rows(C.orders_as_of(base, feed, "2030-01-01 00:00:00")),
                     rows(C.apply_changes(base, feed)))
    assert_same_rows(rows(C.orders_as_of(base, feed, "2000-01-01 00:00:00")), rows(base))


def test_incremental_gold_rerun_without_new_lines_changes_nothing(spark, sf0001, mart):
    M.refresh_all(mart, sf0001, for_loads=True)
    files = read_table(spark, sf0001, "lineitem_files")
    FP.reset_file_tables(mart, files)
    FP.ingest_new_files(mart, files)
    gold = rows(FP.refresh_gold(mart))
    FP.ingest_new_files(mart, files)
    assert_same_rows(rows(FP.refresh_gold(mart)), gold)


def test_gate_stops_refresh_before_any_write(spark, sf0001, mart):
    strict = {k: -1.0 for k in ["null_order_key_ratio", "dropped_line_ratio"]}
    with pytest.raises(reports.QualityGateFailed):
        reports.gated_refresh(spark, sf0001, strict, mart=mart)
    assert not mart.exists(M.GOLD) and not mart.exists(M.BRONZE["lineitem"])
    gold = reports.gated_refresh(spark, sf0001, {k: 1.0 for k in strict}, mart=mart)
    assert gold.count() > 0


class Stopped(Exception):
    """Stands for a job that is killed."""


@pytest.mark.parametrize("after", range(9))
def test_stopped_file_jobs_catch_up(spark, sf0001, mart, monkeypatch, after):
    """Stop before each write in turn; more files arrive; the rerun equals a full run."""
    M.refresh_all(mart, sf0001, for_loads=True)
    files = read_table(spark, sf0001, "lineitem_files")
    cut = files.agg(F.expr("percentile_approx(arrived_at, 0.6)")).first()[0]
    FP.reset_file_tables(mart, files)
    write, left = mart.overwrite_partitions, [after]

    def stopping(df, name):
        if left[0] == 0:
            raise Stopped
        left[0] -= 1
        write(df, name)

    monkeypatch.setattr(mart, "overwrite_partitions", stopping)
    with pytest.raises(Stopped):
        FP.ingest_new_files(mart, files.where(F.col("arrived_at") <= cut))
        FP.refresh_gold(mart)
        raise Stopped
    monkeypatch.setattr(mart, "overwrite_partitions", write)
    FP.ingest_new_files(mart, files)
    gold = FP.refresh_gold(mart)
    valid, _ = LF.ingest(files)
    lines = read_table(spark, sf0001, "src_lineitem").unionByName(
        valid.select(*read_table(spark, sf0001, "src_lineitem").columns))
    assert_same_rows(rows(M.read_bronze(mart, "lineitem")), rows(lines))
    s = read_sources(spark, sf0001)
    silver = layers.enrich_lines(lines, s["orders"], s["supplier"], s["nation"], s["region"])
    assert_same_rows(rows(M.read_silver(mart)), rows(silver))
    assert_same_rows(rows(gold), rows(layers.supplier_metrics(silver)))


def test_withdrawn_file_leaves_no_trace(spark, sf0001, mart, tmp_path, monkeypatch):
    """All layers equal a refresh over inputs that never held the file, also after a stop."""
    files = read_table(spark, sf0001, "lineitem_files")
    wrong = files.join(read_table(spark, sf0001, "src_lineitem").selectExpr(
        "concat(l_orderkey, '|') as k").distinct(), F.expr("startswith(line, k)")).groupBy(
        "file_name").count().orderBy(F.desc("count"), "file_name").first()["file_name"]
    without = str(tmp_path / "without")
    for name in ("src_lineitem", "src_orders", "src_supplier", "src_nation", "src_region",
                 "order_changes"):
        read_table(spark, sf0001, name).write.parquet(f"{without}/{name}.parquet")
    files.where(F.col("file_name") != wrong).write.parquet(f"{without}/lineitem_files.parquet")
    other = Mart(spark, str(tmp_path / "other"), f"{mart.database}_other")
    FP.refresh_with_feeds(other, without)

    before = rows(FP.refresh_with_feeds(mart, sf0001))
    assert_same_rows(rows(FP.withdraw_file(mart, sf0001, "drop/none")), before)

    def stop(*_):
        raise Stopped

    with monkeypatch.context() as patched, pytest.raises(Stopped):
        patched.setattr(M, "build_silver", stop)
        FP.withdraw_file(mart, sf0001, wrong)
    FP.withdraw_file(mart, sf0001, wrong)
    for _ in range(2):
        for table in (M.BRONZE["lineitem"], M.SILVER, M.GOLD, FP.QUARANTINE):
            assert_same_rows(rows(mart.read(table)), rows(other.read(table)))
        assert rows(M.read_gold(mart)) != before
        FP.refresh_with_feeds(mart, sf0001)


def test_landing_follows_the_source_columns(spark, sf0001, mart):
    lines = read_table(spark, sf0001, "src_lineitem")
    for source in (lines, lines.withColumn("l_added", F.lit(1)), lines.drop("l_comment")):
        landed = M.land_table(mart, {"lineitem": source}, "lineitem")
        assert landed.columns == source.columns == mart.read("lineitem_bronze").columns
        assert_same_rows(rows(landed), rows(source))


def test_keyed_update_leaves_other_buckets_alone(spark, mart):
    base = spark.range(500).selectExpr("if(id = 0, null, id) as k", "id as v")
    create_keyed(mart, base, "keyed", ["k"])

    def files_by_bucket():
        return {f for f in mart.read("keyed").inputFiles()}

    before = files_by_bucket()
    upsert(mart, "keyed", spark.createDataFrame([(7, -7), (8, 0)], "k long, v long"),
           deleted=F.col("v") == 0)
    after = files_by_bucket()
    assert len(before - after) <= 2 and len(before & after) > 20
    got = {(r.k, r.v) for r in read_keyed(mart, "keyed").collect()}
    assert got == {(i or None, i) for i in range(500) if i not in (7, 8)} | {(7, -7)}


def test_grain_replacement_reads_only_its_months(spark, sf0001, mart):
    M.refresh_all(mart, sf0001)
    new = mart.read(M.GOLD).where("ship_year = 2022 and ship_month = 4").limit(3)
    scan = mart.read(M.GOLD).where(in_months(new))
    assert {f.split("/")[-3:-1][1] for f in scan.inputFiles()} == {"ship_month=4"}


def test_date_bounded_readers_prune_to_their_months(spark, sf0001, mart):
    M.refresh_all(mart, sf0001)
    gold = M.read_gold_between(mart, "2022-03-10", "2022-05-20")
    plan = gold._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "ship_month" in plan
    read = gold.inputFiles()
    assert read and all("ship_year=2022" in f and any(f"ship_month={m}/" in f for m in (3, 4, 5))
                        for f in read)
    want = M.read_gold(mart).where(
        (F.col("ship_date") >= F.lit("2022-03-10").cast("date"))
        & (F.col("ship_date") <= F.lit("2022-05-20").cast("date")))
    assert_same_rows(rows(gold), rows(want))
    silver = M.read_silver_between(mart, "2022-03-10", "2022-05-20")
    want_s = M.read_silver(mart).where(
        (F.col("ship_date") >= F.lit("2022-03-10").cast("date"))
        & (F.col("ship_date") <= F.lit("2022-05-20").cast("date")))
    assert_same_rows(rows(silver), rows(want_s))


def test_strict_gate_stops_on_the_dropped_line_share(spark, sf001, mart):
    with pytest.raises(reports.QualityGateFailed) as failure:
        reports.gated_refresh(spark, sf001, Q.DEFAULT_THRESHOLDS, mart=mart)
    assert [name for name, _, _ in failure.value.failed] == ["dropped_line_ratio"]
    assert not mart.exists(M.BRONZE["orders"])


def test_phone_number_with_a_line_break_is_malformed(spark):
    supplier = spark.createDataFrame(
        [(1, "Supplier#000000001", 3, p, 1.0) for p in ("13-123-123-1234", "13-123-123-1234\n")],
        "s_suppkey long, s_name string, s_nationkey int, s_phone string, s_acctbal double")
    nation = spark.createDataFrame([(3,)], "n_nationkey int")
    got = Q.supplier_contact_validation(supplier, nation).collect()
    assert sorted(r.phone_ok for r in got) == [False, True]


def stop_inside_commit(mart, monkeypatch, table: str, partition: str) -> None:
    """The next overwrite stops when it has removed a partition but not yet replaced it."""
    write = mart.overwrite_partitions

    def stopping(df, name):
        if name != table:
            return write(df, name)
        monkeypatch.setattr(mart, "overwrite_partitions", write)
        folder = os.path.join(mart.location(table), partition)
        assert os.path.isdir(folder)
        shutil.rmtree(folder)  # made by this test
        raise Stopped

    monkeypatch.setattr(mart, "overwrite_partitions", stopping)


def test_keyed_update_stopped_inside_its_commit_loses_nothing(spark, mart, monkeypatch):
    create_keyed(mart, spark.range(1000).selectExpr("id as k", "id as v"), "keyed", ["k"], 4)
    changes = spark.createDataFrame([(i, -i) for i in range(1, 40)], "k long, v long")
    stop_inside_commit(mart, monkeypatch, "keyed", "key_bucket=2")
    with pytest.raises(Stopped):
        upsert(mart, "keyed", changes, merge_share=0)
    assert read_keyed(mart, "keyed").count() < 1000
    upsert(mart, "keyed", changes)
    assert {tuple(r) for r in read_keyed(mart, "keyed").collect()} == {
        (i, -i if 0 < i < 40 else i) for i in range(1000)}
    # A new table is not touched by what an old job left.
    stop_inside_commit(mart, monkeypatch, "keyed", "key_bucket=2")
    with pytest.raises(Stopped):
        upsert(mart, "keyed", changes, merge_share=0)
    create_keyed(mart, spark.range(5).selectExpr("id as k", "id as v"), "keyed", ["k"], 4)
    upsert(mart, "keyed", spark.createDataFrame([(9, 9)], "k long, v long"))
    assert read_keyed(mart, "keyed").count() == 6


def test_small_updates_write_little_and_merge_without_a_trace(spark, mart):
    """Bytes written follow the update; merging and a half-removed record change no row."""
    create_keyed(mart, spark.range(300_000).selectExpr(
        "if(id % 1000 = 0, null, id) as k", "id as v", "sha2(string(id), 256) as t"), "keyed", ["k"])
    before, size = set(mart.read("keyed").inputFiles()), mart.stored_bytes("keyed")
    want = {i: i for i in range(300_000) if i % 1000}
    for step in range(3):
        changes = spark.range(1 + step, 60 + step).selectExpr(
            "id as k", f"if(id = 50, null, id * -{step + 1}) as v", "'new' as t")
        upsert(mart, "keyed", changes, deleted=F.col("v").isNull())
        want |= {i: i * -(step + 1) for i in range(1 + step, 60 + step)}
    want.pop(50)
    assert set(mart.read("keyed").inputFiles()) == before
    assert mart.stored_bytes("keyed_updates") < size / 100

    def check():
        got = read_keyed(mart, "keyed")
        assert {r.k: r.v for r in got.where("k is not null").collect()} == want
        assert got.where("k is null").count() == 300

    check()
    old = mart.read("keyed_updates").where("update_number = 1").drop("update_number").checkpoint()
    merge_updates(mart, "keyed")
    assert mart.read("keyed_updates").isEmpty()
    check()
    # The oldest update is left behind, as after a stop during its removal.
    mart.overwrite_partitions(old.withColumn("update_number", F.lit(1)), "keyed_updates")
    check()
    upsert(mart, "keyed", spark.createDataFrame([(None, 1, "x"), (50, 5, "y")],
                                                "k long, v long, t string"))
    assert read_keyed(mart, "keyed").where("k is null").count() == 1
    assert read_keyed(mart, "keyed").where("k = 50").count() == 1


def test_gold_update_stopped_inside_its_commit_loses_nothing(spark, sf0001, mart, monkeypatch):
    M.refresh_all(mart, sf0001)
    before = rows(M.read_gold(mart))
    updated = mart.read(M.GOLD).where("ship_year = 2022 and ship_month = 4").limit(3).checkpoint()
    stop_inside_commit(mart, monkeypatch, M.GOLD, "ship_year=2022/ship_month=4")
    with pytest.raises(Stopped):
        replace_grains(mart, M.GOLD, updated)
    assert len(rows(M.read_gold(mart))) < len(before)
    replace_grains(mart, M.GOLD, updated)
    assert_same_rows(rows(M.read_gold(mart)), before)
