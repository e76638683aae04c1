"""Jobs over dropped line-item files: ingest, quarantine, merge, the incremental
gold refresh they feed, and the full refresh from files and order changes.

New files form a load.  The ledger records which files belong to it before
anything else is written, every table keeps the load's rows in partitions of
its own, and a load counts as finished, for the file tables and for gold, only
after its last write.  A job that was stopped finishes the loads it had begun,
over the same files, before it takes new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplier_mart.functions.schemas import GRAIN, LINEITEM_COLUMNS
from supplier_mart.operators import layers
from supplier_mart.operators.changes import apply_changes, order_base
from supplier_mart.operators.merge import LINE_KEY, latest_file_lines, merge_lines
from supplier_mart.operators.reconcile import gold_changes
from supplier_mart.plans import mart as M
from supplier_mart.sources import lineitem_files as LF
from supplier_mart.sources.keyed import create_keyed, read_keyed, upsert
from supplier_mart.sources.months import in_months, replace_grains, same_grain
from supplier_mart.sources.store import Mart, mart_for
from supplier_mart.sources.tables import read_sources, read_table

LEDGER = "ingested_files"
FINISHED = "finished_loads"
FILE_LINES = "lineitem_file_lines"
QUARANTINE = "lineitem_file_quarantine"
WITHDRAWN = "withdrawn_files"

FILE_LINE_COLUMNS = LINEITEM_COLUMNS + ["file_name", "line_no"]


def reset_file_tables(mart: Mart, files: DataFrame) -> None:
    """Create (or empty) the ledger, valid-line and quarantine tables and the load marks."""
    parsed = LF.parse_lines(files.limit(0)).withColumn(M.LOAD_ID, F.lit(""))
    mart.write(parsed.select(F.lit(True).alias("done"), F.lit("").alias("step"), M.LOAD_ID),
               FINISHED, partition_by=["step", M.LOAD_ID])
    mart.write(parsed.select("file_name", M.LOAD_ID), LEDGER, partition_by=[M.LOAD_ID])
    mart.write(parsed.where(F.col("reason").isNull())
               .select(*FILE_LINE_COLUMNS, "arrived_at", M.LOAD_ID), FILE_LINES,
               partition_by=[M.LOAD_ID])
    mart.write(LF.quarantined_lines(parsed).withColumn(M.LOAD_ID, F.lit("")), QUARANTINE,
               partition_by=[M.LOAD_ID])


def unfinished_loads(mart: Mart, step: str) -> list[str]:
    """Loads in the ledger that have not finished ``step`` ('lines' or 'gold'), oldest first."""
    done = mart.read(FINISHED).where(F.col("step") == step).select(M.LOAD_ID)
    return [r[0] for r in mart.read(LEDGER).select(M.LOAD_ID).distinct()
            .join(done, M.LOAD_ID, "left_anti").orderBy(M.LOAD_ID).collect()]


def _finish(mart: Mart, load: str, step: str) -> None:
    mart.overwrite_partitions(mart.spark.range(1).select(
        F.lit(True).alias("done"), F.lit(step).alias("step"), F.lit(load).alias(M.LOAD_ID)), FINISHED)


def load_id_of(fresh: DataFrame) -> str | None:
    """A deterministic id for a set of new files: latest arrival, file count and
    an order-independent fingerprint of the names.  Only this one short
    string reaches the driver."""
    names = fresh.select("file_name", "arrived_at").groupBy("file_name").agg(
        F.max("arrived_at").alias("a"))
    row = names.agg(
        F.max("a").cast("string").alias("last"), F.count(F.lit(1)).alias("n"),
        F.sum(F.pmod(F.xxhash64("file_name"), F.lit(1000000007))).alias("h")).first()
    if row is None or row["n"] == 0:
        return None
    return f"files-{row['last']}-{row['n']}-{row['h']}".replace(" ", "T").replace(":", "")


def ingest_load(mart: Mart, files: DataFrame, load: str, bronze: str | None) -> None:
    """Parse the files of one recorded load and store their lines under its id."""
    names = mart.read(LEDGER).where(F.col(M.LOAD_ID) == load).select("file_name")
    own = files.join(names, "file_name", "left_semi")
    with mart.staged(LF.parse_lines(LF.earliest_copies(own))
                     .withColumn(M.LOAD_ID, F.lit(load))) as parsed:
        valid = parsed.where(F.col("reason").isNull())
        mart.overwrite_partitions(valid, FILE_LINES)
        if bronze:
            mart.overwrite_partitions(valid, bronze)
        mart.overwrite_partitions(LF.quarantined_lines(parsed).withColumn(M.LOAD_ID, F.lit(load)),
                                  QUARANTINE)
    _finish(mart, load, "lines")


def ingest_new_files(mart: Mart, files: DataFrame,
                     bronze: str | None = M.BRONZE["lineitem"]) -> DataFrame:
    """Ingest every file whose name is new; return the valid lines this run stored.

    Valid lines go to the file-line table and, when ``bronze`` is given, to
    the bronze line items; invalid lines go to the quarantine.
    """
    if not mart.exists(LEDGER):
        reset_file_tables(mart, files)
    loads = unfinished_loads(mart, "lines")
    for load in loads:
        ingest_load(mart, files, load, bronze)
    fresh = files.join(mart.read(LEDGER).select("file_name"), "file_name", "left_anti")
    load = load_id_of(fresh)
    if load is not None:
        mart.overwrite_partitions(
            fresh.select("file_name").distinct().withColumn(M.LOAD_ID, F.lit(load)), LEDGER)
        ingest_load(mart, files, load, bronze)
        loads.append(load)
    return mart.read(FILE_LINES).where(F.col(M.LOAD_ID).isin(loads)).select(*LINEITEM_COLUMNS)


def ingest_lineitem_files(spark: SparkSession, source_location: str) -> DataFrame:
    """Land src_lineitem, ingest every dropped file once; return the valid lines."""
    mart = mart_for(spark, source_location, "files")
    files = read_table(spark, source_location, "lineitem_files")
    M.land_for_loads(mart, read_table(spark, source_location, "src_lineitem"))
    reset_file_tables(mart, files)
    ingest_new_files(mart, files)
    return mart.read(FILE_LINES).select(*FILE_LINE_COLUMNS)


def lineitem_file_quarantine(spark: SparkSession, source_location: str) -> DataFrame:
    """Malformed lines of the dropped files, stored and returned."""
    mart = mart_for(spark, source_location, "quarantine")
    files = read_table(spark, source_location, "lineitem_files")
    _, bad = LF.ingest(files)
    return mart.write(bad, QUARANTINE)


def merge_file_lines(spark: SparkSession, source_location: str) -> DataFrame:
    """Land src_lineitem, then upsert the valid file lines into it in place."""
    mart = mart_for(spark, source_location, "merge")
    table = M.BRONZE["lineitem"]
    create_keyed(mart, read_table(spark, source_location, "src_lineitem").select(*LINEITEM_COLUMNS),
                 table, LINE_KEY)
    parsed = LF.parse_lines(LF.earliest_copies(
        read_table(spark, source_location, "lineitem_files")))
    upsert(mart, table, latest_file_lines(parsed.where(F.col("reason").isNull())))
    return read_keyed(mart, table)


def refresh_gold(mart: Mart) -> DataFrame:
    """Bring stored silver and gold up to date with all ingested loads of files.

    The silver rows of a load go to partitions of its own.  Gold is recomputed
    only for the grains these rows touch, from the stored silver of their ship
    months; the other grains keep their stored rows.
    """
    for load in unfinished_loads(mart, "gold"):
        b = M.stored_bronze(mart)
        lines = mart.read(FILE_LINES).where(F.col(M.LOAD_ID) == load).select(*LINEITEM_COLUMNS)
        with mart.staged(M.with_ship_month(layers.enrich_lines(
                lines, b["orders"], b["supplier"], b["nation"], b["region"]))) as new:
            mart.overwrite_partitions(new.withColumn(M.LOAD_ID, F.lit(load))
                                      .hint("rebalance", *M.MONTH_PARTITIONS), M.SILVER)
            touched = mart.read(M.SILVER).where(in_months(new)).alias("s").join(
                new.select(*GRAIN).alias("n"), same_grain("s", "n"), "left_semi")
            with mart.staged(M.with_ship_month(layers.supplier_metrics(
                    touched.select(*M.SILVER_COLUMNS)))) as gold:
                replace_grains(mart, M.GOLD, gold)
        _finish(mart, load, "gold")
    return M.read_gold(mart)


def gold_incremental_refresh(spark: SparkSession, source_location: str) -> DataFrame:
    """Full refresh from the sources, then ingest the dropped files and
    refresh only the gold grains their lines touch; return stored gold."""
    mart = mart_for(spark, source_location, "incremental")
    M.refresh_all(mart, source_location, for_loads=True)
    files = read_table(spark, source_location, "lineitem_files")
    reset_file_tables(mart, files)
    ingest_new_files(mart, files)
    return refresh_gold(mart)


def refresh_with_feeds(mart: Mart, source_location: str) -> DataFrame:
    """Rebuild all layers with the dropped files and the order changes applied.

    Corrected lines and orders replace the landed ones, lines of deleted orders
    leave silver and gold, and lines whose order comes with the feed enter them.
    Each table is written once, from the inputs or the stored layer before it,
    so a rerun after a stop at any point, over the same or more feed rows, ends
    in the tables of an uninterrupted run.  Withdrawn files stay out.
    """
    sources = read_sources(mart.spark, source_location)
    files = read_table(mart.spark, source_location, "lineitem_files")
    if mart.exists(WITHDRAWN):
        files = files.join(mart.read(WITHDRAWN).select("file_name"), "file_name", "left_anti")
    changes = read_table(mart.spark, source_location, "order_changes")
    with mart.staged(LF.parse_lines(LF.earliest_copies(files))) as parsed:
        mart.write(LF.quarantined_lines(parsed), QUARANTINE)
        M.land_all(mart, sources | {
            "lineitem": merge_lines(sources["lineitem"], parsed.where(F.col("reason").isNull())),
            "orders": apply_changes(order_base(sources["orders"]), changes)})
    M.build_silver(mart)
    return M.build_gold(mart)


def refresh_from_feeds(spark: SparkSession, source_location: str) -> DataFrame:
    """Refresh the mart from the sources and both feeds; return stored gold."""
    return refresh_with_feeds(mart_for(spark, source_location, "feeds"), source_location)


def forget_withdrawals(mart: Mart) -> None:
    """Create (or empty) the table of withdrawn files, one partition each."""
    mart.write(mart.spark.createDataFrame([], "withdrawn boolean, file_name string"), WITHDRAWN,
               partition_by=["file_name"])


def withdraw_file(mart: Mart, source_location: str, file_name: str) -> DataFrame:
    """Take all that a dropped file brought out of the layers; return stored gold.

    Lines that it had replaced come back in the version that wins without it.
    The name is recorded first, so that a rerun after a stop finishes the work, and
    no later refresh or delivery under that name brings the file back.  The layers are
    rebuilt as a whole.  The name of no file changes nothing.
    """
    files = read_table(mart.spark, source_location, "lineitem_files")
    if files.where(F.col("file_name") == file_name).isEmpty():
        return M.read_gold(mart)
    if not mart.exists(WITHDRAWN):
        forget_withdrawals(mart)
    mart.overwrite_partitions(mart.spark.range(1).select(
        F.lit(True).alias("withdrawn"), F.lit(file_name).alias("file_name")), WITHDRAWN)
    return refresh_with_feeds(mart, source_location)


def withdraw_line_file(spark: SparkSession, source_location: str,
                       file_name: str | None = None) -> DataFrame:
    """Refresh the mart from the feeds, then undo one dropped file, by default the last to arrive."""
    mart = mart_for(spark, source_location, "withdrawal")
    forget_withdrawals(mart)
    gold = refresh_with_feeds(mart, source_location)
    if file_name is None:
        last = (read_table(spark, source_location, "lineitem_files").groupBy("file_name")
                .agg(F.min("arrived_at").alias("arrived_at"))
                .orderBy(F.desc("arrived_at"), F.desc("file_name")).first())
        if last is None:
            return gold
        file_name = last["file_name"]
    return withdraw_file(mart, source_location, file_name)


def gold_change_feed(spark: SparkSession, source_location: str) -> DataFrame:
    """Store and return the gold rows that the feeds add, change or remove."""
    mart = mart_for(spark, source_location, "change_feed")
    s = read_sources(spark, source_location)
    with mart.staged(layers.supplier_places(s["supplier"], s["nation"], s["region"])) as places:
        before = layers.supplier_metrics(layers.enrich_lines(
            s["lineitem"], s["orders"], s["supplier"], s["nation"], s["region"], places=places,
            places_last=places.count() <= M.FEW_PLACES))
        return mart.write(gold_changes(before, refresh_with_feeds(mart, source_location)),
                          "gold_change_feed")
