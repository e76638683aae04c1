"""Structured Streaming jobs of the supplier mart.

Every job keeps its progress (and aggregation state) in a checkpoint folder
on shared storage, so it can stop at any point and restart without losing
or repeating input.  Sinks are written from ``foreachBatch`` in a way that
is idempotent per batch: a batch re-executed after a failure replaces what
its first attempt wrote instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from supplier_mart.functions.measures import trimmed_upper
from supplier_mart.functions.schemas import LINEITEM_COLUMNS
from supplier_mart.operators import changes as C
from supplier_mart.operators import layers
from supplier_mart.sources import lineitem_files as LF
from supplier_mart.sources.keyed import upsert
from supplier_mart.sources.months import MONTHS, replace_grains
from supplier_mart.sources.store import Mart


def _start(df_writer, checkpoint: str, available_now: bool, processing_time: str | None):
    w = df_writer.option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


# ------------------------------------------------------ supplier delivery counts

def delivery_counts(lines: DataFrame) -> DataFrame:
    """Running on-time, late and open line counts per supplier (stateful)."""
    receipt, commit = F.col("l_receiptdate"), F.col("l_commitdate")
    return (lines.where(F.col("l_suppkey").isNotNull()).groupBy("l_suppkey").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(receipt <= commit).alias("on_time_lines"),
        F.count_if(receipt > commit).alias("late_lines"),
        F.count_if(receipt.isNull()).alias("open_lines")))


def start_delivery_counts(mart: Mart, lines: DataFrame, checkpoint: str,
                          table: str = "supplier_delivery_counts",
                          available_now: bool = False,
                          processing_time: str | None = None) -> StreamingQuery:
    """Maintain ``table`` with the counts after every micro-batch.

    The aggregation state lives in the checkpoint; each batch emits the
    complete (per-supplier, so small) result, which replaces the table.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        mart.write(batch, table)

    w = delivery_counts(lines).writeStream.outputMode("complete").foreachBatch(sink)
    return _start(w, checkpoint, available_now, processing_time)


# ------------------------------------------------------ order change feed

def latest_change_state(changes: DataFrame) -> DataFrame:
    """Latest change per order key as streaming state.

    ``max`` over (changed_at, change_id, ...) is order-insensitive: a late
    or repeated older change can never replace a newer one, and an older
    insert can never undo a newer delete.
    """
    return C.latest_changes(changes.withColumn("change_op", trimmed_upper("change_op")))


def start_order_changes(mart: Mart, changes: DataFrame, checkpoint: str,
                        table: str = "orders_current", available_now: bool = False,
                        processing_time: str | None = None) -> StreamingQuery:
    """Apply the change feed continuously to stored keyed table ``table``.

    The stream's state remembers the latest applied change per order; each
    batch emits the orders it touched and rewrites only their key buckets.
    Upserting the same batch twice gives the same table, so a batch replayed
    after a restart does no harm.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert(mart, table, batch, deleted=F.col("change_op") == "DELETE")

    w = latest_change_state(changes).writeStream.outputMode("update").foreachBatch(sink)
    return _start(w, checkpoint, available_now, processing_time)


# ------------------------------------------------------ windowed change counts

def hourly_change_counts(changes: DataFrame, lateness: str = "1 day") -> DataFrame:
    """Changes per hour of change time, closed by a watermark.

    The change time has no time zone, while watermarks need an instant, so it
    is read as UTC: the result is the same in every session.  Redelivered changes are dropped within the watermark; changes later
    than the watermark are dropped as too late.
    """
    ev = changes.withColumn("event_time", F.make_timestamp_ltz(
        *[F.date_part(F.lit(part), "changed_at") for part in (
            "YEAR", "MONTH", "DAY", "HOUR", "MINUTE", "SECOND")], F.lit("UTC")))
    return (ev.withWatermark("event_time", lateness)
              .dropDuplicatesWithinWatermark(["change_id"])
              .groupBy(F.window("event_time", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("change_count"))
              .select(F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "change_count"))


def start_hourly_change_counts(changes: DataFrame, checkpoint: str, path: str,
                               lateness: str = "1 day", available_now: bool = False,
                               processing_time: str | None = None) -> StreamingQuery:
    """Append each closed hour to a Parquet folder (exactly once, via the file sink log)."""
    w = (hourly_change_counts(changes, lateness).writeStream.outputMode("append")
         .format("parquet").option("path", path))
    return _start(w, checkpoint, available_now, processing_time)


# ------------------------------------------------------ dropped line-item files

FILE_LINES = "stream_file_lines"
FILE_QUARANTINE = "stream_file_quarantine"
FILE_LEDGER = "stream_file_ledger"


def create_file_sinks(mart: Mart, files: DataFrame) -> None:
    """Create the empty valid-line, quarantine and ledger tables, by batch id."""
    parsed = LF.parse_lines(files.limit(0)).withColumn("batch_id", F.lit(0).cast("bigint"))
    mart.write(parsed.select(*LINEITEM_COLUMNS, "file_name", "line_no", "arrived_at", "batch_id"),
               FILE_LINES, partition_by=["batch_id"])
    mart.write(parsed.select("file_name", "line_no", "line", "reason", "batch_id"),
               FILE_QUARANTINE, partition_by=["batch_id"])
    mart.write(parsed.select("file_name", "arrived_at", "batch_id"), FILE_LEDGER,
               partition_by=["batch_id"])


def start_lineitem_files(mart: Mart, files: DataFrame, checkpoint: str,
                         available_now: bool = False,
                         processing_time: str | None = None) -> StreamingQuery:
    """Ingest arriving files continuously, each file name once, exactly once.

    A ledger records the first arrival of every file name.  Batch ``n``
    consults only ledger entries of earlier batches, and writes its valid
    lines, quarantined lines and ledger entries to partition
    ``batch_id = n`` by partition overwrite; a batch replayed after a crash
    therefore ends in exactly the rows of its first attempt.  Valid lines that
    are in place already stay untouched, as other streams may be reading them.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        ledger = mart.read(FILE_LEDGER).where(F.col("batch_id") < batch_id)
        seen = ledger.groupBy("file_name").agg(F.min("arrived_at").alias("__seen"))
        first = batch.groupBy("file_name").agg(F.min("arrived_at").alias("__first"))
        with mart.staged(first.join(seen, "file_name", "left").select(
                "file_name", F.coalesce("__seen", "__first").alias("arrived_at"),
                F.col("__seen").isNull().alias("__new"))) as chosen:
            kept = batch.join(chosen.select("file_name", "arrived_at"),
                              ["file_name", "arrived_at"], "left_semi")
            # Parsed once, used by both sinks of this batch.
            parsed = LF.parse_lines(kept).withColumn(
                "batch_id", F.lit(batch_id).cast("bigint")).persist()
            try:
                if mart.read(FILE_LINES).where(F.col("batch_id") == batch_id).isEmpty():
                    mart.overwrite_partitions(parsed.where(F.col("reason").isNull()), FILE_LINES)
                mart.overwrite_partitions(parsed.where(F.col("reason").isNotNull()),
                                          FILE_QUARANTINE)
            finally:
                parsed.unpersist()
            mart.overwrite_partitions(
                chosen.where("__new").withColumn("batch_id", F.lit(batch_id).cast("bigint")),
                FILE_LEDGER)

    w = files.writeStream.foreachBatch(sink)
    return _start(w, checkpoint, available_now, processing_time)


# ------------------------------------------------------ streaming gold metrics

def gold_state(lines: DataFrame, orders: DataFrame, supplier: DataFrame,
               nation: DataFrame, region: DataFrame) -> DataFrame:
    """Streaming gold: streamed lines joined to static dimensions, then
    aggregated per grain with the aggregation state in the checkpoint."""
    silver = layers.enrich_lines(lines, orders, supplier, nation, region)
    return layers.supplier_metrics(silver)


def create_gold_sink(mart: Mart, gold_shape: DataFrame, table: str) -> None:
    mart.write(gold_shape.limit(0).withColumn("ship_year", F.year("ship_date"))
               .withColumn("ship_month", F.month("ship_date")), table,
               partition_by=MONTHS)


def start_gold_metrics(mart: Mart, lines: DataFrame, orders: DataFrame,
                       supplier: DataFrame, nation: DataFrame, region: DataFrame,
                       checkpoint: str, table: str = "gold_streaming",
                       available_now: bool = False,
                       processing_time: str | None = None) -> StreamingQuery:
    """Keep the stored gold table current as lines stream in.

    Each batch emits the full metrics of the grains it touched; the sink
    replaces those grains inside their ship-month partitions (untouched
    months are not rewritten).  Replaying a batch rewrites the same rows.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        with mart.staged(batch.withColumn("ship_year", F.year("ship_date"))
                         .withColumn("ship_month", F.month("ship_date"))) as updated:
            replace_grains(mart, table, updated)

    w = gold_state(lines, orders, supplier, nation, region).writeStream \
        .outputMode("update").foreachBatch(sink)
    return _start(w, checkpoint, available_now, processing_time)
