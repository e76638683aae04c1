"""Batch jobs of the supplier mart: landing, silver, gold, full refresh.

Each job function takes a :class:`~supplier_mart.sources.store.Mart` (where
the layers are stored) and the location of the raw sources.  The functions
named after a query take ``(spark, source_location)`` and return the
resulting DataFrame; they store their layers in the mart that belongs to
that source location.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplier_mart.functions import measures
from supplier_mart.functions.schemas import GOLD_COLUMNS, GRAIN, SILVER_COLUMNS
from supplier_mart.operators import layers
from supplier_mart.operators.profile import sample_rows
from supplier_mart.sources.store import Mart, mart_for
from supplier_mart.sources.tables import SOURCE_TABLES, read_sources, read_table

BRONZE = {k: f"{k}_bronze" for k in SOURCE_TABLES}
SILVER = "silver_supplier_analytics"
GOLD = "gold_supplier_analytics"
MONTH_PARTITIONS = ["ship_year", "ship_month"]
FEW_PLACES = 500_000  # suppliers whose names and places fit in the memory of every task
MONTH_PARTS = 8  # tasks that can share the gold rows of one month

ORDERS_COMMENT = "Bronze landing of the orders source for supplier analytics"


def with_ship_month(df: DataFrame) -> DataFrame:
    """Add ship_year and ship_month (1-12), NULL when ship_date is NULL."""
    return (df.withColumn("ship_year", F.year("ship_date"))
              .withColumn("ship_month", F.month("ship_date")))


def _balanced_by_month(df: DataFrame) -> DataFrame:
    # Rebalance on the partition columns: adaptive execution splits large
    # months into several tasks and merges small ones, so each month folder
    # gets a few right-sized files instead of one file per writing task.
    return df.hint("rebalance", *MONTH_PARTITIONS)


# ---------------------------------------------------------------- landing

LOAD_ID = "load_id"
SOURCE_LOAD = "source"


def land_table(mart: Mart, sources: dict[str, DataFrame], table: str,
               for_loads: bool = False) -> DataFrame:
    """Land one raw source as ``<table>_bronze``; contents and definition replaced."""
    if for_loads and table == "lineitem":
        return land_for_loads(mart, sources[table])
    comment = ORDERS_COMMENT if table == "orders" else None
    return mart.write(layers.land(sources[table]), BRONZE[table], comment=comment)


def land_for_loads(mart: Mart, lines: DataFrame) -> DataFrame:
    """Land the line items so that dropped files can be added to them.

    The table is partitioned by ``load_id``: the landed source is load
    'source', and each ingest of files adds its own load, which a rerun of
    that ingest overwrites instead of appending twice.
    """
    mart.write(layers.land(lines).withColumn(LOAD_ID, F.lit(SOURCE_LOAD)), BRONZE["lineitem"],
               partition_by=[LOAD_ID])
    return read_bronze(mart, "lineitem")


def read_bronze(mart: Mart, table: str) -> DataFrame:
    """A stored bronze table with exactly its source columns."""
    return mart.read(BRONZE[table]).drop(LOAD_ID)


def land_all(mart: Mart, sources: dict[str, DataFrame], for_loads: bool = False) -> dict[str, DataFrame]:
    """Land all five sources.

    The landings are independent Spark jobs, so they are submitted
    together from a small thread pool: the small tables run alongside the
    line items instead of waiting for them.
    """
    with ThreadPoolExecutor(max_workers=len(SOURCE_TABLES)) as pool:
        futures = {t: pool.submit(land_table, mart, sources, t, for_loads) for t in SOURCE_TABLES}
        return {t: f.result() for t, f in futures.items()}


def stored_bronze(mart: Mart) -> dict[str, DataFrame]:
    return {t: read_bronze(mart, t) for t in SOURCE_TABLES}


# ---------------------------------------------------------------- silver / gold

def build_silver(mart: Mart) -> DataFrame:
    """Build the silver fact from the stored bronze tables and store it.

    Stored partitioned by ship year and month so that date-bounded readers,
    and the incremental gold refresh, scan only their months, and by load so
    that the refresh can replace the rows of one load of files.
    """
    b = stored_bronze(mart)
    with mart.staged(layers.supplier_places(b["supplier"], b["nation"], b["region"])) as places:
        silver = layers.enrich_lines(b["lineitem"], b["orders"], b["supplier"],
                                     b["nation"], b["region"],
                                     lambda lines: _balanced_by_month(with_ship_month(lines)), places,
                                     places_last=places.count() <= FEW_PLACES)
        mart.write(with_ship_month(silver).withColumn(LOAD_ID, F.lit(SOURCE_LOAD)),
                   SILVER, partition_by=[*MONTH_PARTITIONS, LOAD_ID])
    return read_silver(mart)


def read_silver(mart: Mart) -> DataFrame:
    return mart.read(SILVER).select(*SILVER_COLUMNS)


def gold_by_month(silver: DataFrame) -> DataFrame:
    """Gold rows divided by ship month.

    Lines are divided by ship month and order before they are aggregated, so
    they move once, for the metrics and for the month folders.
    """
    parts = [*MONTH_PARTITIONS, "part"]
    lines = with_ship_month(silver).withColumn(
        "part", F.pmod(F.xxhash64("order_key"), F.lit(MONTH_PARTS))).repartition(*parts)
    return with_ship_month(layers.supplier_metrics(lines, parts))


def build_gold(mart: Mart) -> DataFrame:
    """Aggregate the stored silver fact into gold and store it by ship month."""
    mart.write(gold_by_month(read_silver(mart)), GOLD, partition_by=MONTH_PARTITIONS)
    return read_gold(mart)


def read_gold(mart: Mart) -> DataFrame:
    return mart.read(GOLD).select(*GOLD_COLUMNS)


def refresh_all(mart: Mart, source_location: str, for_loads: bool = False) -> dict[str, DataFrame]:
    """Full refresh in the fixed order bronze, silver, gold.

    ``for_loads`` lays out the line items so that dropped files can follow.

    Every stored table is rewritten from the current sources, so a rerun
    after a stop at any point rebuilds the same seven tables.
    """
    sources = read_sources(mart.spark, source_location)
    out = {BRONZE[t]: df for t, df in land_all(mart, sources, for_loads).items()}
    out[SILVER] = build_silver(mart)
    out[GOLD] = build_gold(mart)
    return out


# ---------------------------------------------------------------- queries

def land_lineitem(spark: SparkSession, source_location: str) -> DataFrame:
    """Land src_lineitem as lineitem_bronze and return the stored table."""
    return land_table(mart_for(spark, source_location, "landing"),
                      read_sources(spark, source_location), "lineitem")


def land_orders(spark: SparkSession, source_location: str) -> DataFrame:
    """Land src_orders as orders_bronze, with its table comment."""
    return land_table(mart_for(spark, source_location, "landing"),
                      read_sources(spark, source_location), "orders")


def land_supplier(spark: SparkSession, source_location: str) -> DataFrame:
    """Land src_supplier as supplier_bronze."""
    return land_table(mart_for(spark, source_location, "landing"),
                      read_sources(spark, source_location), "supplier")


def land_nation(spark: SparkSession, source_location: str) -> DataFrame:
    """Land src_nation as nation_bronze."""
    return land_table(mart_for(spark, source_location, "landing"),
                      read_sources(spark, source_location), "nation")


def land_region(spark: SparkSession, source_location: str) -> DataFrame:
    """Land src_region as region_bronze."""
    return land_table(mart_for(spark, source_location, "landing"),
                      read_sources(spark, source_location), "region")


def _conformed(spark, source_location, table):
    return layers.conform(read_table(spark, source_location, SOURCE_TABLES[table]), table)


def conform_lineitem(spark: SparkSession, source_location: str) -> DataFrame:
    """Typed, renamed order lines."""
    return _conformed(spark, source_location, "lineitem")


def conform_orders(spark: SparkSession, source_location: str) -> DataFrame:
    """Typed, renamed orders."""
    return _conformed(spark, source_location, "orders")


def conform_supplier(spark: SparkSession, source_location: str) -> DataFrame:
    """Typed, renamed suppliers (phone and balance kept)."""
    return _conformed(spark, source_location, "supplier")


def conform_nation(spark: SparkSession, source_location: str) -> DataFrame:
    """Typed, renamed nations."""
    return _conformed(spark, source_location, "nation")


def conform_region(spark: SparkSession, source_location: str) -> DataFrame:
    """Typed, renamed regions."""
    return _conformed(spark, source_location, "region")


def silver_supplier_analytics(spark: SparkSession, source_location: str) -> DataFrame:
    """Land the sources, build silver from the stored bronze tables, return it."""
    mart = mart_for(spark, source_location, "silver")
    land_all(mart, read_sources(spark, source_location))
    return build_silver(mart)


def gold_supplier_analytics(spark: SparkSession, source_location: str) -> DataFrame:
    """Refresh bronze and silver, build gold from the stored silver, return it."""
    return refresh_all(mart_for(spark, source_location, "gold"), source_location)[GOLD]


def refresh_all_layers(spark: SparkSession, source_location: str) -> DataFrame:
    """The batch entry point: refresh all seven tables and return stored gold."""
    return refresh_all(mart_for(spark, source_location), source_location)[GOLD]


def partitioned_silver_write(spark: SparkSession, source_location: str) -> DataFrame:
    """Store silver in a folder partitioned by ship year and month; read it back.

    The folder is replaced on every run.  Reading a single month back prunes
    to that month's folder.
    """
    mart = mart_for(spark, source_location, "partitioned")
    s = read_sources(spark, source_location)
    silver = with_ship_month(layers.enrich_lines(
        s["lineitem"], s["orders"], s["supplier"], s["nation"], s["region"]))
    path = mart.location("silver_by_month")
    _balanced_by_month(silver).write.mode("overwrite").partitionBy(
        *MONTH_PARTITIONS).parquet(path)
    return spark.read.schema(silver.schema).parquet(path).select(
        *SILVER_COLUMNS, *MONTH_PARTITIONS)


def preview_metrics(spark: SparkSession, source_location: str) -> DataFrame:
    """Metric preview from the sources, no orders join, signed delays."""
    s = read_sources(spark, source_location)
    return layers.preview_metrics(s["lineitem"], s["supplier"], s["nation"], s["region"])


def preview_sample(spark: SparkSession, source_location: str) -> DataFrame:
    """First 100 preview rows in grain order, NULLs first."""
    return sample_rows(preview_metrics(spark, source_location), 100, order_by=GRAIN)


# ---------------------------------------------------------------- per-line measures

def _lines(spark: SparkSession, source_location: str) -> DataFrame:
    return read_table(spark, source_location, "src_lineitem")


def line_revenue(spark: SparkSession, source_location: str) -> DataFrame:
    """Gross and net revenue of every order line; net applies the discount, never tax."""
    li = _lines(spark, source_location)
    return li.select("l_orderkey", "l_linenumber",
                     measures.gross_revenue("l_extendedprice").alias("gross_revenue"),
                     measures.net_revenue("l_extendedprice", "l_discount").alias("net_revenue"))


def delivery_flags(spark: SparkSession, source_location: str) -> DataFrame:
    """On-time and late flags of every order line against its committed date."""
    li = _lines(spark, source_location)
    return li.select("l_orderkey", "l_linenumber",
                     measures.on_time_flag("l_receiptdate", "l_commitdate").alias("on_time_flag"),
                     measures.late_flag("l_receiptdate", "l_commitdate").alias("late_flag"))


def ship_delay(spark: SparkSession, source_location: str) -> DataFrame:
    """Signed delivery delay of every line, and the delay floored at zero."""
    li = _lines(spark, source_location)
    return li.select(
        "l_orderkey", "l_linenumber",
        measures.delay_days("l_receiptdate", "l_commitdate", signed=True)
        .alias("signed_delay_days"),
        measures.delay_days("l_receiptdate", "l_commitdate").alias("ship_delay_days"))


# ---------------------------------------------------------------- date-bounded readers

def _month_bounds(start: str | None, end: str | None):
    """A partition-column filter for ship months from ``start`` to ``end`` (ISO dates)."""
    month = F.col("ship_year") * 100 + F.col("ship_month")
    cond = F.lit(True)
    if start:
        y, m = int(start[:4]), int(start[5:7])
        cond = cond & (month >= F.lit(y * 100 + m))
    if end:
        y, m = int(end[:4]), int(end[5:7])
        cond = cond & (month <= F.lit(y * 100 + m))
    return cond


def read_silver_between(mart: Mart, start: str | None = None, end: str | None = None) -> DataFrame:
    """Stored silver rows shipped from ``start`` to ``end`` (inclusive ISO dates).

    The month condition is on the partition columns, so only the folders of
    those months are listed and read; the date condition then trims the
    first and last month.
    """
    rows = mart.read(SILVER).where(_month_bounds(start, end))
    if start:
        rows = rows.where(F.col("ship_date") >= F.lit(start).cast("date"))
    if end:
        rows = rows.where(F.col("ship_date") <= F.lit(end).cast("date"))
    return rows.select(*SILVER_COLUMNS)


def read_gold_between(mart: Mart, start: str | None = None, end: str | None = None) -> DataFrame:
    """Stored gold grains shipped from ``start`` to ``end``, pruned to their months."""
    rows = mart.read(GOLD).where(_month_bounds(start, end))
    if start:
        rows = rows.where(F.col("ship_date") >= F.lit(start).cast("date"))
    if end:
        rows = rows.where(F.col("ship_date") <= F.lit(end).cast("date"))
    return rows.select(*GOLD_COLUMNS)
