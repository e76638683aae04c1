"""Supplier analytics over the silver fact.

Every report first aggregates lines to its finest grain with a partial
(map-side) aggregation, so a hot supplier never lands in one task as raw
rows; windows, rollups and cubes then run over those small aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplier_mart.functions import measures as M


def _rate(num: str, den) -> "F.Column":
    return M.safe_ratio(F.col(num), den)


def supplier_scorecard(silver: DataFrame) -> DataFrame:
    """Volume, revenue, on-time share and mean delay per supplier and geography."""
    keys = ["supplier_key", "nation_key", "region_key"]
    agg = silver.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_line_items"),
        F.count_distinct("order_key").alias("total_orders"),
        F.sum("gross_revenue").alias("gross_revenue"),
        F.sum("net_revenue").alias("net_revenue"),
        F.sum("on_time_flag").cast("bigint").alias("on_time_shipments"),
        F.sum("late_flag").cast("bigint").alias("late_shipments"),
        F.avg("ship_delay_days").cast("double").alias("average_ship_delay_days"))
    return agg.select(
        *keys, "total_line_items", "total_orders", "gross_revenue", "net_revenue",
        "on_time_shipments", "late_shipments",
        _rate("on_time_shipments", F.col("on_time_shipments") + F.col("late_shipments"))
        .alias("on_time_rate"),
        "average_ship_delay_days")


def geography_rollup(silver: DataFrame) -> DataFrame:
    """Revenue and delivery per nation, per region and in total.

    Lines are aggregated once per (region, nation); the rollup then runs
    over those few rows, since every measure is additive.
    """
    nations = silver.groupBy("region_key", "nation_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("net_revenue").alias("net"),
        F.sum("late_flag").cast("bigint").alias("late"),
        F.sum("on_time_flag").cast("bigint").alias("on_time"))
    sums = [F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_line_items"),
            F.sum("net").alias("net_revenue"),
            F.sum("late").cast("bigint").alias("late_shipments"),
            F.sum("on_time").cast("bigint").alias("on_time")]
    # Nation and region levels from a rollup; the total from a global
    # aggregate, which yields its one row even when there are no lines.
    levels = (nations.rollup("region_key", "nation_key")
              .agg(F.grouping_id().alias("gid"), *sums).where(F.col("gid") < 3))
    total = nations.agg(*sums).select(
        F.lit(3).cast(levels.schema["gid"].dataType).alias("gid"),
        F.lit(None).cast("bigint").alias("region_key"),
        F.lit(None).cast("bigint").alias("nation_key"),
        "total_line_items", "net_revenue", "late_shipments", "on_time")
    rolled = levels.unionByName(total)
    level = (F.when(F.col("gid") == 0, "nation")
              .when(F.col("gid") == 1, "region").otherwise("total"))
    return rolled.select(
        level.alias("level"), "region_key", "nation_key", "total_line_items",
        F.col("net_revenue").cast("decimal(38,8)").alias("net_revenue"),
        "late_shipments",
        _rate("on_time", F.col("on_time") + F.col("late_shipments")).alias("on_time_rate"))


def supplier_monthly_trend(silver: DataFrame) -> DataFrame:
    """Volume, net revenue and lateness per supplier and ship month."""
    agg = silver.groupBy("supplier_key",
                         F.trunc("ship_date", "month").alias("ship_month")).agg(
        F.count(F.lit(1)).alias("total_line_items"),
        F.sum("net_revenue").alias("net_revenue"),
        F.sum("late_flag").cast("bigint").alias("late_shipments"),
        F.sum("on_time_flag").cast("bigint").alias("on_time"))
    return agg.select(
        "supplier_key", "ship_month", "total_line_items", "net_revenue", "late_shipments",
        _rate("on_time", F.col("on_time") + F.col("late_shipments")).alias("on_time_rate"))


def supplier_rank_in_nation(silver: DataFrame, top: int = 5) -> DataFrame:
    """Top suppliers of each nation by net revenue (NULL last, ties by key)."""
    per = silver.groupBy("nation_key", "supplier_key").agg(
        F.sum("net_revenue").alias("net_revenue"))
    w = Window.partitionBy("nation_key").orderBy(
        F.col("net_revenue").desc_nulls_last(), F.col("supplier_key").asc())
    return (per.withColumn("rank", F.row_number().over(w).cast("int"))
               .where(F.col("rank") <= top)
               .select("nation_key", "rank", "supplier_key", "net_revenue"))


def ship_mode_performance(silver: DataFrame) -> DataFrame:
    """Volume, lateness and mean signed delay per reconciled ship mode."""
    agg = silver.groupBy(M.normalized_text("ship_mode").alias("ship_mode")).agg(
        F.count(F.lit(1)).alias("total_line_items"),
        F.sum("on_time_flag").cast("bigint").alias("on_time_shipments"),
        F.sum("late_flag").cast("bigint").alias("late_shipments"),
        F.avg(M.signed_delay_days("receipt_date", "commit_date")).cast("double")
        .alias("average_signed_delay_days"))
    return agg.select(
        "ship_mode", "total_line_items", "on_time_shipments", "late_shipments",
        _rate("late_shipments", F.col("on_time_shipments") + F.col("late_shipments"))
        .alias("late_rate"),
        "average_signed_delay_days")


# The seven reconciled ship modes and their cross-tab column names.
SHIP_MODES = [
    ("AIR", "late_air"), ("EXPRESS AIR", "late_express_air"), ("RAIL", "late_rail"),
    ("SEA", "late_sea"), ("TRUCK", "late_truck"), ("POST", "late_post"),
    ("PICKUP", "late_pickup"),
]


def late_by_priority_and_mode(silver: DataFrame) -> DataFrame:
    """Late lines per normalised order priority, one column per ship mode.

    A pivot over a fixed list of modes, so the plan needs no extra pass to
    discover them; modes outside the list are not counted.
    """
    prepared = silver.select(
        M.trimmed_upper("order_priority").alias("order_priority"),
        M.normalized_text("ship_mode").alias("mode"), "late_flag")
    pivoted = (prepared.groupBy("order_priority")
               .pivot("mode", [m for m, _ in SHIP_MODES])
               .agg(F.sum("late_flag")))
    return pivoted.select(
        "order_priority",
        *[F.coalesce(F.col(f"`{m}`"), F.lit(0)).cast("bigint").alias(name)
          for m, name in SHIP_MODES])


def supplier_running_revenue(silver: DataFrame) -> DataFrame:
    """Daily net revenue per supplier and its running total by ship date.

    The running window runs over daily totals (one row per supplier and
    day), never over raw lines.
    """
    daily = (silver.where(F.col("ship_date").isNotNull())
             .groupBy("supplier_key", "ship_date")
             .agg(F.sum("net_revenue").alias("daily_net_revenue")))
    w = (Window.partitionBy("supplier_key").orderBy("ship_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("supplier_key", "ship_date", "daily_net_revenue",
                        F.sum("daily_net_revenue").over(w)
                        .cast("decimal(38,8)").alias("cumulative_net_revenue"))


def top_late_suppliers(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` suppliers with the most late lines (ties by smaller key)."""
    per = silver.groupBy("supplier_key").agg(
        F.sum("late_flag").cast("bigint").alias("late_shipments"),
        F.count(F.lit(1)).alias("total_line_items"))
    top = per.orderBy(F.col("late_shipments").desc(), F.col("supplier_key").asc()).limit(k)
    w = Window.orderBy(F.col("late_shipments").desc(), F.col("supplier_key").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "supplier_key", "late_shipments", "total_line_items",
                      _rate("late_shipments", F.col("total_line_items")).alias("late_rate"))


def return_rate_by_supplier(silver: DataFrame) -> DataFrame:
    """Share of each supplier's lines whose return flag is exactly 'R'."""
    per = silver.groupBy("supplier_key").agg(
        F.count(F.lit(1)).alias("total_line_items"),
        F.count_if(F.col("return_flag") == "R").cast("bigint").alias("returned_lines"))
    return per.select("supplier_key", "total_line_items", "returned_lines",
                      _rate("returned_lines", F.col("total_line_items")).alias("return_rate"))


def with_signed_delay(silver: DataFrame) -> DataFrame:
    """Rows with both dates present, plus the signed delay ``delay_days``."""
    return (silver.where(F.col("commit_date").isNotNull() & F.col("receipt_date").isNotNull())
                  .withColumn("delay_days",
                              M.signed_delay_days("receipt_date", "commit_date")))


def delay_histogram(silver: DataFrame) -> DataFrame:
    """Lines per supplier and signed delay in days."""
    return (with_signed_delay(silver).groupBy("supplier_key", "delay_days")
            .agg(F.count(F.lit(1)).alias("lines")))


def revenue_cube(silver: DataFrame) -> DataFrame:
    """Line volume and revenue over every subset of region, mode and return flag.

    Lines are first aggregated to the full (region, mode, flag) grain - a
    few dozen rows - and the eight-way cube runs over that.
    """
    keys = ["region_key", "ship_mode", "return_flag"]
    base = silver.select("region_key", M.normalized_text("ship_mode").alias("ship_mode"),
                         "return_flag", "gross_revenue", "net_revenue")
    fine = base.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum("gross_revenue").alias("gross"),
        F.sum("net_revenue").alias("net"))
    sums = [F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_line_items"),
            F.sum("gross").cast("decimal(28,2)").alias("gross_revenue"),
            F.sum("net").cast("decimal(38,8)").alias("net_revenue")]
    # Seven subtotal levels from the cube; the grand total (grouping id 7)
    # from a global aggregate, which yields its row even without lines.
    cubed = (fine.cube(*keys).agg(F.grouping_id().cast("int").alias("grouping_id"), *sums)
             .where(F.col("grouping_id") < 7))
    total = fine.agg(*sums).select(
        F.lit(None).cast("bigint").alias("region_key"),
        F.lit(None).cast("string").alias("ship_mode"),
        F.lit(None).cast("string").alias("return_flag"),
        F.lit(7).alias("grouping_id"), "total_line_items", "gross_revenue", "net_revenue")
    return cubed.select(*keys, "grouping_id", "total_line_items", "gross_revenue",
                        "net_revenue").unionByName(total)


def supplier_dimension(supplier: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """Suppliers with cleaned names and geography; missing geography is 'UNKNOWN'.

    Each distinct supplier row is left-joined to the nation and
    region code tables, so no supplier is dropped.
    """
    s = supplier.distinct()
    n = nation.select(F.col("n_nationkey"), F.col("n_name"), F.col("n_regionkey"))
    r = region.select(F.col("r_regionkey"), F.col("r_name"))
    j = (s.join(n, F.col("s_nationkey") == F.col("n_nationkey"), "left")
          .join(r, F.col("n_regionkey") == F.col("r_regionkey"), "left"))
    unknown = F.lit("UNKNOWN")
    return j.select(
        F.col("s_suppkey").cast("bigint").alias("supplier_key"),
        M.strip_space("s_name").alias("supplier_name"),
        F.col("n_nationkey").cast("bigint").alias("nation_key"),
        F.when(F.col("n_nationkey").isNull(), unknown)
         .otherwise(M.strip_space("n_name")).alias("nation_name"),
        F.col("r_regionkey").cast("bigint").alias("region_key"),
        F.when(F.col("r_regionkey").isNull(), unknown)
         .otherwise(M.strip_space("r_name")).alias("region_name"))


def nation_revenue_share(silver: DataFrame) -> DataFrame:
    """Net revenue per nation and its share of its region's net revenue."""
    per = silver.groupBy("region_key", "nation_key").agg(
        F.sum("net_revenue").alias("net_revenue"))
    region_total = F.sum("net_revenue").over(Window.partitionBy("region_key"))
    return per.select(
        "region_key", "nation_key", "net_revenue",
        M.safe_ratio(F.col("net_revenue"), region_total).alias("region_share"))


def delay_outliers(silver: DataFrame, min_lines: int = 30, sigmas: float = 3.0) -> DataFrame:
    """Lines whose signed delay exceeds their supplier's mean + 3 sample stddevs.

    Per-supplier statistics come from a partial aggregation and are joined
    back on the supplier key; a hot supplier therefore never forces all its
    lines through one window task (and adaptive skew-join handling can
    split it on the join).
    """
    rows = with_signed_delay(silver)
    stats = (rows.groupBy("supplier_key").agg(
                F.count(F.lit(1)).alias("n"),
                F.avg("delay_days").cast("double").alias("supplier_mean"),
                F.stddev_samp("delay_days").cast("double").alias("supplier_stddev"))
             .where(F.col("n") >= min_lines).drop("n"))
    j = rows.join(stats, "supplier_key")
    return j.where(F.col("delay_days") > F.col("supplier_mean") + F.lit(sigmas) * F.col("supplier_stddev")) \
            .select("supplier_key", "order_key", "ship_date", "commit_date", "receipt_date",
                    F.col("delay_days").cast("int").alias("delay_days"),
                    "supplier_mean", "supplier_stddev")


def supplier_transit_times(silver: DataFrame) -> DataFrame:
    """Actual transit against promised lead time per supplier and ship mode.

    Over delivered lines (ship and receipt dates present), per supplier and
    reconciled ship mode: lines, mean and longest transit (receipt minus
    ship, in days), mean promised lead (commit minus ship, over lines with a
    commit date) and the on-time share.  Lateness is transit exceeding the
    promised lead; the two means show which side drives it.
    """
    delivered = silver.where(F.col("ship_date").isNotNull() & F.col("receipt_date").isNotNull())
    agg = delivered.groupBy("supplier_key",
                            M.normalized_text("ship_mode").alias("ship_mode")).agg(
        F.count(F.lit(1)).alias("delivered_lines"),
        F.avg(F.datediff("receipt_date", "ship_date")).cast("double")
        .alias("average_transit_days"),
        F.max(F.datediff("receipt_date", "ship_date")).cast("int").alias("maximum_transit_days"),
        F.avg(F.datediff("commit_date", "ship_date")).cast("double")
        .alias("average_promised_days"),
        F.sum("on_time_flag").cast("bigint").alias("on_time"),
        F.sum("late_flag").cast("bigint").alias("late"))
    return agg.select(
        "supplier_key", "ship_mode", "delivered_lines", "average_transit_days",
        "maximum_transit_days", "average_promised_days",
        _rate("on_time", F.col("on_time") + F.col("late")).alias("on_time_rate"))
