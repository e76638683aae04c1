"""The three layers of the supplier mart as pure DataFrame functions.

* :func:`land` - bronze: copy a raw source, columns in source order, no
  cast, filter or deduplication.
* :func:`conform` - rename and cast a landed table into typed columns.
* :func:`enrich_lines` - silver: the typed line-level fact, each line
  joined to its order, supplier, the supplier's nation and region, with
  revenue and delivery measures.
* :func:`supplier_metrics` - gold: eleven metrics per supplier, order and
  ship date (with nation and region).
* :func:`preview_metrics` - the same metrics straight from the sources,
  without the orders join and with signed delays.

Nothing here reads or writes storage; see :mod:`supplier_mart.plans.mart`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplier_mart.functions import measures as M
from supplier_mart.functions.schemas import (
    CONFORM, GOLD_COLUMNS, GRAIN, SILVER_COLUMNS, SOURCE_COLUMNS,
)
from supplier_mart.operators.tasks import divide


def land(df: DataFrame) -> DataFrame:
    """Bronze copy of a raw source: all columns it has now, in its order, values untouched."""
    return df.select("*")


def conform(df: DataFrame, table: str) -> DataFrame:
    """Rename and cast a landed table (see ``schemas.CONFORM``).

    Double to decimal rounds half away from zero at the target scale; NULL
    stays NULL; repeated rows are kept.
    """
    cols = []
    for src, dst, typ in CONFORM[table]:
        c = F.col(src)
        cols.append((c.cast(typ) if typ else c).alias(dst))
    return df.select(*cols)


def supplier_geography(supplier: DataFrame, nation: DataFrame,
                       region: DataFrame, how: str = "inner") -> DataFrame:
    """Conformed suppliers with their nation and region attached.

    The result is one row per supplier row and matching nation and region
    rows, and is far smaller than the line items it is later joined to.
    """
    s = conform(supplier, "supplier")
    n = conform(nation, "nation")
    r = conform(region, "region")
    return (s.join(n, "nation_key", how)
             .join(r, "region_key", how))


def supplier_places(supplier: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """The part of the supplier geography that silver lines carry."""
    return supplier_geography(supplier, nation, region).select(
        "supplier_key", "supplier_name", "nation_key", "nation_name",
        "region_key", "region_name")


def enrich_lines(lineitem: DataFrame, orders: DataFrame, supplier: DataFrame,
                 nation: DataFrame, region: DataFrame,
                 laid_out: Callable[[DataFrame], DataFrame] | None = None,
                 places: DataFrame | None = None, places_last: bool = False) -> DataFrame:
    """Silver fact: one row per matching (line, order, supplier, nation, region).

    Inner equi-joins: NULL keys never match, lines lacking a full match
    vanish, repeated parent rows multiply lines.  The supplier geography is
    joined first (it is small, so the planner can broadcast it), and the
    line items then meet the orders in a single shuffle on the order key.
    ``laid_out`` divides the joined lines over tasks before the measures are
    added, so that these need not be moved.  ``places`` is the supplier geography
    as stored before: Spark then knows its size and need not move the lines for it.
    With ``places_last`` it is sent to all tasks once the lines are laid out, so that
    they move without it; for as many suppliers as fit in the memory of a task.
    """
    li = conform(lineitem, "lineitem")
    od = conform(orders, "orders")
    geo = supplier_places(supplier, nation, region) if places is None else places
    joined = (li if places_last else li.join(geo, "supplier_key")).join(od, "order_key")
    if laid_out:
        joined = laid_out(joined)
    if places_last:
        joined = joined.join(F.broadcast(geo), "supplier_key")
    return joined.select(
        "supplier_key", "order_key", "ship_date", "nation_key", "region_key",
        "supplier_name", "nation_name", "region_name", "customer_key",
        "order_status", "order_total_price", "order_date", "order_priority",
        "clerk", "ship_priority", "quantity",
        F.col("extended_price").alias("gross_revenue"),
        (F.col("extended_price") * (F.lit(1) - F.col("discount_rate"))).alias("net_revenue"),
        F.col("discount_rate").alias("discount"),
        F.col("tax_rate").alias("tax"),
        "return_flag", "line_status", "ship_instruct", "ship_mode",
        "commit_date", "receipt_date",
        M.on_time_flag("receipt_date", "commit_date").alias("on_time_flag"),
        M.late_flag("receipt_date", "commit_date").alias("late_flag"),
        M.delay_days("receipt_date", "commit_date").alias("ship_delay_days"),
    ).select(*SILVER_COLUMNS)


def _metric_columns(delay_col: str):
    return [
        F.count(F.lit(1)).alias("total_line_items"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("gross_revenue").alias("gross_revenue"),
        F.sum("net_revenue").alias("net_revenue"),
        F.avg("discount").alias("average_discount"),
        F.avg("tax").alias("average_tax"),
        F.sum("on_time_flag").cast("bigint").alias("on_time_shipments"),
        F.sum("late_flag").cast("bigint").alias("late_shipments"),
        F.avg(delay_col).cast("double").alias("average_ship_delay_days"),
        F.max(delay_col).cast("int").alias("maximum_ship_delay_days"),
    ]


def _orders_in_group() -> "F.Column":
    # The order key is part of the grain, so the distinct count of non-NULL
    # order keys in a group is 1, or 0 for the NULL-key group.  Deriving it
    # from the key avoids the extra distinct-aggregation stage.
    return F.when(F.col("order_key").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def supplier_metrics(silver: DataFrame, together: list[str] | None = None) -> DataFrame:
    """Gold: revenue and delivery metrics per supplier, order, ship date.

    One partial aggregation per map task, one shuffle on the grain, one
    final aggregation.  Rows already divided by the columns ``together``,
    which must follow from the grain, are aggregated where they are.  Means
    of decimal rates are decimal(14,10), rounded half up; the delay mean
    counts every line (floored delays).
    """
    agg = silver.groupBy(*GRAIN, *(together or [])).agg(*_metric_columns("ship_delay_days"))
    return agg.withColumn("total_orders", _orders_in_group()).select(*GOLD_COLUMNS)


def preview_lines(lineitem: DataFrame, supplier: DataFrame, nation: DataFrame,
                  region: DataFrame) -> DataFrame:
    """Line items with supplier geography but no order join, signed delays.

    They are divided by grain, since those of one supplier may be too many for a task.
    For the same reason suppliers, three keys each, are sent to the lines.
    """
    li = conform(lineitem, "lineitem")
    geo = supplier_geography(supplier, nation, region).select(
        "supplier_key", "nation_key", "region_key")
    return divide(li.join(F.broadcast(geo), "supplier_key"), lineitem, *GRAIN).select(
        "supplier_key", "order_key", "ship_date", "nation_key", "region_key",
        "quantity",
        F.col("extended_price").alias("gross_revenue"),
        (F.col("extended_price") * (F.lit(1) - F.col("discount_rate"))).alias("net_revenue"),
        F.col("discount_rate").alias("discount"),
        F.col("tax_rate").alias("tax"),
        M.on_time_flag("receipt_date", "commit_date").alias("on_time_flag"),
        M.late_flag("receipt_date", "commit_date").alias("late_flag"),
        M.signed_delay_days("receipt_date", "commit_date").alias("signed_delay_days"),
    )


def preview_metrics(lineitem: DataFrame, supplier: DataFrame, nation: DataFrame,
                    region: DataFrame) -> DataFrame:
    """Gold's metrics computed straight from the sources.

    Lines without an order stay (orders are not read); the delay is signed
    and its mean and maximum skip lines with a NULL date.
    """
    lines = preview_lines(lineitem, supplier, nation, region)
    agg = lines.groupBy(*GRAIN).agg(*_metric_columns("signed_delay_days"))
    return agg.withColumn("total_orders", _orders_in_group()).select(*GOLD_COLUMNS)
