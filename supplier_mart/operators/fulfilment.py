"""Delivery seen per order and per week: order outcomes and the suppliers' backlog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplier_mart.functions.schemas import MONEY
from supplier_mart.operators.tasks import divide

# Stands for the arrival week of lines that have not arrived.
NOT_ARRIVED = "9999-12-31"


def order_fulfilment(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """One row per order with lines: its outcome and the days until it was complete.

    Repeated lines count once and repeated order rows do not multiply them.  An
    order is 'open' until every line has arrived, then 'late' if any line came
    after its promised date, else 'on_time'.
    """
    lines = lineitem.where(F.col("l_orderkey").isNotNull()).distinct()
    late = F.col("l_receiptdate") > F.col("l_commitdate")
    per_order = lines.groupBy(F.col("l_orderkey").alias("order_key")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("l_suppkey").alias("supplier_count"),
        F.count("l_receiptdate").alias("received_lines"),
        F.count_if(late).alias("late_lines"),
        F.max("l_receiptdate").alias("last_receipt"))
    ordered = orders.where(F.col("o_orderkey").isNotNull()).groupBy(
        F.col("o_orderkey").alias("order_key")).agg(F.min("o_orderdate").alias("order_date"))
    is_open = F.col("received_lines") < F.col("line_count")
    outcome = F.when(is_open, "open").when(F.col("late_lines") > 0, "late").otherwise("on_time")
    return (ordered.join(per_order, "order_key")
            .withColumn("completed_date", F.when(~is_open, F.col("last_receipt")))
            .select("order_key", "order_date", "line_count", "supplier_count", "received_lines",
                    "late_lines", outcome.alias("outcome"), "completed_date",
                    F.datediff("completed_date", "order_date").alias("days_to_complete")))


def _sunday_from(day: Column) -> Column:
    """The first Sunday on or after ``day``."""
    return F.next_day(F.date_sub(day, 1), "Sunday")


def _event(week: Column, in_transit: Column, overdue: Column, price: Column,
           arrived_due: Column) -> Column:
    return F.struct(week.alias("week"), in_transit.alias("in_transit"), overdue.alias("overdue"),
                    (price * overdue).alias("revenue"), arrived_due.alias("arrived_due"))


def supplier_backlog(lineitem: DataFrame) -> DataFrame:
    """Lines under way and overdue lines of every supplier on every Sunday.

    A line enters and leaves the backlog once, so it yields up to three events
    instead of a row for each week it waits.  Events are summed per supplier
    and week; running totals over the weeks then give the backlog.  A window
    holds one row per calendar week, however many lines a supplier has.

    The earliest promise among overdue lines is the earliest among all lines
    that arrive after that Sunday, because a later promise cannot precede it.
    Repeated lines count once; lines without a supplier are left out.
    """
    supplied = lineitem.where(F.col("l_suppkey").isNotNull())
    arrival = F.coalesce(_sunday_from(F.col("l_receiptdate")), F.lit(NOT_ARRIVED).cast("date"))
    shipped = _sunday_from(F.col("l_shipdate"))
    due = F.next_day("l_commitdate", "Sunday")
    moves = F.coalesce(shipped < arrival, F.lit(False)).cast("int")
    overdue = F.coalesce(due < arrival, F.lit(False)).cast("int")
    price = F.coalesce(F.col("l_extendedprice").cast(MONEY), F.lit(0).cast(MONEY))
    none, no_date = F.lit(0), F.lit(None).cast("date")
    events = divide(supplied, lineitem, *lineitem.columns).distinct().select("l_suppkey", F.inline(F.array(
        _event(F.when(moves == 1, shipped), moves, none, price, no_date),
        _event(F.when(overdue == 1, due), none, overdue, price, no_date),
        _event(arrival, -moves, -overdue, price, F.col("l_commitdate"))))).where("week IS NOT NULL")

    first = supplied.select(_sunday_from(F.min("l_shipdate"))).scalar()
    last = supplied.select(F.next_day(F.date_sub(F.max("l_receiptdate"), 7), "Sunday")).scalar()
    snapshots = divide(supplied.select("l_suppkey").distinct(), lineitem, "l_suppkey").select(
        "l_suppkey", first.alias("first"), last.alias("last")).where("first <= last").select(
        "l_suppkey", F.explode(F.expr("sequence(first, last, interval 7 days)")).alias("week"),
        F.lit(True).alias("is_snapshot"))
    weekly = events.unionByName(snapshots, allowMissingColumns=True).groupBy("l_suppkey", "week").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("in_transit", "overdue", "revenue")],
        F.min("arrived_due").alias("arrived_due"), F.max("is_snapshot").alias("is_snapshot"))

    weekly = divide(weekly, lineitem, "l_suppkey")
    weeks = Window.partitionBy("l_suppkey")
    so_far = weeks.orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = weeks.orderBy(F.desc("week")).rowsBetween(Window.unboundedPreceding, -1)
    backlog = weekly.select(
        F.col("l_suppkey").alias("supplier_key"), F.col("week").alias("snapshot_date"), "is_snapshot",
        F.sum("in_transit").over(so_far).alias("in_transit_lines"),
        F.sum("overdue").over(so_far).alias("overdue_lines"),
        F.sum("revenue").over(so_far).cast("decimal(28,2)").alias("overdue_gross_revenue"),
        F.min("arrived_due").over(later).alias("earliest_due"))
    return backlog.where(F.col("is_snapshot") & (
        (F.col("in_transit_lines") > 0) | (F.col("overdue_lines") > 0))).select(
        "supplier_key", "snapshot_date", "in_transit_lines", "overdue_lines", "overdue_gross_revenue",
        F.when(F.col("overdue_lines") > 0, F.datediff("snapshot_date", "earliest_due"))
        .alias("longest_overdue_days"))
