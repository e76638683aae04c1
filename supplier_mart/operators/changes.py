"""Order change feed: apply, history, point-in-time views and feed reports.

A change is an after-image of an order (INSERT or UPDATE) or a DELETE.
Changes apply in ``(changed_at, change_id)`` order, whatever their arrival
order; a redelivered change (same ``change_id``) is an identical copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplier_mart.functions.measures import trimmed_upper
from supplier_mart.functions.schemas import ORDERS_COLUMNS
from supplier_mart.operators.sequence import min_of_later_by_key, next_by_key

VALUE_COLUMNS = ORDERS_COLUMNS[1:]
ORDER_OF_CHANGES = ["changed_at", "change_id"]


def order_base(orders: DataFrame) -> DataFrame:
    """Distinct order rows with a key; conflicting versions of a key are kept."""
    return orders.where(F.col("o_orderkey").isNotNull()).select(*ORDERS_COLUMNS).distinct()


def clean_changes(changes: DataFrame) -> DataFrame:
    """One row per change_id, with change_op trimmed and upper-cased."""
    return (changes.dropDuplicates(["change_id"])
                   .withColumn("change_op", trimmed_upper("change_op")))


def latest_changes(changes: DataFrame) -> DataFrame:
    """The last change of every order key by (changed_at, change_id).

    ``max`` over a struct led by the ordering fields is a plain partial
    aggregation, so an order changed very often is combined map-side.
    """
    last = F.max(F.struct(*[F.col(c) for c in ORDER_OF_CHANGES], F.col("change_op"),
                          *[F.col(c) for c in VALUE_COLUMNS])).alias("last")
    return changes.groupBy("o_orderkey").agg(last).select("o_orderkey", "last.*")


def apply_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Orders after the feed: each changed key takes its last change's values
    (or disappears on DELETE); unchanged keys keep their base rows."""
    last = latest_changes(clean_changes(changes))
    untouched = base.join(last.select("o_orderkey"), "o_orderkey", "left_anti")
    upserts = last.where(F.col("change_op") != "DELETE").select(*ORDERS_COLUMNS)
    return untouched.select(*ORDERS_COLUMNS).unionByName(upserts)


def orders_as_of(base: DataFrame, changes: DataFrame, as_of) -> DataFrame:
    """Orders as they stood at ``as_of``: only changes made by then count."""
    moment = F.lit(as_of).cast(dict(changes.dtypes)["changed_at"])
    return apply_changes(base, changes.where(F.col("changed_at") <= moment))


def order_history(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every order with its validity interval (type-2 history).

    Base rows come first (valid_from NULL), then each INSERT or UPDATE as of
    its changed_at.  A version is valid until the key's next change of any
    kind; DELETEs close a version without opening one.
    """
    ch = clean_changes(changes)
    ordered = next_by_key(ch, "o_orderkey", ORDER_OF_CHANGES, "changed_at", "valid_to",
                          F.to_date("changed_at"))
    first_change = ch.groupBy("o_orderkey").agg(F.min("changed_at").alias("valid_to"))
    ts_type = dict(ch.dtypes)["changed_at"]
    base_versions = base.join(first_change, "o_orderkey", "left").select(
        "o_orderkey", F.lit(None).cast("bigint").alias("change_id"),
        F.lit(None).cast(ts_type).alias("valid_from"), "valid_to", *VALUE_COLUMNS)
    change_versions = ordered.where(F.col("change_op") != "DELETE").select(
        "o_orderkey", "change_id", F.col("changed_at").alias("valid_from"), "valid_to",
        *VALUE_COLUMNS)
    out = base_versions.unionByName(change_versions)
    return out.select("o_orderkey", "change_id", "valid_from", "valid_to",
                      F.col("valid_to").isNull().alias("is_current"), *VALUE_COLUMNS)


def orders_on_days(base: DataFrame, changes: DataFrame, days: DataFrame) -> DataFrame:
    """Orders as they stood when given days began: ``days`` has ``o_orderkey`` and ``day``.

    Takes the last change before each day, without joining all versions of an
    order with all its days: an order has one row for each day asked for or
    changed on, however often it changed.  Orders deleted by then have no row.
    """
    # The first day that begins at or after the change.
    begins = F.date_add(F.col("changed_at") - F.expr("INTERVAL 1 MICROSECOND"), 1)
    ch = clean_changes(changes)
    change = F.struct(*ORDER_OF_CHANGES, "change_op", *VALUE_COLUMNS)
    changed = ch.select("o_orderkey", begins.alias("day"), change.alias("change"),
                        F.lit(False).alias("asked"))
    asked = days.select("o_orderkey", "day", F.lit(None).cast(changed.schema["change"].dataType)
                        .alias("change"), F.lit(True).alias("asked"))
    so_far = Window.partitionBy("o_orderkey").orderBy("day")
    states = (changed.union(asked).groupBy("o_orderkey", "day")
              .agg(F.max("change").alias("change"), F.bool_or("asked").alias("asked"))
              .withColumn("change", F.last("change", ignorenulls=True).over(so_far))
              .where("asked"))
    revised = states.where(F.col("change.change_op") != "DELETE").select(
        "o_orderkey", "day", "change.change_id", *[f"change.{c}" for c in VALUE_COLUMNS])
    original = states.where(F.col("change").isNull()).join(base, "o_orderkey").select(
        "o_orderkey", "day", F.lit(None).cast("long").alias("change_id"), *VALUE_COLUMNS)
    return revised.union(original)


def lines_with_orders(lineitem: DataFrame, base: DataFrame, changes: DataFrame) -> DataFrame:
    """Every line with its order as it stood when the day of shipping began.

    Conflicting rows of an order give a row each.  A line whose order did not
    exist then has ``order_found`` false and no order values.
    """
    shown = VALUE_COLUMNS[:5]
    shipped = lineitem.where("l_orderkey IS NOT NULL AND l_shipdate IS NOT NULL").select(
        F.col("l_orderkey").alias("o_orderkey"), F.col("l_shipdate").alias("day")).distinct()
    orders = orders_on_days(base, changes, shipped)
    return lineitem.join(orders, (F.col("l_orderkey") == F.col("o_orderkey"))
                         & (F.col("l_shipdate") == F.col("day")), "left").select(
        "l_orderkey", "l_linenumber", "l_suppkey", "l_shipdate",
        F.col("o_orderkey").isNotNull().alias("order_found"), "change_id", *shown)


def hours_between(start: str, end: str) -> Column:
    """(end - start) in hours, as double, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)).cast("double") / 3.6e9


def late_changes(changes: DataFrame, hours: float = 24.0) -> DataFrame:
    """Changes ingested more than ``hours`` after they happened.

    superseded: some later change of the same order (by changed_at, then
    change_id) had been ingested before this one.
    """
    ch = clean_changes(changes)
    with_next = min_of_later_by_key(ch, "o_orderkey", ORDER_OF_CHANGES, "ingested_at",
                                    "__first_later_ingest", F.to_date("changed_at"))
    lateness = hours_between("changed_at", "ingested_at")
    return (with_next.withColumn("lateness_hours", lateness)
            .where(F.col("lateness_hours") > F.lit(hours))
            .select("change_id", "o_orderkey", "change_op", "changed_at", "ingested_at",
                    "lateness_hours",
                    F.coalesce(F.col("__first_later_ingest") < F.col("ingested_at"),
                               F.lit(False)).alias("superseded")))


def most_changed_orders(changes: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` orders with the most distinct changes (ties by smaller key)."""
    per = clean_changes(changes).groupBy("o_orderkey").agg(
        F.count(F.lit(1)).alias("change_count"),
        F.min("changed_at").alias("first_changed_at"),
        F.max("changed_at").alias("last_changed_at"))
    top = per.orderBy(F.col("change_count").desc(), F.col("o_orderkey").asc()).limit(k)
    w = Window.orderBy(F.col("change_count").desc(), F.col("o_orderkey").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "o_orderkey",
                      "change_count", "first_changed_at", "last_changed_at")
