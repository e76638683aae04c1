"""Comparisons of stored layers: with their sources, and with an earlier state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplier_mart.functions.measures import gross_revenue
from supplier_mart.functions.schemas import GOLD_COLUMNS, GRAIN
from supplier_mart.operators.layers import supplier_geography

RECONCILED = {f"{part}_lines": "bigint" for part in ("source", "dropped", "repeated", "silver", "gold")} | {
    f"{part}_gross_revenue": "decimal(28,2)" for part in ("source", "dropped", "repeated", "gold")}


def layer_reconciliation(sources: dict[str, DataFrame], silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Lines and gross revenue of every supplier from source to gold.

    A source line meets as many silver rows as its order key has orders times
    its supplier key has places in the geography: none if it is dropped, and
    more than one if a parent row is repeated.  So source - dropped + repeated
    equals gold, unless a layer lost or invented rows.
    """
    orders = sources["orders"].where(F.col("o_orderkey").isNotNull()).groupBy(
        F.col("o_orderkey").alias("l_orderkey")).agg(F.count(F.lit(1)).alias("orders"))
    places = supplier_geography(sources["supplier"], sources["nation"], sources["region"]).groupBy(
        F.col("supplier_key").alias("l_suppkey")).agg(F.count(F.lit(1)).alias("places"))
    # All lines of a supplier whose orders are repeated alike have as many matches.
    lines = (sources["lineitem"].select("l_orderkey", "l_suppkey", gross_revenue("l_extendedprice").alias("price"))
             .join(orders, "l_orderkey", "left").groupBy("l_suppkey", "orders")
             .agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("price"))
             .join(places, "l_suppkey", "left"))
    matches = F.coalesce(F.col("orders") * F.col("places"), F.lit(0))
    lines = (lines.withColumn("dropped", (matches == 0).cast("int"))
             .withColumn("repeated", F.greatest(matches - 1, F.lit(0)).cast("int")))
    from_source = lines.groupBy(F.col("l_suppkey").alias("supplier_key")).agg(
        F.sum("lines").alias("source_lines"), F.sum(F.col("lines") * F.col("dropped")).alias("dropped_lines"),
        F.sum(F.col("lines") * F.col("repeated")).alias("repeated_lines"), F.sum("price").alias("source_gross_revenue"),
        F.sum(F.col("price") * F.col("dropped")).alias("dropped_gross_revenue"),
        F.sum(F.col("price") * F.col("repeated")).alias("repeated_gross_revenue"))
    from_silver = silver.groupBy("supplier_key").agg(F.count(F.lit(1)).alias("silver_lines"))
    from_gold = gold.groupBy("supplier_key").agg(F.sum("total_line_items").alias("gold_lines"),
                                                 F.sum("gross_revenue").alias("gold_gross_revenue"))
    # Grouping the three together, unlike joining them, keeps the NULL supplier.
    together = from_source.unionByName(from_silver, allowMissingColumns=True).unionByName(
        from_gold, allowMissingColumns=True)
    return together.groupBy("supplier_key").agg(*[
        F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name) for name, kind in RECONCILED.items()])


def gold_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Gold rows inserted, updated or deleted between two states of the table.

    Both states meet in one grouping on the grain, where NULL is a key like any
    other.  Deleted rows carry their keys and NULL metrics.
    """
    metrics = F.struct(*GOLD_COLUMNS[len(GRAIN):])
    states = before.select(*GRAIN, metrics.alias("old")).unionByName(
        after.select(*GRAIN, metrics.alias("new")), allowMissingColumns=True)
    change = (F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete")
              .when(~F.col("old").eqNullSafe(F.col("new")), "update"))
    return (states.groupBy(*GRAIN).agg(F.max("old").alias("old"), F.max("new").alias("new"))
            .withColumn("change_type", change).where(F.col("change_type").isNotNull())
            .select("change_type", *GRAIN, "new.*"))
