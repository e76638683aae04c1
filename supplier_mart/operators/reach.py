"""Customers reached by suppliers, from stored monthly summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2**12 registers keep the standard error below 2%; small numbers are exact.
PRECISION = 12
SPANS = (1, 3, 12)


def monthly_customers(silver: DataFrame) -> DataFrame:
    """A mergeable sketch of each supplier's customers in each month of shipping."""
    return (silver.where("ship_date IS NOT NULL AND customer_key IS NOT NULL")
            .groupBy("supplier_key", F.to_date(F.date_trunc("month", "ship_date"))
                     .alias("ship_month"))
            .agg(F.hll_sketch_agg("customer_key", PRECISION).alias("customers")))


def customers_between(monthly: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Estimated customers per supplier from the first to the last of some months."""
    within = F.col("ship_month").between(F.lit(first_month).cast("date"),
                                         F.lit(last_month).cast("date"))
    return monthly.where(within).groupBy("supplier_key").agg(
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers"))


def customer_reach(monthly: DataFrame, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """Estimated customers in the months up to each month with shipments, for each span.

    Every summary is merged into the later months whose spans reach back to it.
    """
    ends = monthly.select("supplier_key", F.col("ship_month").alias("end_month"))
    spread = monthly.select("supplier_key", "ship_month", "customers",
                            F.explode(F.array(*map(F.lit, spans))).alias("span_months"))
    reached = spread.select(
        "supplier_key", "span_months", "customers",
        F.explode(F.expr("transform(sequence(0, span_months - 1), i -> add_months(ship_month, i))"))
        .alias("end_month"))
    return (reached.join(ends, ["supplier_key", "end_month"], "left_semi")
            .groupBy("supplier_key", F.col("end_month").alias("ship_month"), "span_months")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers")))
