"""Data-quality operators: dropped lines, the pre-refresh gate, order
reconciliation, status and date consistency, supplier contact checks and
repeated order keys.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplier_mart.functions import measures as M
from supplier_mart.functions.schemas import LINEITEM_COLUMNS, MONEY, RATE
from supplier_mart.operators import profile as P


def supplier_path_status(supplier: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """Per supplier key: why its lines cannot reach a region, or NULL when they can.

    Reasons, first applying: 'null_nation_key' (every supplier row for the
    key has a NULL nation key), 'no_nation' (no nation key of those rows
    exists), 'null_region_key' (every matched nation row has a NULL region
    key), 'no_region'.  One row per non-NULL supplier key; the table grows
    only with the supplier dimension.
    """
    n = nation.select("n_nationkey", "n_regionkey")
    r = region.select("r_regionkey").distinct()
    j = (supplier.where(F.col("s_suppkey").isNotNull()).select("s_suppkey", "s_nationkey")
         .join(n, F.col("s_nationkey") == F.col("n_nationkey"), "left")
         .join(r, F.col("n_regionkey") == F.col("r_regionkey"), "left"))
    per = j.groupBy("s_suppkey").agg(
        F.max(F.col("s_nationkey").isNotNull().cast("int")).alias("has_nation_key"),
        F.max(F.col("n_nationkey").isNotNull().cast("int")).alias("has_nation"),
        F.max(F.col("n_regionkey").isNotNull().cast("int")).alias("has_region_key"),
        F.max(F.col("r_regionkey").isNotNull().cast("int")).alias("has_region"))
    reason = (F.when(F.col("has_nation_key") == 0, "null_nation_key")
               .when(F.col("has_nation") == 0, "no_nation")
               .when(F.col("has_region_key") == 0, "null_region_key")
               .when(F.col("has_region") == 0, "no_region"))
    return per.select(F.col("s_suppkey").alias("__sk"), reason.alias("__path"))


def dropped_lines(lineitem: DataFrame, orders: DataFrame, supplier: DataFrame,
                  nation: DataFrame, region: DataFrame,
                  stored: Callable[[DataFrame, str], DataFrame] | None = None) -> DataFrame:
    """Input lines that yield no silver row, with the first join hop that loses them.

    The order and supplier keys that lose lines are found first, from the keys
    alone; the lines then meet these few.  ``stored`` keeps them under a name and
    returns them as read back: with their size known, Spark can send them to the
    lines instead of moving all lines.  Repeated lines are kept.
    """
    lost_orders = (lineitem.where(F.col("l_orderkey").isNotNull())
                   .select(F.col("l_orderkey").alias("__ok")).distinct()
                   .join(orders, F.col("__ok") == F.col("o_orderkey"), "left_anti"))
    status = supplier_path_status(supplier, nation, region)
    lost_suppliers = (lineitem.where(F.col("l_suppkey").isNotNull()).select("l_suppkey").distinct()
                      .join(status, F.col("l_suppkey") == F.col("__sk"), "left")
                      .select(F.col("l_suppkey").alias("__lost"),
                              F.when(F.col("__sk").isNull(), "no_supplier")
                              .otherwise(F.col("__path")).alias("__path"))
                      .where(F.col("__path").isNotNull()))
    if stored:
        lost_orders = stored(lost_orders, "lost_order_keys")
        lost_suppliers = stored(lost_suppliers, "lost_supplier_keys")
    j = (lineitem.join(lost_orders, F.col("l_orderkey") == F.col("__ok"), "left")
                 .join(lost_suppliers, F.col("l_suppkey") == F.col("__lost"), "left"))
    reason = (F.when(F.col("l_orderkey").isNull(), "null_order_key")
               .when(F.col("__ok").isNotNull(), "no_order")
               .when(F.col("l_suppkey").isNull(), "null_supplier_key")
               .otherwise(F.col("__path")))
    return (j.withColumn("reason", reason).where(F.col("reason").isNotNull())
             .select(*LINEITEM_COLUMNS, "reason"))


def _line_counts(lineitem: DataFrame, orders: DataFrame, supplier: DataFrame,
                 nation: DataFrame, region: DataFrame) -> DataFrame:
    """One row of line counts for the quality checks, from one joined pass over the lines.

    ``rows_with_...`` are the rows of a plain left join to the parent table,
    where a repeated parent key repeats its lines.
    """
    per_order = (orders.where(F.col("o_orderkey").isNotNull())
                 .groupBy(F.col("o_orderkey").alias("l_orderkey"))
                 .agg(F.count(F.lit(1)).alias("orders")))
    per_supplier = (supplier.groupBy(F.col("s_suppkey").alias("l_suppkey"))
                    .agg(F.count(F.lit(1)).alias("suppliers"))
                    .join(supplier_path_status(supplier, nation, region),
                          F.col("l_suppkey") == F.col("__sk")))
    joined = (lineitem.select("l_orderkey", "l_suppkey").join(per_supplier, "l_suppkey", "left")
              .join(per_order, "l_orderkey", "left"))
    no_order, no_supplier = F.col("orders").isNull(), F.col("suppliers").isNull()
    return joined.agg(
        F.count(F.lit(1)).alias("line_rows"), P.null_count("l_orderkey").alias("null_keys"),
        F.count_if(no_order).alias("without_order"),
        F.sum(F.coalesce("orders", F.lit(1))).alias("rows_with_orders"),
        F.count_if(no_supplier).alias("without_supplier"),
        F.sum(F.coalesce("suppliers", F.lit(1))).alias("rows_with_suppliers"),
        F.count_if(no_order | no_supplier | F.col("__path").isNotNull()).alias("dropped"))


DEFAULT_THRESHOLDS = {
    "null_order_key_ratio": 0.01,
    "orphan_order_ratio": 0.01,
    "orphan_supplier_ratio": 0.01,
    "duplicate_line_ratio": 0.02,
    "duplicate_order_key_ratio": 0.01,
    "unmatched_region_ratio": 0.05,
    "dropped_line_ratio": 0.02,
}


def _distinct_rows(df: DataFrame) -> DataFrame:
    """How many different rows there are, NULLs equal, in a table of one row.

    Only two 64-bit codes of each row are moved; together they tell different rows apart.
    """
    nulls = [F.col(f"`{c}`").isNull() for c in df.columns]
    values = [F.col(f"`{c}`") for c in df.columns]
    return df.select(*[F.xxhash64(F.lit(salt), *nulls, *values).alias(f"code_{salt}")
                       for salt in (1, 2)]).distinct().select(F.count(F.lit(1)))


def quality_checks(lineitem: DataFrame, orders: DataFrame, supplier: DataFrame,
                   nation: DataFrame, region: DataFrame,
                   thresholds: dict[str, float] | None = None) -> DataFrame:
    """Seven source-quality ratios against thresholds: check_name, observed,
    threshold, passed (observed <= threshold).  A ratio over no rows is 0."""
    th = dict(DEFAULT_THRESHOLDS, **(thresholds or {}))
    lines = _line_counts(lineitem, orders, supplier, nation, region)
    distinct_lines = _distinct_rows(lineitem).scalar()
    order_keys = orders.select(M.safe_ratio(
        F.count("o_orderkey") - F.count_distinct("o_orderkey"), F.count(F.lit(1)))).scalar()
    regions = P.path_coverage(supplier, nation, region).select(
        M.safe_ratio("unmatched_region_rows", "supplier_rows")).scalar()
    observed = {
        "null_order_key_ratio": M.safe_ratio("null_keys", "line_rows"),
        "orphan_order_ratio": M.safe_ratio("without_order", "rows_with_orders"),
        "orphan_supplier_ratio": M.safe_ratio("without_supplier", "rows_with_suppliers"),
        "duplicate_line_ratio": M.safe_ratio(F.col("line_rows") - distinct_lines, "line_rows"),
        "duplicate_order_key_ratio": order_keys,
        "unmatched_region_ratio": regions,
        "dropped_line_ratio": M.safe_ratio("dropped", "line_rows"),
    }
    checks = F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.coalesce(obs, F.lit(0.0)).alias("observed"),
                 F.lit(float(th[name])).alias("threshold"))
        for name, obs in observed.items()])
    return (lines.select(F.inline(checks))
                 .withColumn("passed", F.col("observed") <= F.col("threshold")))


def order_total_reconciliation(orders: DataFrame, lineitem: DataFrame,
                               tolerance: str = "1.00") -> DataFrame:
    """Stated order totals against totals recomputed from distinct lines.

    line_total = sum of price * (1 + tax) * (1 - discount) in exact decimals
    (a NULL discount read as 0), rounded half away from zero to cents.
    """
    lines = lineitem.where(F.col("l_orderkey").isNotNull()).distinct()
    amount = (F.col("l_extendedprice").cast(MONEY)
              * (F.lit(1) + F.col("l_tax").cast(RATE))
              * (F.lit(1) - F.coalesce(F.col("l_discount").cast(RATE), F.lit(0))))
    per_order = lines.groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(
        F.round(F.sum(amount), 2).cast("decimal(38,2)").alias("line_total"),
        F.count(F.lit(1)).alias("line_count"))
    stated = (orders.where(F.col("o_orderkey").isNotNull())
              .select("o_orderkey", "o_totalprice").distinct())
    j = stated.join(per_order, "o_orderkey", "left")
    stated_total = F.col("o_totalprice").cast(MONEY)
    status = (F.when(F.col("line_count").isNull(), "no_lines")
               .when(stated_total.isNull(), "no_total")
               .when(F.abs(stated_total - F.col("line_total")) <= F.lit(tolerance).cast("decimal(4,2)"),
                     "match")
               .otherwise("mismatch"))
    return j.select("o_orderkey", stated_total.alias("stated_total"), "line_total",
                    F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
                    status.alias("status"))


def order_status_consistency(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Orders whose status differs from the one their lines imply (F, O or P)."""
    per = (lineitem.where(F.col("l_orderkey").isNotNull())
           .groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(
               F.count(F.lit(1)).alias("line_count"),
               F.count_if(F.col("l_linestatus") == "F").alias("f"),
               F.count_if(F.col("l_linestatus") == "O").alias("o")))
    expected = (F.when(F.col("f") == F.col("line_count"), "F")
                 .when(F.col("o") == F.col("line_count"), "O").otherwise("P"))
    stated = (orders.where(F.col("o_orderkey").isNotNull())
              .select("o_orderkey", "o_orderstatus").distinct())
    j = stated.join(per.withColumn("expected_status", expected), "o_orderkey")
    return (j.where(~F.col("o_orderstatus").eqNullSafe(F.col("expected_status")))
             .select("o_orderkey", "o_orderstatus", "expected_status",
                     F.col("line_count").cast("bigint")))


def date_anomalies(lineitem: DataFrame, orders: DataFrame) -> DataFrame:
    """Violations and checked rows of five date rules, one row per rule."""
    od = (orders.where(F.col("o_orderkey").isNotNull())
          .select("o_orderkey", "o_orderdate").distinct())
    pairs = lineitem.select("l_orderkey", "l_shipdate", "l_commitdate").join(
        od, F.col("l_orderkey") == F.col("o_orderkey"))

    def rule(name, bad, checked):
        return F.struct(F.lit(name).alias("rule"),
                        F.count_if(bad & checked).cast("bigint").alias("violating_rows"),
                        F.count_if(checked).cast("bigint").alias("checked_rows"))

    def both(a, b):
        return F.col(a).isNotNull() & F.col(b).isNotNull()

    pair_rules = pairs.agg(F.array(
        rule("ship_before_order", F.col("l_shipdate") < F.col("o_orderdate"),
             both("l_shipdate", "o_orderdate")),
        rule("commit_before_order", F.col("l_commitdate") < F.col("o_orderdate"),
             both("l_commitdate", "o_orderdate"))).alias("r"))
    status = F.col("l_linestatus")
    line_rules = lineitem.agg(F.array(
        rule("receipt_before_ship", F.col("l_receiptdate") < F.col("l_shipdate"),
             both("l_receiptdate", "l_shipdate")),
        rule("closed_without_receipt", F.col("l_receiptdate").isNull(),
             F.coalesce(status == "F", F.lit(False))),
        rule("open_with_receipt", F.col("l_receiptdate").isNotNull(),
             F.coalesce(status == "O", F.lit(False)))).alias("r"))
    return pair_rules.unionByName(line_rules).select(F.inline("r"))


def supplier_contact_validation(supplier: DataFrame, nation: DataFrame) -> DataFrame:
    """One verdict per distinct supplier row: name, phone, nation and balance."""
    keys = nation.select(F.col("n_nationkey").alias("__nk")).where(
        F.col("__nk").isNotNull()).distinct()
    s = supplier.distinct().join(keys, F.col("s_nationkey") == F.col("__nk"), "left")
    name = M.strip_space("s_name")
    phone_shape = F.col("s_phone").rlike(r"\A[0-9]{2}-[0-9]{3}-[0-9]{3}-[0-9]{4}\z")
    phone_nation = F.substring("s_phone", 1, 2).cast("int") == F.col("s_nationkey") + 10
    return s.select(
        "s_suppkey",
        name.alias("name_trimmed"),
        F.coalesce(name.rlike(r"\A(?i)supplier#[0-9]{9}\z"), F.lit(False)).alias("name_ok"),
        F.coalesce(F.when(phone_shape, phone_nation).otherwise(F.lit(False)),
                   F.lit(False)).alias("phone_ok"),
        F.col("__nk").isNotNull().alias("nation_ok"),
        F.col("s_acctbal").isNotNull().alias("balance_present"))


def orders_key_conflicts(orders: DataFrame) -> DataFrame:
    """Order keys held by several rows; exact repeats versus conflicting versions.

    Versions are counted by grouping on all columns (NULLs group together),
    then per key - two partial aggregations, no per-key row lists.
    """
    versions = (orders.where(F.col("o_orderkey").isNotNull())
                .groupBy(*orders.columns).agg(F.count(F.lit(1)).alias("n")))
    per = versions.groupBy("o_orderkey").agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_versions"))
    return (per.where(F.col("row_count") > 1)
               .withColumn("conflicting", F.col("distinct_versions") > 1))
