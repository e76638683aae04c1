"""Jobs over the order change feed.

``apply_order_changes`` merges the feed into the stored orders table in
place; ``order_history_scd2`` stores the full version history; the others
are read-only reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplier_mart.operators import changes as C
from supplier_mart.sources.keyed import create_keyed, read_keyed, upsert
from supplier_mart.sources.store import Mart, mart_for
from supplier_mart.sources.tables import read_table

DEFAULT_AS_OF = "2024-06-30 00:00:00"


def merge_changes_into_orders(mart: Mart, changes: DataFrame,
                              table: str = "orders_bronze") -> DataFrame:
    """Apply a change feed to a stored keyed orders table in place.

    Only the key buckets of changed orders are rewritten.  Idempotent:
    applying the same feed again yields the same table.
    """
    last = C.latest_changes(C.clean_changes(changes))
    upsert(mart, table, last, deleted=F.col("change_op") == "DELETE")
    return read_keyed(mart, table)


def apply_order_changes(spark: SparkSession, source_location: str) -> DataFrame:
    """Land src_orders, then merge order_changes into it; return the table."""
    mart = mart_for(spark, source_location, "changes")
    orders = read_table(spark, source_location, "src_orders")
    create_keyed(mart, C.order_base(orders), "orders_bronze", ["o_orderkey"])
    return merge_changes_into_orders(
        mart, read_table(spark, source_location, "order_changes"))


def order_history_scd2(spark: SparkSession, source_location: str) -> DataFrame:
    """Store every order version with valid_from / valid_to; return it."""
    mart = mart_for(spark, source_location, "changes")
    base = C.order_base(read_table(spark, source_location, "src_orders"))
    history = C.order_history(base, read_table(spark, source_location, "order_changes"))
    return mart.write(history, "order_history")


def orders_as_of(spark: SparkSession, source_location: str,
                 as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The orders table as it stood at ``as_of``."""
    base = C.order_base(read_table(spark, source_location, "src_orders"))
    return C.orders_as_of(base, read_table(spark, source_location, "order_changes"), as_of)


def late_changes(spark: SparkSession, source_location: str) -> DataFrame:
    """Changes ingested more than a day after they happened."""
    return C.late_changes(read_table(spark, source_location, "order_changes"))


def most_changed_orders(spark: SparkSession, source_location: str) -> DataFrame:
    """The twenty most often revised orders."""
    return C.most_changed_orders(read_table(spark, source_location, "order_changes"))


def lines_with_order_at_shipping(spark: SparkSession, source_location: str) -> DataFrame:
    """Every order line with its order as it stood when the line shipped."""
    return C.lines_with_orders(
        read_table(spark, source_location, "src_lineitem"),
        C.order_base(read_table(spark, source_location, "src_orders")),
        read_table(spark, source_location, "order_changes"))


# The same lines by a join with every version of their order.
LINES_WITH_ORDER_AT_SHIPPING = """
WITH fed AS (SELECT DISTINCT * FROM order_changes),
next AS (
  SELECT *, lead(changed_at) OVER (PARTITION BY o_orderkey ORDER BY changed_at, change_id) AS ends
  FROM fed),
versions AS (
  SELECT DISTINCT o_orderkey, NULL::BIGINT AS change_id, o_custkey, o_orderstatus, o_totalprice,
    o_orderdate, o_orderpriority, o_clerk, o_shippriority, o_comment, NULL::TIMESTAMP AS begins,
    (SELECT min(changed_at) FROM fed f WHERE f.o_orderkey = o.o_orderkey) AS ends
  FROM src_orders o WHERE o_orderkey IS NOT NULL
  UNION ALL
  SELECT o_orderkey, change_id, o_custkey, o_orderstatus, o_totalprice, o_orderdate,
    o_orderpriority, o_clerk, o_shippriority, o_comment, changed_at, ends
  FROM next WHERE upper(trim(change_op)) <> 'DELETE')
SELECT l_orderkey, l_linenumber, l_suppkey, l_shipdate, o_orderkey IS NOT NULL, change_id,
  o_custkey, o_orderstatus, o_totalprice, o_orderdate, o_orderpriority
FROM src_lineitem LEFT JOIN versions ON l_orderkey = o_orderkey AND l_shipdate IS NOT NULL
  AND (begins IS NULL OR begins <= l_shipdate) AND (ends IS NULL OR ends > l_shipdate)
"""
