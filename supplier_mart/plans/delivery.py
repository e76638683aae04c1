"""Reports on how deliveries run: over time, within orders and in groups of lines.

Each function takes ``(spark, source_location)``.  The SQL constants state the
same results for checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplier_mart.operators import delivery as D
from supplier_mart.operators import reach
from supplier_mart.plans.reports import silver_lines
from supplier_mart.sources.store import mart_for
from supplier_mart.sources.tables import read_table


def supplier_delivery_curve(spark: SparkSession, source_location: str) -> DataFrame:
    """Share of each supplier's lines still undelivered after so many days."""
    return D.delivery_curve(read_table(spark, source_location, "src_lineitem"))


SUPPLIER_DELIVERY_CURVE = """
WITH used AS (
  SELECT l_suppkey, l_receiptdate IS NOT NULL AS received,
    coalesce(l_receiptdate, last_day) - l_shipdate AS days
  FROM (SELECT DISTINCT * FROM src_lineitem), (SELECT max(l_receiptdate) last_day FROM src_lineitem)
  WHERE l_suppkey IS NOT NULL AND l_shipdate <= last_day
    AND l_shipdate <= coalesce(l_receiptdate, last_day)),
steps AS (
  SELECT l_suppkey, days, count(*) AS received_lines,
    (SELECT count(*) FROM used r WHERE r.l_suppkey = u.l_suppkey AND r.days >= u.days) AS at_risk
  FROM used u WHERE received GROUP BY l_suppkey, days)
SELECT l_suppkey, days, at_risk, received_lines,
  product(1 - received_lines / at_risk) OVER (PARTITION BY l_suppkey ORDER BY days)
FROM steps
"""


def order_holdups(spark: SparkSession, source_location: str) -> DataFrame:
    """How often, and for how many days, each supplier alone delays a shared order."""
    return D.order_holdups(read_table(spark, source_location, "src_lineitem"))


ORDER_HOLDUPS = """
WITH lines AS (SELECT DISTINCT * FROM src_lineitem WHERE l_orderkey IS NOT NULL),
arrivals AS (
  SELECT l_orderkey, l_suppkey, max(l_receiptdate) AS arrival FROM lines
  WHERE l_orderkey NOT IN (SELECT l_orderkey FROM lines WHERE l_receiptdate IS NULL)
  GROUP BY l_orderkey, l_suppkey),
compared AS (
  SELECT a.l_orderkey, a.l_suppkey, a.arrival, max(b.arrival) AS others
  FROM arrivals a JOIN arrivals b ON a.l_orderkey = b.l_orderkey
    AND a.l_suppkey IS DISTINCT FROM b.l_suppkey
  GROUP BY ALL)
SELECT l_suppkey, count(*), count(*) FILTER (arrival > others),
  coalesce(sum(arrival - others) FILTER (arrival > others), 0)::BIGINT
FROM compared GROUP BY l_suppkey
"""


def supplier_lateness_periods(spark: SparkSession, source_location: str) -> DataFrame:
    """Periods of steady lateness of each supplier, which part where it shifted."""
    return D.lateness_periods(silver_lines(spark, source_location))


def late_delivery_hotspots(spark: SparkSession, source_location: str) -> DataFrame:
    """Suppliers, nations, ship modes and the like that run later than broader groups explain."""
    return D.late_hotspots(silver_lines(spark, source_location))


def supplier_customer_reach(spark: SparkSession, source_location: str) -> DataFrame:
    """Customers of each supplier over one, three and twelve months, from stored summaries."""
    mart = mart_for(spark, source_location, "reach")
    monthly = reach.monthly_customers(silver_lines(spark, source_location))
    return reach.customer_reach(mart.write(monthly, "monthly_customers"))
