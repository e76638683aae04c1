"""Supplier reports and data-quality checks over the raw sources.

Each function takes ``(spark, source_location)``.  Reports over the silver
fact build it lazily from the sources, so Catalyst prunes it to the
columns each report uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplier_mart.operators import analytics as A
from supplier_mart.operators import fulfilment, layers, reconcile
from supplier_mart.operators import quality as Q
from supplier_mart.plans.mart import GOLD, SILVER, refresh_all
from supplier_mart.sources.store import mart_for
from supplier_mart.sources.tables import read_sources


def silver_lines(spark: SparkSession, source_location: str) -> DataFrame:
    """The silver fact over the raw sources, unstored."""
    s = read_sources(spark, source_location)
    return layers.enrich_lines(s["lineitem"], s["orders"], s["supplier"], s["nation"],
                               s["region"])


def supplier_scorecard(spark: SparkSession, source_location: str) -> DataFrame:
    """Volume, revenue, on-time share and mean delay per supplier."""
    return A.supplier_scorecard(silver_lines(spark, source_location))


def geography_rollup(spark: SparkSession, source_location: str) -> DataFrame:
    """Revenue and delivery per nation, per region and in total."""
    return A.geography_rollup(silver_lines(spark, source_location))


def supplier_monthly_trend(spark: SparkSession, source_location: str) -> DataFrame:
    """Per supplier and ship month: volume, revenue, lateness."""
    return A.supplier_monthly_trend(silver_lines(spark, source_location))


def supplier_rank_in_nation(spark: SparkSession, source_location: str) -> DataFrame:
    """Top five suppliers of each nation by net revenue."""
    return A.supplier_rank_in_nation(silver_lines(spark, source_location))


def ship_mode_performance(spark: SparkSession, source_location: str) -> DataFrame:
    """Volume, lateness and signed delay per reconciled ship mode."""
    return A.ship_mode_performance(silver_lines(spark, source_location))


def late_by_priority_and_mode(spark: SparkSession, source_location: str) -> DataFrame:
    """Late lines by order priority, one column per ship mode."""
    return A.late_by_priority_and_mode(silver_lines(spark, source_location))


def supplier_running_revenue(spark: SparkSession, source_location: str) -> DataFrame:
    """Daily net revenue per supplier with its running total."""
    return A.supplier_running_revenue(silver_lines(spark, source_location))


def top_late_suppliers(spark: SparkSession, source_location: str) -> DataFrame:
    """Ten suppliers with the most late lines."""
    return A.top_late_suppliers(silver_lines(spark, source_location))


def return_rate_by_supplier(spark: SparkSession, source_location: str) -> DataFrame:
    """Share of returned lines per supplier."""
    return A.return_rate_by_supplier(silver_lines(spark, source_location))


def delay_histogram(spark: SparkSession, source_location: str) -> DataFrame:
    """Lines per supplier and signed delay."""
    return A.delay_histogram(silver_lines(spark, source_location))


def revenue_cube(spark: SparkSession, source_location: str) -> DataFrame:
    """Volume and revenue cubed over region, ship mode and return flag."""
    return A.revenue_cube(silver_lines(spark, source_location))


def nation_revenue_share(spark: SparkSession, source_location: str) -> DataFrame:
    """Net revenue per nation and its share of its region."""
    return A.nation_revenue_share(silver_lines(spark, source_location))


def delay_outliers(spark: SparkSession, source_location: str) -> DataFrame:
    """Lines more than three standard deviations later than their supplier's mean.

    The joined lines are stored first, since the means and the rows both read them.
    """
    lines = silver_lines(spark, source_location).select(
        "supplier_key", "order_key", "ship_date", "commit_date", "receipt_date")
    return A.delay_outliers(mart_for(spark, source_location, "outliers").write(
        lines, "delivery_dates"))


def supplier_dimension(spark: SparkSession, source_location: str) -> DataFrame:
    """Suppliers with cleaned names and (possibly unknown) geography."""
    s = read_sources(spark, source_location)
    return A.supplier_dimension(s["supplier"], s["nation"], s["region"])


def silver_dropped_lines(spark: SparkSession, source_location: str) -> DataFrame:
    """Lines the silver fact drops, each with its first failing join hop.

    The quarantine is stored as table ``silver_dropped_lines`` of the
    source location's mart and returned as read back.
    """
    s = read_sources(spark, source_location)
    mart = mart_for(spark, source_location, "dropped")
    dropped = Q.dropped_lines(s["lineitem"], s["orders"], s["supplier"], s["nation"],
                              s["region"], mart.write)
    return mart.write(dropped, "silver_dropped_lines")


def quality_gate(spark: SparkSession, source_location: str) -> DataFrame:
    """The seven pre-refresh quality checks with their default thresholds."""
    s = read_sources(spark, source_location)
    return Q.quality_checks(s["lineitem"], s["orders"], s["supplier"], s["nation"],
                            s["region"])


def order_total_reconciliation(spark: SparkSession, source_location: str) -> DataFrame:
    """Stated order totals against totals recomputed from their lines."""
    s = read_sources(spark, source_location)
    return Q.order_total_reconciliation(s["orders"], s["lineitem"])


def order_status_consistency(spark: SparkSession, source_location: str) -> DataFrame:
    """Orders whose status disagrees with their lines."""
    s = read_sources(spark, source_location)
    return Q.order_status_consistency(s["orders"], s["lineitem"])


def date_anomalies(spark: SparkSession, source_location: str) -> DataFrame:
    """Five date rules: violating and checked rows."""
    s = read_sources(spark, source_location)
    return Q.date_anomalies(s["lineitem"], s["orders"])


def supplier_contact_validation(spark: SparkSession, source_location: str) -> DataFrame:
    """Name, phone, nation and balance verdicts per supplier row."""
    s = read_sources(spark, source_location)
    return Q.supplier_contact_validation(s["supplier"], s["nation"])


def orders_key_conflicts(spark: SparkSession, source_location: str) -> DataFrame:
    """Order keys loaded more than once: repeats versus conflicts."""
    return Q.orders_key_conflicts(read_sources(spark, source_location)["orders"])


GROSS_DAMAGE = 0.25


class QualityGateFailed(RuntimeError):
    """Raised when a source-quality check fails; carries the failed checks."""

    def __init__(self, failed: list[tuple[str, float, float]]):
        self.failed = failed
        text = ", ".join(f"{n}={o:.4g} > {t:.4g}" for n, o, t in failed)
        super().__init__(f"quality gate failed: {text}")


def gated_refresh(spark: SparkSession, source_location: str,
                  thresholds: dict[str, float] | None = None, mart=None) -> DataFrame:
    """Check source quality, then refresh all layers only if every check passed; return gold.

    Unless ``thresholds`` says otherwise, only gross damage to the sources (a
    check above ``GROSS_DAMAGE``) stops the refresh.

    The seven check rows are the only data brought to the driver.  On a
    failure :class:`QualityGateFailed` is raised before any table is
    written, so the stored layers keep their last good state.
    """
    s = read_sources(spark, source_location)
    checks = Q.quality_checks(s["lineitem"], s["orders"], s["supplier"], s["nation"],
                              s["region"], dict.fromkeys(Q.DEFAULT_THRESHOLDS, GROSS_DAMAGE)
                              | (thresholds or {})).collect()
    failed = [(r.check_name, r.observed, r.threshold) for r in checks if not r.passed]
    if failed:
        raise QualityGateFailed(failed)
    return refresh_all(mart or mart_for(spark, source_location), source_location)[GOLD]


def supplier_transit_times(spark: SparkSession, source_location: str) -> DataFrame:
    """Transit days against promised lead days per supplier and ship mode."""
    return A.supplier_transit_times(silver_lines(spark, source_location))


def order_fulfilment(spark: SparkSession, source_location: str) -> DataFrame:
    """Outcome, lateness and completion time of every order."""
    s = read_sources(spark, source_location)
    return fulfilment.order_fulfilment(s["orders"], s["lineitem"])


def supplier_backlog_history(spark: SparkSession, source_location: str) -> DataFrame:
    """Lines under way and overdue lines per supplier and week."""
    return fulfilment.supplier_backlog(read_sources(spark, source_location)["lineitem"])


def layer_reconciliation(spark: SparkSession, source_location: str) -> DataFrame:
    """Refresh the mart, then trace every supplier's lines and revenue from source to gold."""
    stored = refresh_all(mart_for(spark, source_location, "reconciliation"), source_location)
    return reconcile.layer_reconciliation(read_sources(spark, source_location), stored[SILVER],
                                          stored[GOLD])
