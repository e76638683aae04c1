"""How deliveries run over time, within orders and in groups of lines."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations
from math import isqrt

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplier_mart.functions.measures import normalized_text

# A period is split when its late lines are spread this unevenly; 1.63 is the value
# that steady lateness exceeds in one of a hundred cases.
UNEVEN = 163
HOTSPOT_ATTRIBUTES = ["supplier_key", "nation_key", "ship_mode", "ship_instruct",
                      "order_priority"]


def delivery_curve(lineitem: DataFrame) -> DataFrame:
    """Share of each supplier's lines still undelivered after so many days.

    The Kaplan-Meier estimate: a line under way counts among the lines at risk
    for as long as it has been seen to be under way, up to the last receipt in
    the table.  One row per supplier and number of days after which a line was
    received.  Repeated lines count once; lines without a supplier or ship date,
    or with dates out of order, are left out.
    """
    last = lineitem.select(F.max("l_receiptdate")).scalar()
    seen_until = F.coalesce("l_receiptdate", "last")
    daily = (lineitem.where("l_suppkey IS NOT NULL AND l_shipdate IS NOT NULL").distinct()
             .select("*", last.alias("last"))
             .where((F.col("l_shipdate") <= F.col("last")) & (F.col("l_shipdate") <= seen_until))
             .groupBy(F.col("l_suppkey").alias("supplier_key"),
                      F.datediff(seen_until, "l_shipdate").alias("days"))
             .agg(F.count("*").alias("lines"), F.count("l_receiptdate").alias("received_lines")))
    by_days = Window.partitionBy("supplier_key").orderBy("days")
    longest_first = Window.partitionBy("supplier_key").orderBy(F.desc("days"))
    kept = 1 - F.col("received_lines") / F.col("at_risk_lines")
    return (daily.withColumn("at_risk_lines", F.sum("lines").over(longest_first))
            .where("received_lines > 0")
            .select("supplier_key", "days", "at_risk_lines", "received_lines",
                    F.product(kept).over(by_days).alias("undelivered_share")))


def order_holdups(lineitem: DataFrame) -> DataFrame:
    """How often, and for how many days, each supplier alone delays a shared order.

    A shared order has lines of several suppliers, all received.  A supplier
    holds it up if its last line arrives after those of all others.  Repeated
    lines count once, and lines without a supplier form one of their own.
    """
    arrivals = (lineitem.where(F.col("l_orderkey").isNotNull()).distinct()
                .groupBy("l_orderkey", "l_suppkey").agg(
                    F.max("l_receiptdate").alias("arrival"),
                    F.bool_or(F.col("l_receiptdate").isNull()).alias("is_open")))
    # A row here is a supplier of an order, however many lines there are.
    order = Window.partitionBy("l_orderkey")
    latest = order.orderBy(F.desc("arrival"), "l_suppkey")
    shared = (arrivals.select(
        "l_suppkey", F.count("*").over(order).alias("suppliers"),
        F.bool_or("is_open").over(order).alias("open_order"),
        F.when(F.row_number().over(latest) == 1,
               F.datediff("arrival", F.lead("arrival").over(latest))).alias("days"))
        .where("suppliers > 1 AND NOT open_order"))
    return shared.groupBy(F.col("l_suppkey").alias("supplier_key")).agg(
        F.count("*").alias("shared_orders"), F.count_if(F.col("days") > 0).alias("held_up_orders"),
        F.coalesce(F.sum("days"), F.lit(0)).cast("long").alias("held_up_days"))


def steady_periods(weeks: list[tuple[int, int]]) -> Iterable[tuple[int, int]]:
    """First and last position of each period in which lateness is steady.

    ``weeks`` has lines and late lines.  A period is split after the week at
    which its late lines run furthest ahead of, or behind, an even spread, if
    that is further than chance explains.
    """
    periods = [(0, len(weeks) - 1)]
    while periods:
        start, end = periods.pop()
        lines = sum(n for n, _ in weeks[start:end + 1])
        late = sum(n for _, n in weeks[start:end + 1])
        furthest, cut, n, late_n = -1, start, 0, 0
        for i in range(start, end):
            n, late_n = n + weeks[i][0], late_n + weeks[i][1]
            if abs(lines * late_n - late * n) > furthest:
                furthest, cut = abs(lines * late_n - late * n), i
        # Whole numbers, so that large suppliers are judged exactly.
        if furthest > 0 and 100 * furthest > isqrt(UNEVEN**2 * lines * late * (lines - late)):
            periods += [(cut + 1, end), (start, cut)]
        else:
            yield start, end


def lateness_periods(silver: DataFrame) -> DataFrame:
    """Periods of steady lateness of each supplier, which part where it shifted.

    Lines count in the week in which they shipped, once they have arrived.  A
    supplier has at most as many rows to look through as there are weeks.
    """
    weekly = (silver.where("ship_date IS NOT NULL AND commit_date IS NOT NULL "
                           "AND receipt_date IS NOT NULL")
              .groupBy("supplier_key", F.to_date(F.date_trunc("week", "ship_date")).alias("week"))
              .agg(F.count("*").alias("lines"), F.sum("late_flag").alias("late")))

    def split(supplier: pd.DataFrame) -> pd.DataFrame:
        weeks = supplier.sort_values("week")
        counts = list(zip(weeks["lines"].tolist(), weeks["late"].tolist(), strict=True))
        return pd.DataFrame([
            (weeks["supplier_key"].iloc[0], weeks["week"].iloc[a], weeks["week"].iloc[b],
             sum(n for n, _ in counts[a:b + 1]), sum(n for _, n in counts[a:b + 1]))
            for a, b in steady_periods(counts)])

    return weekly.groupBy("supplier_key").applyInPandas(
        split, "supplier_key long, first_week date, last_week date, shipped_lines long, "
        "late_lines long").withColumn("late_rate", F.col("late_lines") / F.col("shipped_lines"))


def late_hotspots(silver: DataFrame, least: int = 30, deviations: float = 4.0) -> DataFrame:
    """Groups of lines that run later than every broader group explains.

    A group shares the values of up to three attributes; those sharing fewer of
    these values are broader.  Its late rate must exceed that of each broader
    group by ``deviations`` standard errors, and it needs ``least`` lines.
    Spellings that differ in case or white space are one value.
    """
    names = HOTSPOT_ATTRIBUTES
    lines = silver.where("commit_date IS NOT NULL AND receipt_date IS NOT NULL").select(
        *names[:2], *[normalized_text(c).alias(c) for c in names[2:]], "late_flag")
    # Summed per combination first, so that the groups are made from few rows.
    combined = lines.groupBy(*names).agg(F.count("*").alias("n"), F.sum("late_flag").alias("late"))
    sets = [[F.col(c) for c in chosen] for size in range(4) for chosen in combinations(names, size)]
    # A bit of unused is 1 for each attribute that a group leaves open.
    groups = combined.groupingSets(sets, *names).agg(
        F.grouping_id().cast("int").alias("unused"), F.sum("n").alias("line_count"),
        F.sum("late").alias("late_lines")).withColumn(
        "late_rate", F.col("late_lines") / F.col("line_count"))
    bit = {c: 1 << (len(names) - 1 - i) for i, c in enumerate(names)}
    everything = (1 << len(names)) - 1
    candidates = groups.where((F.col("line_count") >= least) & (F.col("unused") < everything))
    broader = F.filter(F.sequence(F.lit(1), F.lit(everything)), lambda mask: (
        mask.bitwiseAND(F.col("unused")) == F.col("unused")) & (mask != F.col("unused")))
    asked = candidates.select("*", F.explode(broader).alias("mask")).select(
        "*", *[F.when(F.col("mask").bitwiseAND(F.lit(bit[c])) == 0, F.col(c)).alias(f"b_{c}")
               for c in names])
    others = groups.select(F.col("unused").alias("mask"), F.col("late_rate").alias("q"),
                           *[F.col(c).alias(f"o_{c}") for c in names])
    same = [asked["mask"] == others["mask"],
            *[F.col(f"b_{c}").eqNullSafe(F.col(f"o_{c}")) for c in names]]
    exceeds = F.col("late_rate") - F.col("q") > deviations * F.sqrt(
        F.col("q") * (1 - F.col("q")) / F.col("line_count"))
    return (asked.join(others, same).groupBy(*names, "unused", "line_count", "late_lines",
                                             "late_rate")
            .agg(F.bool_and(exceeds).alias("hot")).where("hot")
            .select(*names, "line_count", "late_lines", "late_rate"))
