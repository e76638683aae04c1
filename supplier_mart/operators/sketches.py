"""Cheap approximate answers with stated error bounds.

All of them are mergeable aggregations (HyperLogLog++, quantile summaries,
partial counts), so they run as one map-side partial aggregation per task
and a small merge, whatever the skew of the keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(tables: list[tuple[str, DataFrame, list[str]]],
                    rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL values of the columns of each ``(table_name, df, columns)``.

    HyperLogLog++ with relative standard deviation ``rsd``; at 0.01 the
    estimate stays within 5% of the exact count far beyond four standard
    deviations.  NULLs are not counted.  Each table is read once.
    """
    parts = [df.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in columns])
             .select(F.inline(F.array(*[F.struct(
                 F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                 F.col(c).cast("double").alias("approx_distinct")) for c in columns])))
             for t, df, columns in tables]
    return reduce(DataFrame.unionByName, parts)


def approx_quantiles(df: DataFrame, key: str, value: str,
                     quantiles: dict[str, float], accuracy: int = 1000) -> DataFrame:
    """Per key: exact row count ``lines`` and approximate quantiles of ``value``.

    ``percentile_approx`` keeps a mergeable quantile summary per key with
    rank error about 1 / accuracy (0.1% by default, ten times inside a 1%
    bound), small enough that one summary per key and task stays cheap in
    the partial aggregation; each returned value occurs in the data.
    """
    qs = list(quantiles.values())
    agg = df.where(F.col(value).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx(value, qs, accuracy).alias("__q"))
    return agg.select(key, "lines",
                      *[F.col("__q")[i].alias(name) for i, name in enumerate(quantiles)])


def heavy_hitters(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of the non-NULL rows, with their share.

    Counting per key is a partial aggregation (a hot key is combined inside
    each task before the shuffle); the total is the sum of those counts,
    so the input is scanned once.
    """
    counts = (df.where(F.col(key).isNotNull()).groupBy(key)
                .agg(F.count(F.lit(1)).alias("__n")))
    total = counts.select(F.sum("__n")).scalar()
    share = F.col("__n").cast("double") / total.cast("double")
    return counts.where(share >= F.lit(min_share)).select(key, share.alias("estimated_share"))


def bernoulli_sample(df: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    With one fraction for every stratum this is exactly a stratified
    sample by any key (including the NULL stratum): each stratum of n rows
    keeps Binomial(n, fraction) rows.  It needs no shuffle and no list of
    strata on the driver.
    """
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)
