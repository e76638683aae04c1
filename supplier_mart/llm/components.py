"""Connected components of a link table, entirely in Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplier_mart.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has two long columns ``a`` and ``b``.  Returns ``node`` and
    ``root``, roots included.  Each round hangs the neighbours of a node on the
    smallest of them, first the larger and then the smaller ones, until every
    component is a star.  A round is stored, and its joins are on the node, so
    a node with very many links is split like any other skewed key.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct())
    before = None
    while (state := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
           .first()) != before:
        before = state
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"),
                                                              F.col("low").alias("b"))
        edges = stored(larger.distinct())
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        smaller = edges.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"),
                                                                   F.col("low").alias("b"))
        edges = stored(smaller.union(lowest).distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct())
