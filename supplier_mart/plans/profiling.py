"""Source profiles: row counts, key quality, ranges, statistics, join
coverage, grain feasibility, column profile, key skew and duplicates.

Each function takes ``(spark, source_location)`` and returns a small lazy
DataFrame computed by one aggregation over the sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplier_mart.functions.schemas import SOURCE_GRAIN
from supplier_mart.operators import dependencies
from supplier_mart.operators import profile as P
from supplier_mart.sources.tables import SOURCE_TABLES, read_sources, read_table


def row_counts(spark: SparkSession, source_location: str) -> DataFrame:
    """Rows of each of the five sources, sorted by table name."""
    return P.row_counts(read_sources(spark, source_location))


def key_quality_lineitem(spark: SparkSession, source_location: str) -> DataFrame:
    """NULL order, supplier and ship-date keys; distinct complete grains."""
    df = read_table(spark, source_location, "src_lineitem")
    return P.key_quality(
        df,
        null_cols={"null_l_orderkey": "l_orderkey", "null_l_suppkey": "l_suppkey",
                   "null_l_shipdate": "l_shipdate"},
        distinct_cols={"distinct_target_grain_keys": ["l_orderkey", "l_suppkey", "l_shipdate"]})


def key_quality_orders(spark: SparkSession, source_location: str) -> DataFrame:
    """NULL and distinct order keys, and all rows."""
    df = read_table(spark, source_location, "src_orders")
    return P.key_quality(df, {"null_o_orderkey": "o_orderkey"},
                         {"distinct_o_orderkey": "o_orderkey"}, "orders_row_count")


def key_quality_supplier(spark: SparkSession, source_location: str) -> DataFrame:
    """NULL supplier and nation keys, distinct suppliers, all rows."""
    df = read_table(spark, source_location, "src_supplier")
    return P.key_quality(df, {"null_s_suppkey": "s_suppkey", "null_s_nationkey": "s_nationkey"},
                         {"distinct_s_suppkey": "s_suppkey"}, "supplier_row_count")


def key_quality_nation(spark: SparkSession, source_location: str) -> DataFrame:
    """NULL nation and region keys, distinct nations, all rows."""
    df = read_table(spark, source_location, "src_nation")
    return P.key_quality(df, {"null_n_nationkey": "n_nationkey", "null_n_regionkey": "n_regionkey"},
                         {"distinct_n_nationkey": "n_nationkey"}, "nation_row_count")


def key_quality_region(spark: SparkSession, source_location: str) -> DataFrame:
    """NULL and distinct region keys, all rows."""
    df = read_table(spark, source_location, "src_region")
    return P.key_quality(df, {"null_r_regionkey": "r_regionkey"},
                         {"distinct_r_regionkey": "r_regionkey"}, "region_row_count")


def date_ranges(spark: SparkSession, source_location: str) -> DataFrame:
    """Earliest and latest ship, commit and receipt dates."""
    df = read_table(spark, source_location, "src_lineitem")
    return P.value_ranges(df, {"shipdate": "l_shipdate", "commitdate": "l_commitdate",
                               "receiptdate": "l_receiptdate"})


def numeric_summary(spark: SparkSession, source_location: str) -> DataFrame:
    """count, min, max, mean, stddev of quantity, price, discount and tax."""
    df = read_table(spark, source_location, "src_lineitem")
    return P.numeric_summary(df, ["l_quantity", "l_extendedprice", "l_discount", "l_tax"])


def fk_lineitem_orders(spark: SparkSession, source_location: str) -> DataFrame:
    """Lines left-joined to orders: rows, rows without an order, their share."""
    s = read_sources(spark, source_location)
    return P.join_coverage(s["lineitem"], s["orders"], "l_orderkey", "o_orderkey",
                           "lineitem_rows", "unmatched_order_rows", "unmatched_order_ratio")


def fk_lineitem_supplier(spark: SparkSession, source_location: str) -> DataFrame:
    """Lines left-joined to suppliers: rows, rows without a supplier, their share."""
    s = read_sources(spark, source_location)
    return P.join_coverage(s["lineitem"], s["supplier"], "l_suppkey", "s_suppkey",
                           "lineitem_rows", "unmatched_supplier_rows",
                           "unmatched_supplier_ratio")


def fk_supplier_geography(spark: SparkSession, source_location: str) -> DataFrame:
    """Suppliers without a nation or region along supplier, nation, region."""
    s = read_sources(spark, source_location)
    return P.path_coverage(s["supplier"], s["nation"], s["region"])


def grain_counts(spark: SparkSession, source_location: str) -> DataFrame:
    """Lines per (supplier, order, ship date), NULL tuples included."""
    return P.grain_counts(read_table(spark, source_location, "src_lineitem"))


def grain_summary(spark: SparkSession, source_location: str) -> DataFrame:
    """Number of grains, grains with several lines, and the largest grain."""
    return P.grain_summary(grain_counts(spark, source_location))


def grain_top(spark: SparkSession, source_location: str) -> DataFrame:
    """The 50 grains holding the most lines."""
    return P.top_grains(grain_counts(spark, source_location), SOURCE_GRAIN, 50)


def column_profile(spark: SparkSession, source_location: str) -> DataFrame:
    """Rows, NULLs and exact distinct values of every source column."""
    tables = {name: read_table(spark, source_location, name)
              for name in SOURCE_TABLES.values()}
    return P.column_profile(tables)


def join_key_skew(spark: SparkSession, source_location: str) -> DataFrame:
    """Five most frequent values of every join key and their share."""
    s = read_sources(spark, source_location)
    keys = [
        ("src_lineitem", s["lineitem"], "l_orderkey"),
        ("src_lineitem", s["lineitem"], "l_suppkey"),
        ("src_orders", s["orders"], "o_orderkey"),
        ("src_supplier", s["supplier"], "s_suppkey"),
        ("src_supplier", s["supplier"], "s_nationkey"),
        ("src_nation", s["nation"], "n_nationkey"),
        ("src_nation", s["nation"], "n_regionkey"),
        ("src_region", s["region"], "r_regionkey"),
    ]
    return P.join_key_skew(keys, 5)


def duplicate_line_report(spark: SparkSession, source_location: str) -> DataFrame:
    """Order lines present more than once as identical rows, with copies."""
    return P.duplicate_rows(read_table(spark, source_location, "src_lineitem"))


def column_dependencies(spark: SparkSession, source_location: str,
                        max_columns: int = 2) -> DataFrame:
    """Columns of each source that determine another one, to find keys and redundant columns."""
    return dependencies.column_dependencies(
        {name: read_table(spark, source_location, name) for name in SOURCE_TABLES.values()},
        max_columns)
