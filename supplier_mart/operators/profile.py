"""Profiling operators for any DataFrame, with presets for the five sources.

Each operator is one lazy aggregation (a single scan of its input), built
only from Spark's own expressions.  Results are small DataFrames; nothing
is collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplier_mart.functions.measures import safe_ratio
from supplier_mart.functions.schemas import SOURCE_GRAIN
from supplier_mart.operators.tasks import divide


def null_count(c) -> Column:
    """Rows where ``c`` is NULL; 0 on empty input."""
    col = F.col(c) if isinstance(c, str) else c
    return F.count_if(col.isNull()).cast("bigint")


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: table_name, row_count, sorted by table name.

    A single union of per-table counts, instead of one action per table.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts).orderBy("table_name")


def key_quality(df: DataFrame, null_cols: dict[str, str] | None = None,
                distinct_cols: dict[str, list[str] | str] | None = None,
                row_count: str | None = None) -> DataFrame:
    """One-row key profile in a single aggregation.

    ``null_cols`` maps an output name to a column whose NULL rows are
    counted; ``distinct_cols`` maps an output name to one column or a tuple
    of columns whose exact distinct count (tuples holding a NULL skipped) is
    taken; ``row_count`` names the all-rows count.
    """
    out = []
    for name, c in (null_cols or {}).items():
        out.append(null_count(c).alias(name))
    for name, cols in (distinct_cols or {}).items():
        cols = [cols] if isinstance(cols, str) else cols
        out.append(F.count_distinct(*[F.col(c) for c in cols]).alias(name))
    if row_count:
        out.append(F.count(F.lit(1)).alias(row_count))
    return df.agg(*out)


def value_ranges(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Min and max of each column, NULLs skipped: ``min_<label>``, ``max_<label>``."""
    aggs = []
    for label, c in columns.items():
        aggs += [F.min(c).alias(f"min_{label}"), F.max(c).alias(f"max_{label}")]
    return df.agg(*aggs)


def numeric_summary(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, min, max, mean, stddev (sample) of each column as doubles.

    One aggregation over the input; the five statistic rows are produced
    by unpivoting that single result row.
    """
    stats = {
        "count": lambda c: F.count(c).cast("double"),
        "min": lambda c: F.min(c).cast("double"),
        "max": lambda c: F.max(c).cast("double"),
        "mean": lambda c: F.avg(c).cast("double"),
        "stddev": lambda c: F.stddev_samp(c).cast("double"),
    }
    one = df.agg(*[fn(c).alias(f"{s}__{c}") for s, fn in stats.items() for c in columns])
    rows = F.array(*[
        F.struct(F.lit(s).alias("summary"),
                 *[F.col(f"{s}__{c}").alias(c) for c in columns])
        for s in stats])
    return one.select(F.inline(rows)).select("summary", *columns)


def join_coverage(child: DataFrame, parent: DataFrame, child_key: str,
                  parent_key: str, rows_name: str, unmatched_name: str,
                  ratio_name: str) -> DataFrame:
    """Left-join child to parent and count result rows without a parent.

    Repeated parent keys multiply child rows, and a NULL child key counts as
    unmatched, so this measures the join as written.  The parent side is
    reduced to (key, copies) first, which keeps the join output one row per
    child row however often a key repeats, and the row total is the sum of
    copies.
    """
    p = (parent.where(F.col(parent_key).isNotNull())
               .groupBy(F.col(parent_key).alias("__pk"))
               .agg(F.count(F.lit(1)).alias("__copies")))
    j = child.select(F.col(child_key).alias("__ck")).join(
        p, F.col("__ck") == F.col("__pk"), "left")
    rows = F.coalesce(F.sum(F.coalesce(F.col("__copies"), F.lit(1))), F.lit(0)).cast("bigint")
    unmatched = F.count_if(F.col("__pk").isNull()).cast("bigint")
    return (j.agg(rows.alias(rows_name), unmatched.alias(unmatched_name))
             .withColumn(ratio_name, safe_ratio(unmatched_name, rows_name)))


def path_coverage(supplier: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """Suppliers left-joined to nations and regions; count rows missing each hop.

    A row with
    no nation also has no region.
    """
    n = nation.select(F.col("n_nationkey"), F.col("n_regionkey"))
    r = region.select(F.col("r_regionkey"))
    j = (supplier.select("s_nationkey")
         .join(n, F.col("s_nationkey") == F.col("n_nationkey"), "left")
         .join(r, F.col("n_regionkey") == F.col("r_regionkey"), "left"))
    return j.agg(
        F.count(F.lit(1)).alias("supplier_rows"),
        null_count("n_nationkey").alias("unmatched_nation_rows"),
        null_count("r_regionkey").alias("unmatched_region_rows"))


def grain_counts(df: DataFrame, keys: list[str] = SOURCE_GRAIN,
                 name: str = "line_items_in_grain") -> DataFrame:
    """Rows per distinct key tuple; NULL is a value of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def grain_summary(counts: DataFrame, name: str = "line_items_in_grain") -> DataFrame:
    """Number of groups, groups with more than one row, and the largest group."""
    return counts.agg(
        F.count(F.lit(1)).alias("target_grain_row_count"),
        F.count_if(F.col(name) > 1).cast("bigint").alias("grain_rows_with_multiple_lineitems"),
        F.max(name).cast("bigint").alias("max_line_items_per_grain"))


def top_grains(counts: DataFrame, keys: list[str] = SOURCE_GRAIN, k: int = 50,
               name: str = "line_items_in_grain") -> DataFrame:
    """The ``k`` largest groups, ties broken by the keys ascending, NULL first.

    Planned as a per-partition top-k followed by a single merge of at most
    ``k`` rows per partition.
    """
    return counts.orderBy(F.col(name).desc(), *[F.col(c).asc_nulls_first() for c in keys]).limit(k)


def sample_rows(df: DataFrame, n: int = 100, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows, in ascending ``order_by`` (NULL first) when given."""
    if order_by:
        df = df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    return df.limit(n)


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """rows, NULLs and exact distinct values of every column of every table.

    Per table: one aggregation gives the row count and every column's NULL
    count.  For the distinct counts every value is exploded into a
    ``(column index, typed value)`` pair - integers and dates in a long
    slot, floating values in a double slot, everything else as text - made
    distinct with one shuffle on that pair, then counted per column.  That
    is one shuffle per table rather than one distinct-aggregation stage per
    column, and values keep compact native types in the shuffle.
    """
    parts = []
    for tname, df in tables.items():
        cols = df.columns
        one = df.agg(F.count(F.lit(1)).alias("row_count"),
                     *[null_count(c).alias(f"n{i}") for i, c in enumerate(cols)])
        null_rows = one.select("row_count", F.inline(F.array(*[
            F.struct(F.lit(i).alias("ci"), F.lit(c).alias("column_name"),
                     F.col(f"n{i}").alias("null_count"))
            for i, c in enumerate(cols)])))
        pairs = df.select(F.explode(F.array(*[
            F.struct(F.lit(i).alias("ci"), _typed_slot(df, c).alias("v"))
            for i, c in enumerate(cols)])).alias("p")).select("p.ci", "p.v.*")
        present = F.col("l").isNotNull() | F.col("d").isNotNull() | F.col("s").isNotNull()
        distinct = (pairs.where(present).distinct()
                         .groupBy("ci").agg(F.count(F.lit(1)).alias("distinct_count")))
        parts.append(null_rows.join(distinct, "ci", "left").select(
            F.lit(tname).alias("table_name"), "column_name",
            F.col("row_count").cast("bigint"),
            F.col("null_count").cast("bigint"),
            F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count")))
    return reduce(DataFrame.unionByName, parts)


def _typed_slot(df: DataFrame, c: str) -> Column:
    # One struct shape for every column: the value sits in the slot of its
    # kind and the other slots are NULL.  Adding 0.0 folds -0.0 into 0.0,
    # as SQL equality does.
    t = dict(df.dtypes)[c]
    none_l = F.lit(None).cast("bigint")
    none_d = F.lit(None).cast("double")
    none_s = F.lit(None).cast("string")
    col = F.col(c)
    if t in ("bigint", "int", "smallint", "tinyint", "boolean"):
        return F.struct(col.cast("bigint").alias("l"), none_d.alias("d"), none_s.alias("s"))
    if t == "date":
        return F.struct(F.unix_date(col).cast("bigint").alias("l"), none_d.alias("d"),
                        none_s.alias("s"))
    if t in ("double", "float"):
        return F.struct(none_l.alias("l"), (col.cast("double") + F.lit(0.0)).alias("d"),
                        none_s.alias("s"))
    return F.struct(none_l.alias("l"), none_d.alias("d"), col.cast("string").alias("s"))


def join_key_skew(keys: list[tuple[str, DataFrame, str]], k: int = 5) -> DataFrame:
    """The ``k`` most frequent non-NULL values of each join key.

    ``keys`` lists ``(table_name, df, column)``.  Counting is one partial
    and final aggregation per key; ranking runs over the per-value counts
    of one key at a time, never over raw rows.  share = key_rows / all rows
    of the table, NULL rows included.
    """
    parts = []
    for tname, df, c in keys:
        total = df.select(F.count(F.lit(1))).scalar()
        counts = (df.where(F.col(c).isNotNull())
                    .groupBy(F.col(c).cast("bigint").alias("key_value"))
                    .agg(F.count(F.lit(1)).alias("key_rows")))
        w = Window.orderBy(F.col("key_rows").desc(), F.col("key_value").asc())
        top = (counts.orderBy(F.col("key_rows").desc(), F.col("key_value").asc()).limit(k)
                     .withColumn("rank", F.row_number().over(w).cast("int")))
        parts.append(top.select(
            F.lit(tname).alias("table_name"), F.lit(c).alias("column_name"),
            "rank", "key_value", "key_rows",
            safe_ratio(F.col("key_rows"), total).alias("share")))
    return reduce(DataFrame.unionByName, parts)


def duplicate_rows(df: DataFrame, name: str = "copies") -> DataFrame:
    """Sets of identical rows (NULLs equal) with at least two members, and their size."""
    cols = df.columns
    return (divide(df, df, *cols).groupBy(*cols).agg(F.count(F.lit(1)).alias(name))
              .where(F.col(name) > 1))
