"""Stored tables that are updated by key.

A keyed table is partitioned by a hash bucket of its key.  An update is first
recorded as it is, in a small table beside it, and readers put the newest rows of
each key in place of the stored ones.  So a small update writes little, however
large the table.  Recorded updates are merged into the buckets they touch once
they are many or large; deleted keys then stay as marked rows, which readers skip,
until the next merge of their bucket.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplier_mart.sources.store import Mart

# More buckets make merges cheaper and add files to full rewrites.
KEY_BUCKETS = 64

# Updates are merged beyond this share of the table's bytes, or this number of updates.
MERGE_SHARE, MOST_UPDATES = 0.1, 100

BUCKET, DELETED, UPDATE = "key_bucket", "is_deleted", "update_number"


def _bucket(keys: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int").alias(BUCKET)


def _updates(table: str) -> str:
    return f"{table}_updates"


def _keys(mart: Mart, table: str) -> list[str]:
    return mart.get_property(table, "key_columns").split(",")


def _same(columns: list[str]) -> Column:
    return reduce(lambda a, b: a & b,
                  [F.col(f"s.{c}").eqNullSafe(F.col(f"n.{c}")) for c in columns])


def _forget_updates(mart: Mart, rows: DataFrame, table: str) -> None:
    empty = mart.spark.createDataFrame([], rows.schema)
    mart.write(empty.withColumn(UPDATE, F.lit(0).cast("bigint")), _updates(table),
               partition_by=[UPDATE])


def create_keyed(mart: Mart, rows: DataFrame, table: str, keys: list[str],
                 buckets: int = KEY_BUCKETS) -> None:
    """Store ``rows`` as keyed table ``table``; the layout stays with the table."""
    marked = rows.select("*", F.lit(False).alias(DELETED))
    _forget_updates(mart, marked, table)
    mart.write(marked.select("*", _bucket(keys, buckets)).hint("rebalance", BUCKET), table,
               partition_by=[BUCKET])
    mart.set_property(table, "key_buckets", str(buckets))
    mart.set_property(table, "key_columns", ",".join(keys))


def _recorded(mart: Mart, table: str) -> tuple[DataFrame | None, list[int]]:
    """Updates that are not merged yet, and their numbers."""
    if not mart.exists(_updates(table)):  # a merge stopped while it removed them
        return None, []
    merged = int(mart.get_property(table, "merged_updates") or 0)
    rows = mart.read(_updates(table)).where(F.col(UPDATE) > merged)
    return rows, sorted(r[0] for r in rows.select(UPDATE).distinct().collect())


def _newest(rows: DataFrame, numbers: list[int], keys: list[str]) -> DataFrame:
    """The rows of each key in its last update."""
    if len(numbers) > 1:
        last = rows.groupBy(*keys).agg(F.max(UPDATE).alias(UPDATE))
        rows = rows.alias("s").join(last.alias("n"), _same([*keys, UPDATE]), "left_semi")
    return rows.drop(UPDATE)


def read_keyed(mart: Mart, table: str) -> DataFrame:
    """The rows of ``table`` with all updates applied."""
    stored = mart.read(table).drop(BUCKET)
    updates, numbers = _recorded(mart, table)
    if numbers:
        keys = _keys(mart, table)
        new = _newest(updates, numbers, keys)
        stored = stored.alias("s").join(new.select(*keys).alias("n"), _same(keys), "left_anti") \
                       .unionByName(new)
    return stored.where(~F.col(DELETED)).drop(DELETED)


def upsert(mart: Mart, table: str, changes: DataFrame, deleted: Column | None = None,
           merge_share: float = MERGE_SHARE) -> None:
    """Replace all rows of each key in ``changes`` by its rows there.

    Keys for which ``deleted`` holds disappear.  NULL is a key like any other.
    Repeating an update changes nothing, and so does stopping one at any moment
    and starting it again.
    """
    mart.finish_replacements(table, [BUCKET])
    updates, numbers = _recorded(mart, table)
    if updates is None:
        _forget_updates(mart, mart.read(table).drop(BUCKET), table)
    number = 1 + max([int(mart.get_property(table, "merged_updates") or 0), *numbers])
    mark = F.lit(False) if deleted is None else deleted
    mart.overwrite_partitions(changes.withColumn(DELETED, mark).withColumn(
        UPDATE, F.lit(number).cast("bigint")), _updates(table))
    if (len(numbers) >= MOST_UPDATES
            or mart.stored_bytes(_updates(table)) > merge_share * mart.stored_bytes(table)):
        merge_updates(mart, table)


def merge_updates(mart: Mart, table: str) -> None:
    """Rewrite the buckets that recorded updates touch; readers get the same rows as before."""
    mart.finish_replacements(table, [BUCKET])
    updates, numbers = _recorded(mart, table)
    if not numbers:
        return
    keys, columns = _keys(mart, table), mart.read(table).columns
    new = _newest(updates, numbers, keys).withColumn(
        BUCKET, _bucket(keys, int(mart.get_property(table, "key_buckets")))).select(*columns)
    touched = [r[0] for r in new.select(BUCKET).distinct().collect()]
    kept = mart.read(table).where(F.col(BUCKET).isin(touched) & ~F.col(DELETED)).alias("s").join(
        new.select(*keys).alias("n"), _same(keys), "left_anti").select(*columns)
    mart.replace_partitions(kept.unionByName(new), table, [BUCKET])
    # From here on readers skip these updates, so their removal may stop half-way.
    mart.set_property(table, "merged_updates", str(numbers[-1]))
    _forget_updates(mart, updates.drop(UPDATE), table)
