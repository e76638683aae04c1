"""URL rules looked up in a cascade of Bloom filters.

A rule is a host with a path start, and covers the host and its subdomains.
Each url is turned into the few keys under which a rule could list it.  The
first filter holds the listed keys; the second holds those other keys of the
corpus that the first lets through by mistake; the third the listed keys that
the second lets through, and so on until no mistake is left.  Since the filters
are built over every key of the corpus, the answer for each url is exact, and
applying them needs no join: they take a few bytes per listed key.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplier_mart.llm.common import ascii_lower, stored, whole

PAGE_BITS = 32768  # bits of one value of Spark's bitmap functions
MOST_LEVELS = 64


@dataclass
class Level:
    """One Bloom filter: packed bits and the number of positions of a key."""

    bits: np.ndarray
    hashes: int
    salt: int

    def positions(self, keys: np.ndarray) -> np.ndarray:
        """Positions of each 64-bit key, one row per key."""
        with np.errstate(over="ignore"):
            x = keys.astype(np.uint64) + np.uint64(self.salt) * np.uint64(0x9E3779B97F4A7C15)
            x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
            x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
            low, high = x & np.uint64(0xFFFFFFFF), (x >> np.uint64(32)) | np.uint64(1)
            steps = np.arange(self.hashes, dtype=np.uint64)
            return (low[:, None] + steps * high[:, None]) % np.uint64(len(self.bits) * 8)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        at = self.positions(keys)
        return ((self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1
                ).all(axis=1)


def listed(levels: list[Level], keys: np.ndarray) -> np.ndarray:
    """Whether each key is listed: the first level that rejects a key decides."""
    found = np.zeros(len(keys), dtype=bool)
    left = np.arange(len(keys))
    for depth, level in enumerate(levels):
        held = level.holds(keys[left])
        found[left[~held]] = depth % 2 == 1
        left = left[held]
    found[left] = len(levels) % 2 == 1
    return found


def _fill(keys: DataFrame, count: int, error: float, salt: int) -> Level:
    """A Bloom filter of a one-column frame of hashed keys; only its bits are collected."""
    hashes = max(1, round(-math.log2(error)))
    pages = max(1, math.ceil(count * hashes / math.log(2) / PAGE_BITS))
    level = Level(np.zeros(pages * PAGE_BITS // 8, dtype=np.uint8), hashes, salt)

    @F.pandas_udf("array<long>")
    def positions(hashed: pd.Series) -> pd.Series:
        return pd.Series(list(level.positions(hashed.to_numpy(np.int64).view(np.uint64))
                              .astype(np.int64)))

    at = keys.select(F.explode(positions("hashed")).alias("at"))
    # Spark numbers the bits of a bitmap from 1.
    filled = at.groupBy(F.bitmap_bucket_number(F.col("at") + 1).alias("page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(F.col("at") + 1)).alias("bits"))
    for row in filled.toLocalIterator():
        start = (row["page"] - 1) * PAGE_BITS // 8
        level.bits[start:start + PAGE_BITS // 8] = np.frombuffer(row["bits"], dtype=np.uint8)
    return level


def _passes(level: Level):
    @F.pandas_udf("boolean")
    def passes(hashed: pd.Series) -> pd.Series:
        return pd.Series(level.holds(hashed.to_numpy(np.int64).view(np.uint64)))

    return passes


def build_cascade(keys: DataFrame, universe: DataFrame) -> list[Level]:
    """Filters that tell the listed ``keys`` from all others in ``universe``.

    Both frames have one string column ``key``; nulls are ignored.  The first
    error rate is set so that about as many other keys pass as are listed,
    which bounds every later level by the length of the list.
    """
    hashed = F.xxhash64("key").alias("hashed")
    inside = stored(keys.where("key is not null").select(hashed).distinct())
    outside = stored(universe.where("key is not null").select(hashed).distinct()
                     .join(inside, "hashed", "left_anti"))
    encoded, others = inside, outside
    n, m = encoded.count(), others.count()
    levels: list[Level] = []
    while n and len(levels) < MOST_LEVELS:
        error = min(0.5, max(n, 1) / max(m, 1)) if not levels else 0.5
        level = _fill(encoded, n, error, len(levels))
        levels.append(level)

        encoded, others = stored(others.where(_passes(level)(F.col("hashed")))), encoded
        n, m = encoded.count(), n
    if n:
        raise ValueError("two different keys share a hash; change the key format")
    return levels


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or without ``://``."""
    shape = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return (ascii_lower(F.regexp_extract(whole(url), shape, 1)),
            F.regexp_extract(whole(url), shape, 2))


def judge_urls(pages: DataFrame, allow: Iterable[tuple[str, str]],
               block: Iterable[tuple[str, str]], id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """Judge every url by the longest (host, path start) rule that covers it.

    Returns the id, ``host``, ``path``, ``rule`` (null where none fits) and
    ``verdict``, which is ``default`` for urls no rule lists.  Of two rules of
    one length the longer host wins, and a rule in both lists blocks.  Null and
    malformed urls have an empty host and path.  Every input row gives a row;
    an empty table gives an empty result; other columns are ignored.
    """
    spark = pages.sparkSession
    rules = {host + path: (host, path) for host, path in [*allow, *block]}
    # A url can only be listed under a suffix with as many labels, and a path
    # start with as many characters, as some rule has.
    shapes = sorted({(host.count(".") + 1, len(path)) for host, path in rules.values()},
                    reverse=True)
    host, path = url_parts(F.col(url_col))
    parts = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    labels = F.char_length("host") - F.char_length(F.replace("host", F.lit("."), F.lit(""))) + 1
    keys = parts.withColumn("keys", F.array_compact(F.array(*[
        F.when((labels >= n) & (F.char_length("path") >= size),
               F.concat(F.substring_index("host", ".", -n), F.substring("path", 1, size)))
        for n, size in shapes]).cast("array<string>")))
    universe = stored(keys.select(F.explode("keys").alias("key")).distinct())
    lists = [build_cascade(spark.createDataFrame([(h + p,) for h, p in found], "key string"),
                           universe) for found in (list(allow), list(block))]

    @F.pandas_udf("array<int>")
    def lookup(hashed: pd.Series) -> pd.Series:
        """For each key 0 (not listed), 1 (allow) or 2 (block)."""
        sizes = hashed.str.len().to_numpy(dtype=np.int64)
        flat = np.concatenate([np.asarray(x, dtype=np.int64) for x in hashed]
                              or [np.zeros(0, np.int64)]).view(np.uint64)
        found = np.where(listed(lists[1], flat), 2, listed(lists[0], flat).astype(int))
        return pd.Series(np.split(found.astype(np.int32), np.cumsum(sizes)[:-1]))

    judged = keys.withColumn("found", lookup(F.transform("keys", lambda k: F.xxhash64(k))))
    both = F.filter(F.arrays_zip(F.col("keys").alias("key"), F.col("found").alias("found")),
                    lambda x: x["found"] > 0)
    best = F.array_max(F.transform(both, lambda x: F.struct(
        F.char_length(x["key"]).alias("size"),
        F.char_length(F.substring_index(x["key"], "/", 1)).alias("host_size"),
        x["key"].alias("key"), x["found"].alias("found"))))
    return judged.withColumn("best", best).select(
        F.col("id").alias(id_col), "host", "path", F.col("best.key").alias("rule"),
        F.when(F.col("best.found") == 2, "block").when(F.col("best.found") == 1, "allow")
        .otherwise(default).alias("verdict"))
