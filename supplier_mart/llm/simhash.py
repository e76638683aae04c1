"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

The 64 bits of a fingerprint form a ring of five segments.  If two fingerprints
differ in at most four bits, some segment is followed by differences that stay
within budget all along: none in it, at most one up to the next segment, two up
to the one after, and so on.  Fingerprints therefore meet under a key of two
neighbouring segments, the first equal and the second up to one bit, and
only prints that meet are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from supplier_mart.llm.common import stored, whole, without_rows
from supplier_mart.llm.components import components

HASH_SEED = 42
BITS = 64
VOTES_AT_ONCE = 1 << 16


def fingerprint(text: str, shingle: int = 4) -> int:
    """SimHash of the text's word shingles; 0 without words.

    A bit is set if it is set in over half of the shingles' hashes, repeats
    included.  A text of fewer words is one shingle.
    """
    # On bytes these two touch A-Z and the ASCII blanks only.
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    size = min(shingle, len(words))
    starts, ends = (ends - sizes)[:len(words) - size + 1], ends[size - 1:]
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), VOTES_AT_ONCE):
        part = slice(at, at + VOTES_AT_ONCE)
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(joined[i:j], HASH_SEED)
             for i, j in zip(starts[part].tolist(), ends[part].tolist(), strict=True)), np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                               bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(starts), bitorder="little").view(np.int64)[0])


def _segments(count: int) -> list[tuple[int, int]]:
    """Start and width of each segment of the ring."""
    edges = [BITS * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:], strict=False)]


def ring_keys(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which fingerprints within ``distance`` bits meet, and whose they are.

    For each pair of neighbouring segments a print has its own key, and one for
    each 0 of the second segment turned into 1.  Of two prints that differ in
    one bit there, one has the 0, so the variant of one is the key of the other.
    """
    ring = _segments(distance + 1)
    keys, owners = [], []
    everyone = np.arange(len(prints))
    for i, (at, width) in enumerate(ring):
        at2, width2 = ring[(i + 1) % len(ring)]
        first = (prints >> np.uint64(at)) & np.uint64((1 << width) - 1)
        second = (prints >> np.uint64(at2)) & np.uint64((1 << width2) - 1)
        head = (np.uint64(i) << np.uint64(58)) | (first << np.uint64(width2))
        keys.append(head | second)
        owners.append(everyone)
        for bit in range(width2):
            off = (second >> np.uint64(bit)) & np.uint64(1) == 0
            keys.append((head | second | np.uint64(1 << bit))[off])
            owners.append(everyone[off])
    return np.concatenate(keys), np.concatenate(owners)


def _spanning_links(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Enough links to join all prints that links join; never all pairs of a dense group."""
    a, b = [], []
    left = np.unique(prints)
    while len(left):
        front, left = [left[:1]], left[1:]
        while front and len(left):
            some = front.pop()
            for x in some:
                near = np.bitwise_count(left ^ x) <= distance
                if near.any():
                    front.append(left[near])
                    a.append(np.full(near.sum(), x))
                    b.append(left[near])
                    left = left[~near]
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *a]), np.concatenate([none, *b])


def near_links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints at most ``distance`` bits apart.

    Any two prints that are close are joined by the links, directly or through
    others.  A group of near copies gives about one link for each print.
    """
    if not 2 <= distance <= 15:  # two segments and their number share one 64-bit key
        raise ValueError("the distance must be from 2 to 15 bits")

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["print"].to_numpy(np.int64)
            keys, owners = ring_keys(own.view(np.uint64), distance)
            yield pd.DataFrame({"key": keys.view(np.int64), "print": own[owners]})

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Rows come in order of the key; a key cut by the end of a batch waits for the next.
        keys, found = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in _and_end(batches):
            if batch is None:
                ready = len(keys)
            else:
                keys = np.concatenate([keys, batch["key"].to_numpy(np.int64)])
                found = np.concatenate([found, batch["print"].to_numpy(np.int64).view(np.uint64)])
                ready = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if ready:
                yield _links_by_key(keys[:ready], found[:ready], distance)
                keys, found = keys[ready:], found[ready:]

    met = prints.mapInPandas(keyed, "key long, print long")
    return (met.repartition("key").sortWithinPartitions("key")
            .mapInPandas(linked, "a long, b long").distinct())


def _and_end(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from batches
    yield None


def _links_by_key(keys: np.ndarray, prints: np.ndarray, distance: int) -> pd.DataFrame:
    """Links within each run of equal keys."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    pairs = starts[sizes == 2]
    near = np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= distance
    a, b = [prints[pairs[near]]], [prints[pairs[near] + 1]]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
        for side, found in zip((a, b), _spanning_links(prints[start:start + size], distance),
                               strict=True):
            side.append(found)
    return pd.DataFrame({"a": np.concatenate(a).view(np.int64),
                         "b": np.concatenate(b).view(np.int64)})


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``.

    Documents are linked if their fingerprints differ in ``distance`` bits at
    most; ``component_id`` is the smallest id that links reach.  Null and empty
    texts have fingerprint 0 and are linked like others.  Equal fingerprints
    are compared once, whatever their number.  Null ids count only where a
    component has no other.  An empty table gives an empty result; other
    columns are ignored.
    """
    @F.pandas_udf(LongType())
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype=np.int64)

    rows = stored(docs.select(F.col(id_col).alias("id"), prints(whole(text_col)).alias("print")))
    firsts = stored(rows.groupBy("print").agg(F.min("id").alias("first")))
    roots = stored(components(near_links(firsts.select("print"), distance)))
    joined = firsts.join(roots, firsts["print"] == roots["node"])
    lowest = joined.groupBy("root").agg(F.min("first").alias("lowest"))
    linked = stored(joined.join(lowest, "root").select(F.col("print").alias("linked"), "lowest"))
    groups = (firsts.join(linked, F.col("print") == F.col("linked"), "left")
              .select(F.col("print").alias("group"), F.coalesce("lowest", "first").alias("lowest")))
    return rows.join(groups, F.col("print") == F.col("group")).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("lowest").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with one document, the one with the smallest id, of each linked group.

    Rows that share an id or have none count like others; a null id is the smallest.
    """
    return without_rows(docs, id_col, lambda rows, row: near_duplicates(
        rows, row, text_col, shingle, distance).where(F.col(row) != F.col("component_id"))
        .select(row))
