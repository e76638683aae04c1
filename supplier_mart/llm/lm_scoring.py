"""Scores of texts under language models learned from the corpus.

The main model is prediction by partial matching over bytes.  Its trie has the
contexts of up to five bytes with the bytes that followed them.  A byte never
seen after the longest context is reached by escapes to shorter ones, in which
the bytes already ruled out are excluded.  The trie grows with the corpus.  It
is kept as tables of windows, a context and the next byte, from which Spark
works out one probability for each different window of all texts.  A text's
code length is the sum over its windows: the most frequent ones, of bounded
number, are looked up in the tasks and the others joined.

Beside it, a smoothed word-frequency model gives a plain base score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplier_mart.llm.common import stored, whole

CONTEXT = 5  # bytes
EDGE = b"\xff"  # never part of UTF-8; stands before and after a text
END = ""  # the token that ends each text
FREQUENT_WORDS = 200_000
WORDS_HELD = 500_000
FREQUENT_WINDOWS = 2_000_000
COUNTED = 1 << 20  # bytes that a task counts at a time
LOOKED_UP = 1 << 19  # fewer, as the tables are in memory then
SLOTS = 22  # bits of a place in the table of frequent windows
PROBES = 8


def _windows(texts: Iterable[str], block: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of windows as 48-bit numbers, each with the position of its text."""
    pieces: list[bytes] = []
    owners: list[int] = []
    held = 0
    for i, text in enumerate(texts):
        framed = EDGE * CONTEXT + text.encode("utf-8", "replace") + EDGE
        for at in range(0, len(framed) - CONTEXT, block):
            pieces.append(framed[at:at + block + CONTEXT])
            owners.append(i)
            held += len(pieces[-1])
            if held >= block:
                yield _codes(pieces, owners)
                pieces, owners, held = [], [], 0
    if pieces:
        yield _codes(pieces, owners)


def _codes(pieces: list[bytes], owners: list[int]) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
    sizes = np.array([len(p) for p in pieces])
    codes = np.zeros(len(data) - CONTEXT, np.int64)
    for k in range(CONTEXT + 1):
        codes = (codes << 8) | data[k:k + len(codes)]
    # Windows that reach into the next piece are left out.
    inside = np.ones(len(data), bool)
    ends = np.cumsum(sizes)
    for k in range(1, CONTEXT + 1):
        inside[ends - k] = False
    return codes[inside[:len(codes)]], np.repeat(owners, sizes - CONTEXT)


def count_windows(texts: DataFrame) -> DataFrame:
    """Windows of a frame of ``text`` and ``learned``: ``code``, ``times`` and ``n``.

    ``times`` counts all texts, ``n`` those to learn from.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for learned, part in batch.groupby("learned"):
                for codes, _ in _windows(part["text"], COUNTED):
                    found, times = np.unique(codes, return_counts=True)
                    yield pd.DataFrame({"code": found, "times": times,
                                        "n": times if learned else 0 * times})

    return (texts.mapInPandas(count, "code long, times long, n long")
            .groupBy("code").agg(F.sum("times").alias("times"), F.sum("n").alias("n")))


def log_probabilities(windows: DataFrame) -> DataFrame:
    """log10 probability of the last byte of every window: ``code``, ``times``, ``p``.

    Goes from the shortest context to the longest.  ``p`` is the probability if
    nothing is excluded, ``below`` that after an escape from the context that is
    a byte longer.  What followed a context also followed every shorter one, so
    only the followers of the next longer context have to be excluded.
    """
    shorter = None
    for size in range(CONTEXT + 1):
        mask = (1 << 8 * (size + 1)) - 1
        level = windows if size == CONTEXT else windows.groupBy(
            F.col("code").bitwiseAND(F.lit(mask)).alias("code")).agg(F.sum("n").alias("n"))
        context = Window.partitionBy(F.shiftright("code", 8))
        seen = F.col("n") > 0
        if shorter is None:
            # Without any context, bytes never seen are equally likely.
            level = level.withColumn("all", F.sum("n").over(context)).withColumn(
                "kinds", F.count_if(seen).over(context))
            below = -F.log10(F.greatest(F.lit(1), 256 - F.col("kinds")).cast("double"))
        else:
            level = level.withColumn("end", F.col("code").bitwiseAND(F.lit(mask >> 8))).join(
                shorter, "end")
            level = level.select(
                "*", F.sum("n").over(context).alias("all"),
                F.count_if(seen).over(context).alias("kinds"),
                F.sum(F.when(seen, F.col("n_")).otherwise(0)).over(context).alias("out"))
            kinds = F.col("kinds_") - F.col("kinds")
            total = F.greatest(F.lit(1), F.col("all_") - F.col("out") + kinds)
            # Where all followers are excluded, the escape is certain.
            below = F.when(F.col("n_") > 0, F.log10(F.col("n_") / total)).when(
                kinds > 0, F.log10(kinds / total) + F.col("below_")).otherwise(F.col("below_"))
            below = F.when(F.col("kinds") > 0, below).otherwise(F.col("p_"))
        total = F.greatest(F.lit(1), F.col("all") + F.col("kinds"))
        level = level.withColumn("below", below).withColumn("p", F.when(
            seen, F.log10(F.col("n") / total)).when(
            F.col("kinds") > 0, F.log10(F.col("kinds") / total) + F.col("below"))
            .otherwise(F.col("below")))
        if size < CONTEXT:
            shorter = stored(level.select(F.col("code").alias("end"), *[
                F.col(c).alias(f"{c}_") for c in ("n", "all", "kinds", "below", "p")]))
    return level.select("code", "times", "p")


def _frequent(windows: DataFrame) -> int:
    """The least number of times of the windows to look up, ``FREQUENT_WINDOWS`` at most."""
    power = F.floor(F.log2("times") * 4).cast("int")
    sizes = {r["power"]: r["count"] for r in
             windows.groupBy(power.alias("power")).count().collect()}
    held, least = 0, max(sizes, default=0) + 1
    for power in sorted(sizes, reverse=True):
        held += sizes[power]
        if held > FREQUENT_WINDOWS:
            break
        least = power
    return least


class WindowTable:
    """Values of windows that tasks look up, in a table of fixed size.

    A window stands in one of the first ``PROBES`` places from its own on.  Where
    these are taken, by more frequent ones, it is left out and never found.
    """

    def __init__(self, codes: np.ndarray, times: np.ndarray, values: np.ndarray):
        self.codes = np.full(1 << SLOTS, -1, np.int64)
        self.values = np.zeros(1 << SLOTS, np.float32)
        order = np.argsort(-times)
        codes, values = codes[order], values[order]
        for step in range(PROBES):
            places = self.places(codes, step)
            taken, first = np.unique(places, return_index=True)
            first = first[self.codes[taken] < 0]
            self.codes[places[first]] = codes[first]
            self.values[places[first]] = values[first]
            codes, values = np.delete(codes, first), np.delete(values, first)

    @staticmethod
    def places(codes: np.ndarray, step: int = 0) -> np.ndarray:
        mixed = codes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed >> np.uint64(64 - SLOTS)).view(np.int64) + step) & ((1 << SLOTS) - 1)

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which windows are in the table, and a value for each, 0 for the others."""
        places = self.places(codes)
        hit = self.codes[places] == codes
        values = np.where(hit, self.values[places], np.float32(0))
        left = np.flatnonzero(~hit)
        for step in range(1, PROBES):
            places = self.places(codes[left], step)
            same = self.codes[places] == codes[left]
            hit[left[same]] = True
            values[left[same]] = self.values[places[same]]
            left = left[~same]
        return hit, values


def count_words(texts: DataFrame) -> DataFrame:
    """Frequency of each lower-cased word, and of the end token: ``word`` and ``n``.

    Tasks sum their own words first, holding a bounded number at a time.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.iloc[:, 0]:
                seen.update(text.encode("utf-8", "replace").lower().split())
                seen[b""] += 1
                if len(seen) > WORDS_HELD:
                    yield _words(seen)
                    seen.clear()
        yield _words(seen)

    return (texts.mapInPandas(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _words(seen: Counter) -> pd.DataFrame:
    return pd.DataFrame({"word": pd.Series([w.decode() for w in seen], dtype=object),
                         "n": pd.Series(list(seen.values()), dtype="int64")})


def score_texts(docs: DataFrame, learn_from: Column, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Score every document with models learned from those where ``learn_from`` holds.

    Returns the id, ``n_tokens`` (words and one end token), ``n_known`` of them
    seen in learning, ``train_tokens``, ``base_score`` and ``score``, both
    log10 probabilities of the text.  A null text counts as empty.  If nothing
    is learned from, all bytes are equally likely and base scores are 0.
    Repeated rows each get a row, other columns are ignored and an empty table
    gives an empty result.

    Frequent words are looked up in the tasks: there can't be more than
    ``FREQUENT_WORDS`` that each make up more than that fraction of all tokens.
    The others are joined with the frequency table, and so are windows of bytes.
    """
    context = docs.sparkSession.sparkContext
    learned = docs.where(learn_from).select(whole(text_col).alias("text"))
    words = stored(count_words(learned))
    total, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    windows = stored(log_probabilities(stored(count_windows(docs.select(
        whole(text_col).alias("text"), F.coalesce(learn_from, F.lit(False)).alias("learned"))))))
    held = F.floor(F.log2("times") * 4) >= _frequent(windows)
    top = windows.where(held).select("code", "times", F.col("p").cast("float")).toArrow()
    often = F.col("n") * FREQUENT_WORDS > total
    frequent = words.where(often).toArrow()
    model = context.broadcast((dict(zip(frequent["word"].to_pylist(), frequent["n"].to_pylist(),
                                        strict=True)),
                               WindowTable(*(c.to_numpy() for c in top.columns))))
    base = math.log10(total + kinds + 1)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, table = model.value
        value = {w.encode(): (n, math.log10(n + 1) - base) for w, n in known.items()}
        for batch in batches:
            rows = []
            for text in batch["text"]:
                seen = Counter(text.encode("utf-8", "replace").lower().split())
                seen[b""] += 1
                tokens, found, sum_, rare = 0, 0, 0.0, []
                for word, n in seen.items():
                    tokens += n
                    if hit := value.get(word):
                        found += n
                        sum_ += n * hit[1]
                    else:
                        rare.append((word.decode(), n))
                rows.append((tokens, found, sum_, [w for w, _ in rare], [n for _, n in rare]))
            scored = pd.DataFrame(rows, columns=["tokens", "known", "base", "rare", "times"])
            scores = np.zeros(len(batch))
            others: list[list[np.ndarray]] = [[] for _ in rows]
            for found, owners in _windows(batch["text"], LOOKED_UP):
                hit, values = table.find(found)
                scores += np.bincount(owners, values, len(batch))
                missed = owners[~hit]
                cuts = np.flatnonzero(np.diff(missed)) + 1
                for part, i in zip(np.split(found[~hit], cuts), missed[np.r_[0, cuts]]
                                   if len(missed) else [], strict=False):
                    others[i].append(part)
            scored["score"] = scores
            scored["windows"] = [np.concatenate(o) if o else np.zeros(0, np.int64) for o in others]
            scored["id"], scored["row"] = batch["id"], batch["row"]
            yield scored

    texts = docs.select(F.col(id_col).alias("id"), whole(text_col).alias("text"),
                        F.monotonically_increasing_id().alias("row"))
    scored = stored(texts.mapInPandas(
        score, f"id {texts.schema['id'].dataType.simpleString()}, row long, tokens long, "
        "known long, base double, score double, rare array<string>, times array<long>, "
        "windows array<long>"))
    rare = (scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("x"))
            .select("row", F.col("x.rare").alias("word"), "x.times")
            .join(words.where(~often), "word", "left").groupBy(F.col("row").alias("at"))
            .agg(F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("more"),
                 F.sum(F.col("times") * (F.log10(F.coalesce("n", F.lit(0)) + 1) - base))
                 .alias("rest")))
    unusual = (scored.select("row", F.explode("windows").alias("code"))
               .join(windows, "code").groupBy(F.col("row").alias("place"))
               .agg(F.sum("p").alias("unusual")))
    return (scored.join(rare, F.col("row") == F.col("at"), "left")
            .join(unusual, F.col("row") == F.col("place"), "left")
            .select(F.col("id").alias(id_col), F.col("tokens").alias("n_tokens"),
                    (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"),
                    (F.col("base") + F.coalesce("rest", F.lit(0.0))).alias("base_score"),
                    (F.col("score") + F.coalesce("unusual", F.lit(0.0))).alias("score")))
