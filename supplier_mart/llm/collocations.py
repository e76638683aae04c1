"""Phrases whose words occur together far more often than apart.

Phrases are counted one length at a time.  Only those whose shorter parts are
frequent can be frequent themselves; tasks recognise these by a bit table of
fixed size, so a rare phrase may be counted in vain but no frequent one is
missed.  The counts then form two sorted streams.  In the order of first parts,
a phrase is merged with the count of how it begins, in the order of last parts
with the count of how it ends.  The same orders bring a phrase together with
those that extend it by a word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplier_mart.llm.common import parts, stored, whole

BREAK = b"\xff"  # never part of UTF-8
# A-Z are lower-cased, signs and line ends part pieces, and a tab is a blank.
TOKEN_BYTES = bytes(BREAK[0] if chr(b) in ".,;:!?\n\x0b\x0c\r" else 0x20 if b == 9 else b
                    for b in range(256)).lower()
BLOCK = 1 << 22  # bytes of text counted at a time in a task
ROWS = 1 << 14  # phrases that a task hands to Spark at a time
TABLE_BITS = 1 << 27
SEED = 42  # that of the hash function of Spark


class Known:
    """A bit table of phrases: has all that were put in, and few others."""

    def __init__(self, parts: list, bits: int):
        self.bits = bits
        table = bytearray(bits // 8)
        for part in parts:
            start = (part.part - 1) * len(part.bits)
            table[start:start + len(part.bits)] = part.bits
        self.table = bytes(table)

    @staticmethod
    def of(phrases: DataFrame, bits: int) -> Known:
        """The table of a frame of ``lang`` and ``phrase``, put together by Spark."""
        place = F.xxhash64("lang", "phrase").bitwiseAND(F.lit(bits - 1)) + 1
        return Known(phrases.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect(), bits)

    def __call__(self, seed: int, phrase: bytes) -> bool:
        place = xxhash.xxh64_intdigest(phrase, seed) & (self.bits - 1)
        return bool(self.table[place >> 3] >> (place & 7) & 1)

    def all_of(self, seeds: Iterable[int], phrases: pa.Array) -> np.ndarray:
        """Which of many phrases are in the table."""
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, phrases.to_pylist(), seeds), np.uint64,
                             len(phrases))
        places = (hashes & np.uint64(self.bits - 1)).astype(np.int64)
        table = np.frombuffer(self.table, np.uint8)
        return (table[places >> 3] >> (places & 7) & 1).astype(bool)


class Block:
    """Texts of a task as numbers, 0 for breaks and words that can't be in a phrase."""

    def __init__(self, texts: pa.RecordBatch, known: Known | None):
        self.known = known
        langs, self.text_langs = texts.column("lang").dictionary_encode(), texts.column("lang")
        tokens = _tokens(texts.column("text"))
        self.ends = tokens.offsets.to_numpy()
        coded = tokens.values.dictionary_encode()
        words = coded.dictionary.cast(pa.binary())
        # A word of two languages is two words.
        pairs = pa.array(np.repeat(langs.indices.to_numpy().astype(np.int64), np.diff(self.ends))
                         * len(words) + coded.indices.to_numpy()).dictionary_encode()
        lang, word = np.divmod(pairs.dictionary.to_numpy(), max(len(words), 1))
        words, lang_names = words.take(pa.array(word)), langs.dictionary
        seeds = np.array([xxhash.xxh64_intdigest(name.encode(), SEED)
                          for name in lang_names.to_pylist()], np.uint64)[lang]
        kept = pc.not_equal(words, pa.scalar(BREAK)).to_numpy(zero_copy_only=False)
        if known:
            kept &= known.all_of(seeds.tolist(), words)
        numbers = np.zeros(len(words), np.int64)
        numbers[kept] = np.arange(1, kept.sum() + 1)
        self.ids = numbers[pairs.indices.to_numpy()]
        self.words = pa.concat_arrays([pa.array([b"\n"], pa.binary()), words.filter(pa.array(kept))])
        self.langs = pa.concat_arrays([pa.array([""], pa.string()),
                                       lang_names.take(pa.array(lang[kept]))])
        self.seeds = np.r_[np.zeros(1, np.uint64), seeds[kept]]

    def phrases(self, size: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Phrases of ``size`` words, their last words and how often they occur.

        All shorter parts of the phrases are known.
        """
        ids, words = self.ids, self.words
        if size == 1:
            return words[1:], np.arange(1, len(words)), np.bincount(ids, minlength=len(words))[1:]
        labels, names = self.labels(ids, size - 1)
        _, codes = self.joined(labels, ids, size)
        found, times = np.unique(codes, return_counts=True)
        return *self.named(found, names), times

    def labels(self, ids: np.ndarray, size: int) -> tuple[np.ndarray, pa.Array]:
        """A label for each place where a known phrase of ``size`` words starts, else 0."""
        labels, names = ids, self.words
        for length in range(2, size + 1):
            at, codes = self.joined(labels, ids, length)
            found, place = np.unique(codes, return_inverse=True)
            phrases, last = self.named(found, names)
            kept = self.known.all_of(self.seeds[last].tolist(), phrases)
            labels = np.zeros(len(labels) - 1, np.int64)
            labels[at] = np.where(kept, np.arange(1, len(found) + 1), 0)[place]
            names = pa.concat_arrays([pa.array([b""], pa.binary()), phrases])
        return labels, names

    def joined(self, labels: np.ndarray, ids: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
        """Where both shorter parts of a phrase are known, and a code for the phrase."""
        at = np.flatnonzero((labels[:-1] > 0) & (labels[1:] > 0))
        return at, labels[at] * len(self.words) + ids[at + size - 1]

    def named(self, codes: np.ndarray, names: pa.Array) -> tuple[pa.Array, np.ndarray]:
        before, last = np.divmod(codes, len(self.words))
        return pc.binary_join_element_wise(names.take(pa.array(before)),
                                           self.words.take(pa.array(last)), b" "), last

    def runs(self) -> tuple[pa.Array, pa.Array]:
        """Each text without the words that are in no three of which both pairs are known."""
        ids = self.ids.copy()
        pair = np.r_[self.labels(ids, 2)[0] > 0, False, False]
        three = pair[:-1] & pair[1:]
        ids[~(three | np.r_[False, three[:-1]] | np.r_[False, False, three[:-2]])] = 0
        # One break is left where words are missing.
        kept = (ids > 0) | np.r_[False, ids[:-1] > 0]
        ends = np.r_[0, np.cumsum(kept)][self.ends]
        texts = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                         self.words.take(pa.array(ids[kept])))
        return self.text_langs, pc.binary_join(texts, b" ")


def _tokens(texts: pa.Array) -> pa.ListArray:
    """The words and breaks of each text, with a break before and after it."""
    offsets, data = texts.buffers()[1:]
    lowered = pa.Array.from_buffers(pa.binary(), len(texts), [None, offsets, pa.py_buffer(
        (data.to_pybytes() if data else b"").translate(TOKEN_BYTES))], offset=texts.offset)
    parted = pc.replace_substring(lowered, BREAK, b" \xff ")
    return pc.ascii_split_whitespace(
        pc.binary_join_element_wise(BREAK, parted, BREAK, b" ").view(pa.string()))


def _blocks(batches: Iterable[pa.RecordBatch], known: Known | None) -> Iterator[Block]:
    held, size = [], 0
    for batch in batches:
        for part in parts(batch, pc.binary_length(batch.column(1)), BLOCK):
            held.append(part)
            size += pc.sum(pc.binary_length(part.column(1))).as_py()
            if size >= BLOCK:
                yield Block(pa.concat_batches(held), known)
                held, size = [], 0
    if held:
        yield Block(pa.concat_batches(held), known)


def counted(batches: Iterable[pa.RecordBatch], size: int,
            known: Known | None) -> Iterator[pa.RecordBatch]:
    """Phrases of ``size`` words with their counts in each block of texts."""
    for block in _blocks(batches, known):
        phrases, last, times = block.phrases(size)
        counts = pa.RecordBatch.from_arrays(
            [block.langs.take(pa.array(last)), phrases.cast(pa.string()),
             pa.array(times, pa.int64())], ["lang", "phrase", "f"])
        # Spark holds each batch as a whole outside its heap.
        for start in range(0, len(counts), ROWS):
            yield counts.slice(start, ROWS)


def count_phrases(texts: DataFrame, size: int, known: Known | None) -> DataFrame:
    """How often phrases of ``size`` words occur in a frame of ``lang`` and ``text``.

    Leaves out phrases with a shorter part that is not ``known``.
    """
    table = texts.sparkSession.sparkContext.broadcast(known)
    return (texts.mapInArrow(lambda batches: counted(batches, size, table.value),
                             "lang string, phrase string, f long")
            .groupBy("lang", "phrase").agg(F.sum("f").alias("f")))


def cut_to_runs(texts: DataFrame, known: Known) -> DataFrame:
    """The parts of texts that can hold frequent phrases of three words or more."""
    table = texts.sparkSession.sparkContext.broadcast(known)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, table.value):
            langs, runs = block.runs()
            yield pa.RecordBatch.from_arrays([langs, runs.cast(pa.string())], ["lang", "text"])

    return texts.mapInArrow(cut, "lang string, text string").where("text <> ''")


def frequent_phrases(texts: DataFrame, least: int, longest: int,
                     bits: int = TABLE_BITS) -> tuple[DataFrame, DataFrame]:
    """Phrases that occur ``least`` times or more, and the number ``n`` of words per language.

    ``bits`` is the size of the table that tasks get, a power of two from 2**15.
    The more frequent phrases there are for it, the more rare ones are counted.
    """
    words = stored(count_phrases(texts, 1, None))
    counts = words.where(F.col("f") >= least)
    for size in range(2, longest + 1):
        known = Known.of(counts, bits)
        if size == 3:
            texts = stored(cut_to_runs(texts, known))
        found = stored(count_phrases(texts, size, known).where(F.col("f") >= least))
        if found.isEmpty():
            break
        counts = counts.union(found)
    return stored(counts), words.groupBy("lang").agg(F.sum("f").alias("n"))


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, share: int = 100,
                 top: int = 2000, text_col: str = "text", lang_col: str = "lang",
                 bits: int = TABLE_BITS) -> DataFrame:
    """The phrases of each language that hold together best, at most ``top`` of them.

    Returns ``lang``, ``rank`` from 1, ``phrase``, its frequency ``a``, those of
    its two parts ``l`` and ``r``, the words ``n`` of the language and ``score``,
    1000 times the frequency over that expected if the parts were independent.
    The parts are those of the cut with the lowest score, the first of several.
    A phrase within a longer one that reaches ``share`` percent of its frequency
    is left out.

    Null texts count as empty, and documents without a language as ``und``.
    Repeated rows count each time, other columns are ignored and an empty table
    gives an empty result.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"),
                        whole(text_col).alias("text"))
    counts, totals = frequent_phrases(texts, least, longest, bits)
    cuts = (counts.withColumn("size", F.size(F.split("phrase", " "))).where("size > 1")
            .select("lang", "phrase", F.col("f").alias("a"), "size",
                    F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
            .withColumns({"first": F.expr("substring_index(phrase, ' ', k)"),
                          "last": F.expr("substring_index(phrase, ' ', k - size)")}))
    # Both joins merge sorted streams: one in the order of first parts, one of last parts.
    parted = stored(
        cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
                  .hint("merge"), ["lang", "first"])
        .join(counts.select("lang", F.col("phrase").alias("last"), F.col("f").alias("r"))
              .hint("merge"), ["lang", "last"]))
    # The longest proper parts of a phrase are those that it extends by one word.
    extended = (parted.where("k = size - 1").select("lang", F.col("first").alias("phrase"), "a")
                .union(parted.where("k = 1").select("lang", "last", "a"))
                .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    exact = {c: F.col(c).cast("decimal(18,0)") for c in "anlr"}
    scored = parted.join(totals, "lang").withColumns(exact).withColumn(
        "score", F.expr("(a * n * 1000) div (l * r)"))
    best = scored.groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut"))
    kept = (best.join(extended.hint("merge"), ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("longer") < share * F.col("cut.a"), F.lit(True))))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("cut.a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long"), "phrase",
                    *[F.col(f"cut.{c}").cast("long").alias(c) for c in ("a", "l", "r", "n")],
                    F.col("cut.score").alias("score")))
