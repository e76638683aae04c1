"""Toxicity of texts, disguised spellings included.

Disguises are treated as noise on a channel.  Where a text holds symbols for
letters (``1d10t``), letters held down (``idiooot``, ``idioot``) or letters set
apart (``i d i o t``, ``1 d 1 0 t``), a lattice of all plain readings is built, and the Viterbi
algorithm picks the likeliest under a character language model of the corpus.
The restored text is then scored by words and word beginnings that are typical
of labelled toxic documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from supplier_mart.llm import byte_windows
from supplier_mart.llm.common import stored, whole

# Letters that a symbol may stand for.
SYMBOLS = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "bg", "7": "t",
           "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
LETTERS = "abcdefghijklmnopqrstuvwxyz"
OTHER = len(LETTERS) + 1  # 0 is a word's edge
# log10 chances of the channel: a symbol for a letter, one more of a held letter,
# a separator inside a word, and a separator that does end a word.
SYMBOL, HELD, INSIDE, BREAK = -1.0, -0.7, -0.3, -1.0

# A typical word is in this many toxic documents and has these log odds at least.
LEAST_DOCUMENTS, LEAST_ODDS = 3, 2.5

_LETTER = r"[^\W\d_]"
_SYMBOL = r"[0-9@$!|+]"
_SIGNS = rf"(?:{_LETTER}|{_SYMBOL})"
_APART = rf"(?<!\w){_SIGNS}(?:[ .*_-]{{1,3}}{_SIGNS}(?!\w)){{2,}}"
_WITHIN = rf"{_SYMBOL}(?:{_LETTER}|(?<={_LETTER}.))|({_LETTER})\1\1"
_SIGN = re.compile(f"{_WITHIN}|{_APART}")
NOISE = re.compile(rf"{_APART}|(?<!\S)\S*?(?:{_WITHIN})\S*")
# That letters alone make up the word is settled first, so that long words take no longer.
_DOUBLED = re.compile(rf"(?<!\w)(?={_LETTER}++(?!\w)){_LETTER}*?({_LETTER})\1{_LETTER}*")
_WORD = re.compile(rf"{_LETTER}+")
WORDS_HELD = 200_000


def _class(byte: int) -> int:
    letter = chr(byte).lower()
    if letter in LETTERS:
        return LETTERS.index(letter) + 1
    return OTHER if byte > 127 and byte != 255 else 0


CLASSES = np.array([_class(b) for b in range(256)])
_CODE = {c: i + 1 for i, c in enumerate(LETTERS)} | {" ": 0, "!": 0}


def letter_model(texts: DataFrame) -> np.ndarray:
    """log10 chance of a letter after two others, from all windows of the corpus."""
    seen = byte_windows.count_windows(
        texts, lambda t: b"\xff\xff" + t.encode("utf-8", "replace") + b"\xff").toArrow()
    codes, n = seen["code"].to_numpy(), seen["n"].to_numpy()
    counts = np.full((OTHER + 1,) * 3, 0.1)
    np.add.at(counts, tuple(CLASSES[(codes >> shift) & 255] for shift in (16, 8, 0)), n)
    return np.log10(counts / counts.sum(axis=2, keepdims=True))


def _readings(noisy: str) -> Iterator[list[tuple[str, float]]]:
    """The lattice: what each character may stand for, with its log chance."""
    before = ""
    ended = len(noisy.rstrip("!"))
    for i, c in enumerate(noisy):
        if c in SYMBOLS:
            # Exclamation marks end words; only those at the end are mostly just that.
            kept = 2 * SYMBOL if c != "!" else 4 * SYMBOL if i < ended else 0.0
            yield [(x, SYMBOL) for x in SYMBOLS[c]] + [(c, kept)]
        elif c == before and c not in noisy[max(0, i - 2):i - 1] + noisy[i + 1:i + 2]:
            # Two of a letter are mostly meant.
            yield [(c, 0.0), ("", HELD)]
        elif c == before:
            yield [(c, HELD), ("", HELD)]
        elif c in " .*_-":
            yield [("", INSIDE), (" ", BREAK)]
        else:
            yield [(c, 0.0)]
        before = c


def decode(noisy: str, model: np.ndarray) -> str:
    """The likeliest plain reading of a noisy stretch of text."""
    # For each pair of last letters the best reading so far, as a linked list.
    best: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    for options in _readings(noisy):
        longer: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (a, b), (score, read) in best.items():
            for letter, cost in options:
                if letter:
                    c = _CODE.get(letter, OTHER)
                    state, found = (b, c), (score + cost + model[a, b, c], (read, letter))
                else:
                    state, found = (a, b), (score + cost, read)
                if state not in longer or found[0] > longer[state][0]:
                    longer[state] = found
        best = longer
    read = max(((score + model[a, b, 0], i) for i, ((a, b), (score, _)) in enumerate(best.items())))
    at, letters = list(best.values())[read[1]][1], []
    while at:
        at, letter = at
        letters.append(letter)
    return "".join(reversed(letters))


def restore(text: str, model: np.ndarray, read: dict[str, str] | None = None) -> str:
    """The lower-cased text with its noisy stretches decoded.

    ``read`` keeps the readings of words with a doubled letter, which are
    common, from one text to the next.
    """
    read = {} if read is None else read

    def stretch(found: re.Match) -> str:
        return decode(found[0], model) if _WORD.search(found[0]) else found[0]

    def doubled(found: re.Match) -> str:
        word = found[0]
        if word not in read:
            if len(read) >= WORDS_HELD:
                read.clear()
            read[word] = decode(word, model)
        return read[word]

    text = text.lower()
    if _SIGN.search(text):
        text = NOISE.sub(stretch, text)
    return _DOUBLED.sub(doubled, text)


def word_features(words: set[str]) -> set[str]:
    """Whole words, marked by a blank, and beginnings of four to seven letters."""
    found = {w + " " for w in words}
    for size in range(4, 8):
        found.update(w[:size] for w in words if len(w) > size)
    return found


@dataclass
class ToxicityModel:
    letters: np.ndarray
    typical: dict[str, float]
    weights: np.ndarray
    intercept: float

    def __post_init__(self):
        self.starts = {word[:4] for word in self.typical}
        self.read: dict[str, str] = {}

    def evidence(self, text: str) -> list[float]:
        """The most typical word, and all of them in proportion to the text's words."""
        words = set(_WORD.findall(restore(text, self.letters, self.read)))
        likely = {w for w in words if f"{w} "[:4] in self.starts}
        hits = [self.typical[f] for f in word_features(likely) & self.typical.keys()]
        return [max(hits, default=0.0), sum(hits) / math.sqrt(len(words) + 1)]

    def score(self, text: str) -> float:
        margin = float(np.dot(self.weights, self.evidence(text)) + self.intercept)
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, margin))))


def fit(docs: DataFrame, labels: DataFrame, learn_from: Column, id_col: str = "doc_id",
        text_col: str = "text", label_col: str = "toxic", per_class: int = 4000) -> ToxicityModel:
    """Fit on about ``per_class`` toxic and as many other labelled documents.

    The sample is drawn by a hash of the id where ``learn_from`` holds.
    The character model counts every document and no labels.
    """
    letters = letter_model(docs.select(whole(text_col).alias("text")))
    marked = labels.where(learn_from & F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("toxic")).distinct()
    counts = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        share = float(counts.get(1, 0) > 0)
        return ToxicityModel(letters, {}, np.zeros(2), 10.0 * share - 5.0)
    draw = F.pmod(F.xxhash64(F.lit("toxicity sample"), "_id"), F.lit(1 << 30)) / (1 << 30)
    share = F.when(F.col("toxic") == 1, min(1.0, per_class / counts[1])).otherwise(
        min(1.0, per_class / counts[0]))
    drawn = stored(marked.where(draw < share))
    shared = docs.sparkSession.sparkContext.broadcast(letters)

    @F.pandas_udf(ArrayType(StringType()))
    def features(texts: pd.Series) -> pd.Series:
        read: dict[str, str] = {}
        return pd.Series([sorted(word_features(set(_WORD.findall(restore(t, shared.value, read)))))
                          for t in texts])

    half = F.pmod(F.xxhash64(F.lit("half"), "_id"), F.lit(2))
    texts = docs.select(F.col(id_col).alias("id"), whole(text_col).alias("text"))
    sample = stored(texts.join(drawn, F.col("id") == F.col("_id"))
                    .select("toxic", half.alias("half"), features("text").alias("found")))
    sizes = {(r["half"], r["toxic"]): r["count"]
             for r in sample.groupBy("half", "toxic").count().collect()}

    def weight(*halves: int) -> Column:
        """How typical a word is by its documents in these halves; null if it isn't."""
        toxic, other = (sum(F.col(f"{kind}{h}") for h in halves) for kind in ("toxic", "other"))
        most, rest = (sum(sizes.get((h, kind), 0) for h in halves) + 1 for kind in (1, 0))
        odds = F.ln((toxic + 0.5) / most * rest / (other + 0.5))
        return F.when((toxic >= LEAST_DOCUMENTS) & (odds > LEAST_ODDS), odds)

    # What words prove is learned on each half with the words of the other.
    words = (sample.select("half", "toxic", F.explode("found").alias("word")).groupBy("word")
             .agg(*[F.count_if((F.col("half") == h) & (F.col("toxic") == kind)).alias(f"{name}{h}")
                    for h in (0, 1) for name, kind in (("toxic", 1), ("other", 0))]))
    typical = stored(words.where("toxic0 + toxic1 > 0").select(
        "word", weight(0, 1).alias("weight"), weight(1).alias("for0"), weight(0).alias("for1"))
        .where("coalesce(weight, for0, for1) is not null"))
    model = ToxicityModel(letters, {r["word"]: r["weight"] for r in
                                    typical.where("weight is not null").collect()},
                          np.zeros(2), 0.0)
    # The number of words is stored, or it would be counted again for each exploded word.
    rest = stored(sample.withColumn("row", F.monotonically_increasing_id()).withColumn(
        "n", F.size(F.filter("found", lambda w: w.endswith(" ")))))
    proof = (rest.select("row", "half", "toxic", "n",
                         F.explode_outer("found").alias("word"))
             .join(typical, "word", "left")
             .withColumn("own", F.when(F.col("half") == 0, F.col("for0")).otherwise(F.col("for1")))
             .groupBy("row", "toxic", "n")
             .agg(F.coalesce(F.max("own"), F.lit(0.0)).alias("most"),
                  F.coalesce(F.sum("own"), F.lit(0.0)).alias("sum")))
    fitted = LogisticRegression(regParam=1e-3).fit(proof.select(
        F.col("toxic").cast("double").alias("label"), array_to_vector(F.array(
            "most", F.col("sum") / F.sqrt(F.greatest("n", F.lit(0)) + 1))).alias("features")))
    model.weights, model.intercept = fitted.coefficients.toArray(), float(fitted.intercept)
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column,
                   id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row per document: its id, ``score`` from 0 to 1, and ``predicted``.

    ``predicted`` is 1 from a score of 0.5.  Null texts count as empty and are
    scored like any text without typical words.  Repeated rows each get a row
    and labels that contradict each other both count.  Without labels of both
    kinds every document gets the same score.  Other columns are ignored; an
    empty table gives an empty result.
    """
    model = docs.sparkSession.sparkContext.broadcast(
        fit(docs, labels, learn_from, id_col, text_col, **options))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.value.score(t) for t in texts], dtype=float)

    return (docs.select(F.col(id_col).alias("id"), score(whole(text_col)).alias("score"))
            .select(F.col("id").alias(id_col), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))
