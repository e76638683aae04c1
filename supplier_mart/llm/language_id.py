"""Language identification in two steps: the family, then the language within it.

Texts are described by how often letter sequences of three bytes occur in them.
Linear support vector machines, one for each pair, first decide between
language families and then between the languages of the family that won.  The
machines are fitted on a bounded sample of labelled documents; predictions read
every text in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from supplier_mart.llm import byte_windows
from supplier_mart.llm.common import stored

# Close relatives by ISO 639-1 code.  A language not named here is a family of its own.
FAMILIES = {
    "germanic": ("de", "en", "nl", "sv", "da", "no"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr"),
}
FEATURES = 1 << 12
UNKNOWN = "und"

# ASCII characters other than letters separate words.
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def family_of(lang: str) -> str:
    return next((f for f, members in FAMILIES.items() if lang in members), lang)


def _prepared(text: str) -> bytes:
    return b" " + text.lower().encode("utf-8", "replace").translate(_LETTERS) + b"  "


def _features(codes: np.ndarray) -> np.ndarray:
    """Number of each window's feature; 0 for windows between texts or across words."""
    mixed = ((codes.astype(np.uint32) * np.uint32(2654435761)) >> np.uint32(20)).astype(np.int32)
    mixed[(codes == byte_windows.BETWEEN) | ((codes >> 8) & 255 == 32)] = 0
    return mixed


@F.pandas_udf(ArrayType(FloatType()))
def _frequencies(texts: pd.Series) -> pd.Series:
    found = []
    for text in texts:
        counts = np.zeros(FEATURES)
        for codes, _, _ in byte_windows.blocks([_prepared(text)]):
            counts += np.bincount(_features(codes), minlength=FEATURES)
        counts[0] = 0
        found.append((counts / max(1.0, counts.sum())).astype(np.float32))
    return pd.Series(found)


@dataclass
class Machine:
    """A linear decision between two classes; positive favours the second."""

    classes: tuple[str, str]
    weights: np.ndarray
    intercept: float


@dataclass
class LanguageModel:
    languages: tuple[str, ...]
    machines: list[Machine]

    def decide(self, margins: dict[tuple[str, str], float], classes: list[str]) -> tuple:
        """The class that wins most pairs, and its support from 0 to 1 in its closest pair."""
        votes = dict.fromkeys(classes, 0.0)
        closest = dict.fromkeys(classes, 1.0)
        for a, b in combinations(classes, 2):
            toward_b = min(1.0, max(0.0, (margins[a, b] + 1) / 2))
            for c, support in ((a, 1 - toward_b), (b, toward_b)):
                votes[c] += (support > 0.5) + support / len(classes)
                closest[c] = min(closest[c], support)
        best = max(classes, key=lambda c: (votes[c], c))
        return best, closest[best]

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """Most likely language of each text with a score from 0 to 1."""
        weights = [m.weights for m in self.machines]

        def values(codes: np.ndarray) -> Iterator[np.ndarray]:
            features = _features(codes)
            yield (features > 0).astype(np.float32)
            for w in weights:
                yield w[features]

        sums = byte_windows.sums([_prepared(t) for t in texts], values, len(weights) + 1)
        means = sums[:, 1:] / np.maximum(sums[:, :1], 1)
        families: dict[str, list[str]] = {}
        for lang in self.languages:
            families.setdefault(family_of(lang), []).append(lang)
        found = []
        for row in means:
            margins = {m.classes: x + m.intercept
                       for m, x in zip(self.machines, row, strict=True)}
            family, sure = self.decide(margins, sorted(families))
            lang, within = self.decide(margins, families[family])
            found.append((lang, float(sure * within)))
        return found


def _support_vectors(x: np.ndarray, y: np.ndarray, cost: float = 1.0,
                     tolerance: float = 1e-3) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by dual coordinate descent."""
    weights, dual = np.zeros(x.shape[1]), np.zeros(len(x))
    curve = (x * x).sum(axis=1) + 0.5 / cost
    order = np.random.default_rng(0)
    for _ in range(1000):
        largest = 0.0
        for i in order.permutation(len(x)):
            slope = y[i] * (x[i] @ weights) - 1 + dual[i] * 0.5 / cost
            step = max(dual[i] - slope / curve[i], 0.0) - dual[i]
            if step:
                dual[i] += step
                weights += step * y[i] * x[i]
                largest = max(largest, abs(step) * curve[i])
        if largest < tolerance:
            break
    return weights


def _fit_pair(rows: pd.DataFrame) -> pd.DataFrame:
    """Fit one pair's machine on its part of the bounded sample."""
    x = np.stack(rows["found"].to_numpy()).astype(np.float64)
    spread = np.maximum(x.std(axis=0), 1e-6) * np.sqrt(x.shape[1])
    scaled = np.hstack([x / spread, np.ones((len(x), 1))])
    weights = _support_vectors(scaled, np.where(rows["second"], 1.0, -1.0))
    return pd.DataFrame({"a": rows["a"].iloc[:1], "b": rows["b"].iloc[:1],
                         "weights": [(weights[:-1] / spread).astype(np.float32)],
                         "intercept": [weights[-1]]})


def fit(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text",
        lang_col: str = "lang", per_language: int = 500) -> LanguageModel:
    """Fit the machines on about ``per_language`` documents of each language.

    The sample is drawn by a hash of the id from the rows where ``learn_from``
    holds and text and language are not null.  Its expected size is all that is
    bounded; no language is left out.
    """
    rows = docs.where(learn_from & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counts = {r["lang"]: r["count"] for r in
              rows.groupBy(F.col(lang_col).alias("lang")).count().collect()}
    languages = tuple(sorted(counts))
    if not languages:
        return LanguageModel((), [])
    share = F.element_at(F.create_map(*[F.lit(x) for lang in languages for x in
                                        (lang, min(1.0, per_language / counts[lang]))]),
                         F.col(lang_col))
    draw = F.pmod(F.xxhash64(F.lit("language sample"), id_col), F.lit(1 << 30)) / (1 << 30)
    # Every sampled text goes to each pair it belongs to, and each pair is one group.
    families = sorted({family_of(lang) for lang in languages})
    pairs = list(combinations(families, 2)) + [
        p for f in families for p in combinations([x for x in languages if family_of(x) == f], 2)]
    if not pairs:
        return LanguageModel(languages, [])
    member = F.create_map(*[x for lang in languages for x in (F.lit(lang), F.array(*[
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"),
                 F.lit(b in (lang, family_of(lang))).alias("second"))
        for a, b in pairs if {a, b} & {lang, family_of(lang)}
    ]))])
    sample = stored(rows.where(F.coalesce(draw, F.lit(0.0)) < share)
                    .select(F.col(lang_col).alias("lang"), _frequencies(F.col(text_col)).alias("found")))
    fitted = (sample.select(F.explode(member[F.col("lang")]).alias("pair"), "found")
              .select("pair.*", "found").groupBy("a", "b")
              .applyInPandas(_fit_pair, "a string, b string, weights array<float>, intercept double"))
    return LanguageModel(languages, [
        Machine((r["a"], r["b"]), np.asarray(r["weights"], np.float32), r["intercept"])
        for r in fitted.collect()])


def predict(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> Column:
    """Column of ``lang`` and ``score`` for the texts of ``docs``.

    Null texts, texts without a letter, and all texts if no language was
    learned are ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def language(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(shared.value.predict(list(texts)), columns=["lang", "score"])

    known = F.col(text_col).rlike(r"\p{L}") if model.languages else F.lit(False)
    # The texts without letters are passed as empty, since a UDF runs on every row.
    found = language(F.when(known, F.col(text_col)).otherwise(""))
    return F.when(known, found).otherwise(
        F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score")))


def identify_languages(docs: DataFrame, learn_from: Column, id_col: str = "doc_id",
                       text_col: str = "text", lang_col: str = "lang",
                       per_language: int = 500) -> DataFrame:
    """One row per document: its id, ``lang_pred`` and ``score``.

    Languages are learned from the rows where ``learn_from`` holds.  Repeated
    rows each get a row, other columns are ignored, and an empty table gives an
    empty result.
    """
    model = fit(docs, learn_from, id_col, text_col, lang_col, per_language)
    return (docs.select(F.col(id_col).alias("id"), predict(docs, model, text_col).alias("found"))
            .select(F.col("id").alias(id_col), F.col("found.lang").alias("lang_pred"),
                    F.col("found.score").alias("score")))


def drop_unidentified(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      lang_col: str = "lang") -> DataFrame:
    """``docs`` without the documents in which no language can be recognised.

    Each row is judged by its own text, whatever its id.
    """
    model = fit(docs, F.lit(True), id_col, text_col, lang_col)
    return docs.where(predict(docs, model, text_col)["lang"] != UNKNOWN)
