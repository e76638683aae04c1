"""Secrets in texts: known forms, and tokens that look random.

Known forms are found by pattern.  Every other long token of letters, digits
or both is tested for randomness under the encoding its characters suggest: how
evenly the alphabet is used (chi-squared), whether high and low characters
alternate as they would by chance (runs), and whether neighbours are related
(serial correlation).  The three p-values are combined by Fisher's method.

Ordinary words pass these tests at times, short ones above all.  So a token is
also held against a model of ordinary writing: how often each character follows
another in the different words of the whole corpus.  By how much random drawing
explains the token better than this model bounds the chance of so random a look
in ordinary writing.  The bound falls with every character, so a single random
token passes the Benjamini-Hochberg bound on false discoveries in a corpus of
any size, and letters alone can be random too.

All of it is built from Spark's own functions.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplier_mart.llm.common import stored, whole

# Known forms in the order in which spans of one start are listed.
PATTERNS = {
    "assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
              r"([A-Za-z0-9+/_.=-]+)",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"(?<![0-9a-f])[0-9a-f]{32,}",
}
VALUE_CHARS = 8
RANDOM = "random"
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"

# Encodings by the characters they use, the narrowest first, with the alphabet's size.
ENCODINGS = ((r"[0-9]+", 10), (r"[0-9a-f]+|[0-9A-F]+", 16), (r"[a-z]+|[A-Z]+", 26),
             (r"[A-Z2-7]+=*", 32), (r"[a-z0-9]+|[A-Z0-9]+", 36), (r"[A-Za-z]+", 52),
             (r"[A-Za-z0-9]+", 62), (r".+", 64))
ORDER = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+-/_="
ALPHABETS = sum(chars.count("|") + 1 for chars, _ in ENCODINGS)
BINS, BINS_PER_POWER = 1000, 10
# Characters seen less often than this are mostly judged by how common the next one is.
FEW = 50
# Random tokens look more regular than this about once in a million.
REGULAR = 1e-6

RUN = 256
_SPANS = "array<struct<start:int,end:int,part:string>>"


def _running_sums(numbers: Column) -> Column:
    """Sums of the first one, two, three and more of an array that is not empty.

    Works in runs, since adding to an array copies it.
    """
    runs = F.transform(F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / RUN).cast("int")),
                       lambda i: F.slice(numbers, i * RUN + 1, F.lit(RUN)))

    def add(sums: Column, number: Column) -> Column:
        return F.concat(sums, F.array(F.element_at(sums, -1) + number))

    zero = F.array(F.lit(0))
    within = F.transform(runs, lambda run: F.aggregate(run, zero, add))
    # An array of one, so that the sums within runs are computed once and used twice.
    return F.flatten(F.transform(F.array(within), lambda sums: F.flatten(F.zip_with(
        sums, F.slice(F.aggregate(sums, zero, lambda s, run: add(s, F.element_at(run, -1))),
                      F.lit(1), F.size(sums)),
        lambda run, before: F.transform(F.slice(run, F.lit(2), F.size(run) - 1),
                                        lambda x: x + before)))))


def _spans(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches with their code-point positions and the text of ``group``."""
    between = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    sizes = F.transform(found, F.char_length)
    ends = _running_sums(F.zip_with(F.slice(between, 1, F.size(found)), sizes,
                                    lambda gap, size: F.char_length(gap) + size))
    every = F.transform(F.arrays_zip(ends.alias("end"), sizes.alias("size"), parts.alias("part")),
                        lambda m: F.struct((m["end"] - m["size"]).alias("start"),
                                           m["end"].alias("end"), m["part"].alias("part")))
    return F.when(text.rlike(pattern), every).otherwise(F.array().cast(_SPANS))


def _above(z: Column) -> Column:
    """Chance of a normal value above ``z``, by a logistic curve within 0.0002."""
    z = F.greatest(F.lit(-8.0), F.least(F.lit(8.0), z))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def _alphabet(token_col: str) -> Column:
    """Size of the narrowest alphabet that has all characters of the token."""
    return F.coalesce(*[F.when(F.col(token_col).rlike(f"^(?:{chars})$"), F.lit(float(k)))
                        for chars, k in ENCODINGS])


def randomness(tokens: DataFrame, token_col: str = "token") -> DataFrame:
    """Add ``randomness``: the chance that a random token looks less random than this one."""
    size = F.char_length(token_col).cast("double")
    symbols = F.split(token_col, "")
    squares = F.aggregate(F.array_distinct(symbols), F.lit(0.0), lambda s, c: s + F.pow(
        size - F.char_length(F.replace(F.col(token_col), c, F.lit(""))), F.lit(2.0)))
    values = F.transform(symbols, lambda c: F.instr(F.lit(ORDER), c).cast("double"))
    mean = F.aggregate(values, F.lit(0.0), lambda s, v: s + v) / size
    zero = F.lit(0.0)
    # One pass over the characters; the mean travels along, so that it is computed once.
    start = F.struct(mean.alias("mean"), F.lit(None).cast("double").alias("before"),
                     zero.alias("high"), zero.alias("runs"), zero.alias("spread"),
                     zero.alias("lag"))

    def step(s: Column, v: Column) -> Column:
        off, high = v - s["mean"], (v > s["mean"]).cast("double")
        change = F.coalesce(((s["before"] > 0) != (off > 0)).cast("double"), F.lit(1.0))
        return F.struct(s["mean"].alias("mean"), off.alias("before"),
                        (s["high"] + high).alias("high"), (s["runs"] + change).alias("runs"),
                        (s["spread"] + off * off).alias("spread"),
                        (s["lag"] + F.coalesce(s["before"] * off, zero)).alias("lag"))

    rows = (tokens.select(*tokens.columns, size.alias("_n"), _alphabet(token_col).alias("_k"),
                          squares.alias("_squares"), F.aggregate(values, start, step).alias("_s"))
            .select(*tokens.columns, "_n", "_k", "_squares",
                    *[F.col(f"_s.{x}").alias(f"_{x}") for x in ("high", "runs", "spread", "lag")]))
    n, k, high = F.col("_n"), F.col("_k"), F.col("_high")
    uneven = (k / n * F.col("_squares") - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
    runs = 2 * high * (n - high) / n + 1
    spread = F.sqrt(F.greatest(F.lit(0.25), (runs - 1) * (runs - 2) / (n - 1)))
    related = (F.coalesce(F.try_divide("_lag", "_spread"), F.lit(1.0)) + 1 / n) * F.sqrt(n)
    half = -(F.ln(_above(uneven)) + F.ln(2 * _above(F.abs((F.col("_runs") - runs) / spread)))
             + F.ln(2 * _above(F.abs(related))))
    return rows.withColumn("_half", F.greatest(F.lit(0.0), half)).select(
        *tokens.columns, (F.exp(-F.col("_half")) * (
            1 + F.col("_half") + F.col("_half") * F.col("_half") / 2)).alias("randomness"))


def follower_chances(texts: DataFrame) -> list[float]:
    """log10 chance of each character after each other one in ordinary writing.

    Learned from the different words of a one-column frame of texts, so that
    copies don't count.  The chance of character ``b`` after ``a``, by their
    places in ``ORDER`` from 1, is at ``a * (len(ORDER) + 1) + b``; 0 is the
    start of a word.  One occurrence of each pair is left out, since a token
    that is tested is itself among the words.
    """
    words = texts.select(F.explode(F.split(texts.columns[0], r"[^A-Za-z0-9+/_=-]+")).alias("word"))
    letters = F.split("word", "")
    pairs = words.where("word <> ''").distinct().select(F.explode(F.arrays_zip(
        F.concat(F.array(F.lit("")), letters).alias("before"), letters.alias("next"))).alias("p"))
    seen = {(ORDER.find(r["before"]) + 1 if r["before"] else 0, ORDER.find(r["next"]) + 1): r["n"]
            for r in pairs.where("p.next <> ''").groupBy("p.before", "p.next")
            .agg(F.count("*").alias("n")).collect()}
    before, after = Counter(), Counter()
    for (a, b), n in seen.items():
        before[a] += n
        after[b] += n
    total, places = sum(after.values()), range(len(ORDER) + 1)
    common = [(after[b] + 0.5) / (total + len(places) / 2) for b in places]
    return [math.log10((max(0, seen.get((a, b), 0) - 1) + FEW * common[b])
                       / (max(0, before[a] - 1) + FEW)) for a in places for b in places]


def surprise(tokens: DataFrame, chances: list[float]) -> DataFrame:
    """Add ``surprise``: -log10 of the chance that ordinary writing looks so random.

    The chance is that of the token in ordinary writing over that under random
    drawing from one of the alphabets, weighted by the randomness tests.  By
    Markov's inequality ordinary writing is below any level at most that often.
    Regular tokens, such as the alphabet in order, get 0.
    """
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in chances)), ",").cast("array<double>")
    places = F.transform(F.split("token", ""), lambda c: F.instr(F.lit(ORDER), c))
    start = F.struct(F.lit(0).alias("before"), F.lit(0.0).alias("sum"))
    ordinary = F.aggregate(places, start, lambda s, v: F.struct(v.alias("before"), (
        s["sum"] + F.get(table, s["before"] * (len(ORDER) + 1) + v)).alias("sum")))["sum"]
    drawn = -F.char_length("token") * F.log10(_alphabet("token")) - math.log10(ALPHABETS)
    # Three times the square has mean 1 over random tokens, whose randomness is even.
    tests = F.log10(3 * F.pow("randomness", F.lit(2.0)))
    return randomness(tokens).withColumn("surprise", F.when(
        F.col("randomness") >= REGULAR, drawn + tests - ordinary).otherwise(0.0))


def _least_bin(counts: dict[int, int], rate: float) -> int:
    """The first bin of surprise to report, by the Benjamini-Hochberg bound."""
    total, sofar, least = sum(counts.values()), 0, BINS
    for bin_ in sorted(counts, reverse=True):
        sofar += counts[bin_]
        if 10 ** (-bin_ / BINS_PER_POWER) <= rate * sofar / total:
            least = bin_
    return least


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 false_discoveries: float = 0.05) -> DataFrame:
    """One row per document: its id, ``known`` and ``random``.

    Both are lists of ``start``, ``place``, ``end`` and ``kind``, positions in
    code points with the end exclusive, sorted by start and then by kind.
    ``known`` has the matches of the patterns, ``random`` the tokens reported
    by the randomness tests that no known span touches.  A null text counts as
    empty, repeated rows each get a row, other columns are ignored and an empty
    table gives an empty result.
    """
    text = F.col("text")

    def named(kind: str) -> Column:
        spans = _spans(text, PATTERNS[kind], 2 if kind == "assign" else 0)
        if kind == "assign":
            spans = F.filter(spans, lambda s: F.char_length(s["part"]) >= VALUE_CHARS)
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.lit(list(PATTERNS).index(kind)).alias("place"),
            s["end"].alias("end"), F.lit(kind).alias("kind")))

    scanned = stored(
        docs.select(F.col(id_col).alias("id"), whole(text_col).alias("text"))
        .select("id", F.monotonically_increasing_id().alias("row"),
                F.array_sort(F.concat(*[named(kind) for kind in PATTERNS])).alias("known"),
                _spans(text, TOKEN).alias("tokens")))
    tokens = scanned.select("row", F.explode("tokens").alias("t")).select(
        "row", "t.start", "t.end", F.col("t.part").alias("token"))
    chances = follower_chances(docs.select(whole(text_col).alias("text")))
    bin_ = F.floor(F.greatest(F.lit(0.0), F.least(
        F.lit(BINS - 1.0), F.col("surprise") * BINS_PER_POWER))).cast("int")
    rated = stored(surprise(tokens, chances).select(
        "row", "start", "end", bin_.alias("bin")))
    counts = {r["bin"]: r["count"] for r in rated.groupBy("bin").count().collect()}
    random = (rated.where(F.col("bin") >= _least_bin(counts, false_discoveries))
              .groupBy(F.col("row").alias("at")).agg(F.array_sort(F.collect_list(F.struct(
                  "start", F.lit(len(PATTERNS)).alias("place"), "end", F.lit(RANDOM).alias("kind"))))
                  .alias("found")))
    apart = F.filter("found", lambda r: ~F.exists(
        "known", lambda s: (s["start"] < r["end"]) & (r["start"] < s["end"])))
    return (scanned.join(random, F.col("row") == F.col("at"), "left")
            .select(F.col("id").alias(id_col), "known",
                    F.coalesce(apart, F.slice("known", 1, 0)).alias("random")))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts of known forms, a digest of their spans, and all spans of each document."""
    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")

    return scan_secrets(docs).select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(span_text(F.col("known")), 256).alias("base_sha256"),
        span_text(F.array_sort(F.concat("known", "random"))).alias("spans"))
