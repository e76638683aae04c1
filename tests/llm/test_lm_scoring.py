from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from supplier_mart.llm import lm_scoring
from supplier_mart.llm.lm_scoring import log_probabilities, score_texts

TEXTS = ["the cat sat on the mat", "The dog\tsat", None, "", "cats É dogs", "unseen words here",
         "the the the", "a\xa0b \x00", "x y " * 40_000]


def plain_score(learned, text):
    """Walk the context trie byte by byte, escaping with exclusion."""
    seen = defaultdict(Counter)
    for t in learned:
        b = b"\xff" * 5 + t.encode() + b"\xff"
        for i in range(5, len(b)):
            for k in range(6):
                seen[b[i - k:i]][b[i]] += 1
    b, total = b"\xff" * 5 + text.encode() + b"\xff", 0.0
    for i in range(5, len(b)):
        out = set()
        for k in (5, 4, 3, 2, 1, 0):
            left = {s: n for s, n in seen[b[i - k:i]].items() if s not in out}
            if b[i] in left:
                total += math.log10(left[b[i]] / (sum(left.values()) + len(left)))
                break
            if left:
                total += math.log10(len(left) / (sum(left.values()) + len(left)))
            out |= set(left)
        else:
            total -= math.log10(256 - len(out))
    return total


def test_scores_match_plain_models(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "FREQUENT_WORDS", 5)  # most words take the join
    monkeypatch.setattr(lm_scoring, "WORDS_HELD", 3)
    monkeypatch.setattr(lm_scoring, "FREQUENT_WINDOWS", 20)  # and so do most windows
    rows = [(i, t, "x") for i, t in enumerate(TEXTS + TEXTS[:1])]
    docs = spark.createDataFrame(rows, "doc_id int, text string, score string")
    learned = [t or "" for i, t, _ in rows if i not in (4, 5)]

    def tokens(t):
        return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)) + [END]

    END = "<end>"
    counts = Counter(w for t in learned for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    got = {r.doc_id: r for r in score_texts(docs, ~F.col("doc_id").isin(4, 5)).collect()}
    assert len(got) == len(rows)
    for i, t, _ in rows:
        own = tokens(t or "")
        assert got[i][1:4] == (len(own), sum(counts[w] > 0 for w in own), n)
        assert got[i].base_score == pytest.approx(
            sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own))
        assert got[i].score == pytest.approx(plain_score(learned, t or ""), rel=1e-4)
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0
    unlearned = score_texts(docs, F.lit(False)).where("doc_id = 3").first()
    assert unlearned.base_score == 0 and unlearned.score == pytest.approx(-math.log10(256))


def test_probabilities_add_up_to_one(spark):
    rng = np.random.default_rng(0)
    codes = np.unique(rng.integers(0, 4, (300, 6)) @ (1 << np.arange(0, 48, 8)))
    counts = dict(zip(codes.tolist(), rng.integers(1, 9, len(codes)).tolist(), strict=True))
    contexts = {c >> 8 for c in counts} | {0x0909090909}
    rows = [(c << 8 | b, 1, counts.get(c << 8 | b, 0)) for c in contexts for b in range(256)]
    table = log_probabilities(spark.createDataFrame(rows, "code long, times long, n long"))
    sums = table.groupBy(F.shiftright("code", 8)).agg(F.sum(F.pow(F.lit(10.0), "p")).alias("sum"))
    assert np.allclose([r["sum"] for r in sums.collect()], 1, atol=1e-6)
