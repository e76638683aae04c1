"""Collocations against counts in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import xxhash

from supplier_mart.llm import collocations as module
from supplier_mart.llm.collocations import Known, collocations


def expected(docs: list, least: int, longest: int, share: int, top: int) -> set[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        lowered = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[i:i + size])] += 1
    out = set()
    for lang, f in counts.items():
        frequent = [p for p in f if len(p) > 1 and f[p] >= least]
        rows = []
        for p in frequent:
            if any(len(q) > len(p) and 100 * f[q] >= share * f[p]
                   and any(q[i:i + len(p)] == p for i in range(len(q))) for q in frequent):
                continue
            score, k = min((1000 * f[p] * totals[lang] // (f[p[:k]] * f[p[k:]]), k)
                           for k in range(1, len(p)))
            rows.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out |= {(lang, rank, phrase.decode(), -a, l_, r, totals[lang], -score)
                for rank, (score, a, phrase, l_, r) in enumerate(sorted(rows)[:top], 1)}
    return out


def texts() -> list[tuple[str | None, str | None]]:
    rng = random.Random(11)
    words = ["The", "of", "é", "É", "new", "york", "stock", "exchange", "a\x1cb", "😀", "x"]
    signs = [" ", " ", " ", "  ", "\t", ". ", "\n", ", ", ";", "\x0b"]
    out = []
    for i in range(400):
        text = "".join(w + s for w, s in zip(rng.choices(words, k=20), rng.choices(signs, k=20),
                                             strict=True))
        out.append((("en", "de", None)[i % 3], text + "New York  Stock\tExchange of " * (i % 4)))
    return [*out, ("en", None), ("en", ""), (None, " .. "), ("fr", "one two " * 3000)]


@pytest.mark.parametrize(("share", "block"), [(100, module.BLOCK), (80, 500)])
def test_collocations_equal_plain_counts(spark, monkeypatch, share, block):
    monkeypatch.setattr(module, "BLOCK", block)
    docs = texts()
    rows = spark.createDataFrame([(*d, 1) for d in docs], "lang string, text string, phrase int")
    found = collocations(rows.repartition(3), least=10, share=share, top=60).collect()
    assert {tuple(r) for r in found} == expected(docs, 10, 5, share, 60)
    assert len({(r.lang, r.rank) for r in found}) == len(found) > 100


def test_a_full_table_changes_no_result(spark):
    docs = texts()
    rows = spark.createDataFrame(docs, "lang string, text string")
    assert {tuple(r) for r in collocations(rows, least=3, top=10**6, bits=1 << 15).collect()} == (
        expected(docs, 3, 5, 100, 10**6))


def test_table_of_phrases_agrees_with_tasks(spark):
    known = Known.of(spark.createDataFrame([("en", "of the"), ("und", "é")],
                                           "lang string, phrase string"), 1 << 20)
    seeds = {lang: xxhash.xxh64_intdigest(lang, 42) for lang in ("en", "und")}
    assert known(seeds["en"], b"of the") and known(seeds["und"], "é".encode())
    assert not known(seeds["und"], b"of the") and not known(seeds["en"], b"of")


def test_products_beyond_64_bits_stay_exact(spark, monkeypatch):
    big = 3 * 10**12 + 7
    counts = spark.createDataFrame([("en", "a", big), ("en", "b", big + 1), ("en", "a b", big - 1)],
                                   "lang string, phrase string, f long")
    totals = spark.createDataFrame([("en", 10**16 + 3)], "lang string, n long")
    monkeypatch.setattr(module, "frequent_phrases", lambda *_: (counts, totals))
    row = collocations(spark.createDataFrame([], "lang string, text string")).first()
    assert row.score == 1000 * (big - 1) * (10**16 + 3) // (big * (big + 1))


def test_empty_documents_have_no_collocations(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_tasks_hand_over_counts_in_small_batches():
    words = pa.array([" ".join(f"w{i}" for i in range(3 * module.ROWS))])
    texts = pa.RecordBatch.from_arrays([pa.array(["en"]), words], ["lang", "text"])
    sizes = [len(batch) for batch in module.counted([texts], 1, None)]
    assert max(sizes) <= module.ROWS and sum(sizes) == 3 * module.ROWS
