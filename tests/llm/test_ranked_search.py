"""Ranked search against a loop over all documents and items."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from supplier_mart.llm import ranked_search
from supplier_mart.llm.ranked_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def expected(docs: list, items: list, k: int) -> set[tuple]:
    found = [(i, Counter(terms_of(text))) for i, text in docs]
    sizes = [sum(c.values()) for _, c in found]
    count, total = sum(s > 0 for s in sizes), sum(sizes)
    spread = Counter(t for _, c in found for t in c)
    out = set()
    for item, text in set(items):
        scores = []
        for (doc, seen), size in zip(found, sizes, strict=True):
            score = 0
            for t in terms_of(text):
                if seen[t]:
                    m = 100 - 75 + (75 * size * count) // total
                    w = math.floor(1000 * math.log((2 * count + 2) / (2 * spread[t] + 1)))
                    score += w * ((1000000000 * seen[t]) // (1000 * seen[t] + 8 * m))
            if score > 0:
                scores.append((-score, doc is None, doc))
        out |= {(item, rank, doc, -score)
                for rank, (score, _, doc) in enumerate(sorted(scores)[:k], 1)}
    return out


def texts(rng: random.Random, words: list[str], number: int, longest: int) -> list[str]:
    return [" ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))],
                                 k=rng.randint(0, longest))) for _ in range(number)]


@pytest.mark.parametrize("cells", [ranked_search.CELLS, 300])
def test_ranks_equal_those_of_a_plain_loop(spark, monkeypatch, cells):
    monkeypatch.setattr(ranked_search, "CELLS", cells)
    rng = random.Random(3)
    words = ["The", "é", "naïve", "x1", "ÉCOLE", "école", *(f"w{i}" for i in range(60))]
    docs = list(enumerate(texts(rng, words, 300, 40)))
    docs += [(1000 + i, docs[i % 7][1]) for i in range(40)]  # copies, thus ties
    docs += [(2000, None), (2001, ""), (2002, "..!"), (None, "w1 w2 w3 w4"),
             (2003, "w5 " * 5000 + "The_the-THE")]
    items = [*enumerate(texts(rng, words, 25, 12)), (90, None), (91, "unseen"), (92, "w5 w5 W5"),
             (92, "w5 w5 W5"), (93, "w7"), (93, "w8")]
    found = rank_documents(
        spark.createDataFrame([(i, t, "n") for i, t in docs], "doc_id long, text string, n string")
        .repartition(5), spark.createDataFrame(items, "item_id long, text string"), k=5)
    rows = found.collect()
    assert {tuple(r) for r in rows} == expected(docs, items, 5)
    assert len(rows) == len(expected(docs, items, 5))


def test_terms_too_many_to_send_are_searched_all_the_same(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "VOCABULARY", 2)
    docs = [(1, "a b c"), (2, "a d"), (3, "e")]
    found = rank_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                           spark.createDataFrame([(1, "a b e")], "item_id long, text string"))
    assert {tuple(r) for r in found.collect()} == expected(docs, [(1, "a b e")], 10)


def test_empty_tables_give_no_ranks(spark):
    some = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = some.withColumnRenamed("doc_id", "item_id")
    assert rank_documents(some.limit(0), items).collect() == []
    assert rank_documents(some, items.limit(0)).collect() == []
