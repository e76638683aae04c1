from __future__ import annotations

import hashlib
import string

from supplier_mart.llm.exact_dedup import drop_exact_duplicates, exact_duplicates

SCHEMA = "doc_id long, text string, keep_id string, by_length string"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
TEXTS = ["Same text", "same TEXT", "same texu", None, "", "É", "é", "x" * 50_000 + "a",
         "x" * 50_000 + "b", "x" * 50_000 + "A", "alone", "\n", " "]


def rows_of(texts):
    return [(i, t, "own", "own") for i, t in enumerate(texts)]


def expected(rows):
    groups = {}
    for i, t, *_ in rows:
        groups.setdefault((t or "").translate(LOWER), []).append(i)
    return {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest())
            for t, g in groups.items() for i in g}


def test_matches_brute_force(spark):
    rows = rows_of(TEXTS * 2 + ["only once"])
    got = exact_duplicates(spark.createDataFrame(rows, SCHEMA), hash_all=True).collect()
    assert len(got) == len(rows)
    assert {tuple(r) for r in got} == expected(rows)


def test_unique_texts_are_not_hashed(spark):
    got = exact_duplicates(spark.createDataFrame(rows_of(["one", "four", "three", "ONE"]), SCHEMA))
    assert {r.doc_id: r.text_sha256 is None for r in got.collect()} == {
        0: False, 1: True, 2: True, 3: False}


def test_repeated_rows_and_null_ids(spark):
    rows = [(5, "t", "a", "b"), (5, "t", "a", "b"), (None, "T", "a", "b"), (5, "other", "a", "b"),
            (None, "u", "a", "b"), (None, "u", "a", "b")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = exact_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in got) == [
        (0, 0, 2, False), (0, 0, 2, True), (0, 5, 3, False),
        (5, 5, 1, True), (5, 5, 3, False), (5, 5, 3, True)]


def test_stage_keeps_one_row_of_each_text(spark):
    rows = rows_of(TEXTS) + rows_of(TEXTS)[:2]
    docs = spark.createDataFrame(rows, SCHEMA)
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(
        {e[1] for e in expected(rows)})


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates(docs).count() == 0
    assert drop_exact_duplicates(docs).count() == 0
