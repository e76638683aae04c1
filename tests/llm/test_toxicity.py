from __future__ import annotations

import random
import time
from itertools import product

import pytest
from pyspark.sql import functions as F

from supplier_mart.llm.common import fold
from supplier_mart.llm.toxicity import (
    _CODE,
    OTHER,
    _readings,
    decode,
    letter_model,
    restore,
    score_toxicity,
)


@pytest.fixture(scope="module")
def letters(spark):
    text = "you are an idiot and a silly loser, this is good tool and still all is well "
    return letter_model(spark.createDataFrame([(text * 3,)] * 9, "text string"))


# Disguised spellings made up for the test.
@pytest.mark.parametrize("noisy, plain", [
    ("1d10t", "idiot"), ("id!ot", "idiot"), ("l0$er", "loser"), ("idiooooot", "idiot"),
    ("l.o.s.e.r", "loser"), ("i d i o t", "idiot"), ("s1lly", "silly"), ("gooood", "good"),
    ("1 d 1 0 t", "idiot"), ("i d 1 o t", "idiot"), ("l 0 s e r", "loser"), ("idioot", "idiot"),
    ("idio+", "idiot"), ("i$", "is")])
def test_decodes_disguised_words(letters, noisy, plain):
    assert decode(noisy, letters) == plain
    assert restore(f"Well, {noisy.upper()} all", letters) == f"well, {plain} all"


def test_plain_text_is_left_alone(letters):
    text = "a plain text, with 12 numbers: 3.5% and é! still good!! #7 $$$ (ok)\nnew line"
    assert restore(text, letters) == text


def test_held_out_accuracy_and_odd_rows(spark, sf001):
    docs = spark.read.parquet(sf001.replace("sf0.01", "sf0.1") + "/documents.parquet").withColumn(
        "toxic", F.lit("own"))
    labels = spark.read.parquet(sf001.replace("sf0.01", "sf0.1") + "/labels.parquet")
    odd = spark.createDataFrame(
        [(-1, None), (-2, ""), (-3, "tr4sh " * 30_000), (-4, "you l.o.s.e.r and i d i o t"),
         (-4, "you l.o.s.e.r and i d i o t"), (None, "x")], "doc_id long, text string")
    every = docs.unionByName(odd, allowMissingColumns=True)
    got = score_toxicity(every, labels, fold("doc_id", 5) != 0).toPandas()
    assert len(got) == docs.count() + 6 and got.score.between(0, 1).all()
    by_id = got.drop_duplicates("doc_id").set_index("doc_id").predicted
    assert by_id[[-1, -2, -3, -4]].tolist() == [0, 0, 1, 1]
    held = got.merge(labels.where(fold("doc_id", 5) == 0).toPandas(), on="doc_id")
    assert held[held.toxic == 1].predicted.mean() > 0.9
    assert held[held.toxic == 0].predicted.mean() < 0.01


def test_missing_labels_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, None)], "doc_id long, toxic int")
    assert score_toxicity(docs, labels, F.lit(True)).first().predicted == 0
    assert score_toxicity(docs.limit(0), labels.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("word", ["o" * 300_000 + "1", "helloo" * 40_000, "hello " * 160_000,
                                  "abcdefgh" * 120_000 + "1"])
def test_long_runs_of_letters_take_seconds(letters, word):
    start = time.monotonic()
    assert restore(word, letters)
    assert time.monotonic() - start < 60


def test_decoder_finds_the_likeliest_of_all_readings(letters):
    rng = random.Random(4)
    for _ in range(150):
        noisy = "".join(rng.choices("idots10$!l. ", k=rng.randint(1, 6)))

        def score(choice: tuple) -> float:
            a = b = 0
            total = 0.0
            for letter, cost in choice:
                total += cost
                if letter:
                    c = _CODE.get(letter, OTHER)
                    total += letters[a, b, c]
                    a, b = b, c
            return total + letters[a, b, 0]

        best = max(map(score, product(*_readings(noisy))))
        read = decode(noisy, letters)
        assert best == pytest.approx(max(
            score(c) for c in product(*_readings(noisy)) if "".join(x for x, _ in c) == read))
