from __future__ import annotations

import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline
from supplier_mart.llm.common import stored, stored_in_turn
from supplier_mart.llm.decontaminate import normalise
from supplier_mart.sources.store import shared_root


def test_stages_keep_distinct_clean_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    items = [normalise(r.text) for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect()]
    columns, before = docs.columns, docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, sf0001)
        assert after.columns == columns
        assert after.exceptAll(before).isEmpty()
        before = after.checkpoint()
    texts = [r.text for r in before.collect()]
    assert len({t.lower() for t in texts}) == len(texts) > docs.count() / 2
    assert not any(item in normalise(t) for t in texts for item in items)
    _, mixture = corpus_pipeline.STAGES[-1]
    taken = mixture(spark, before, sf0001)
    words = sum(len((r.text or "").split()) for r in taken.collect())
    assert 1.2 < words / sum(len(t.split()) for t in texts) < 1.6


def test_empty_corpus(spark, sf0001, tmp_path):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_rows_without_ids_or_with_shared_ones_are_judged_by_their_texts(spark, sf0001):
    long = " ".join(f"the words of sentence number {i} stand here." for i in range(80))
    rows = [(5, "same text"), (7, "SAME text"), (5, "only here"), (None, "twice"), (None, "Twice"),
            (None, long), (None, long + " end"), (5, "12 34"), (5, None), (8, "only here")]
    docs = spark.createDataFrame([(i, t, "en", "s", 1, "x") for i, t in rows],
                                 "doc_id long, text string, lang string, source string, "
                                 "row int, copy string")
    stages = dict(corpus_pipeline.STAGES)

    def left(stage: str) -> list:
        kept = stages[stage](spark, docs, sf0001)
        assert kept.columns == docs.columns
        return [(r.doc_id, r.text) for r in kept.collect()]

    identified = left("language identification")
    assert set(identified) == {r for r in rows if r[1] not in ("12 34", None)}
    once = left("exact deduplication")
    assert len(once) == 7 and (7, "SAME text") in once and (8, "only here") in once
    assert len(left("near deduplication")) == 6
    assert sorted(left("benchmark decontamination"), key=str) == sorted(rows, key=str)
    assert set(left("source mixture")) <= set(rows)


def test_copies_of_earlier_stages_are_deleted(spark, sf0001):
    def tables() -> set[str]:
        folder = shared_root(spark).removeprefix("file:") + "/text_operators"
        return set(os.listdir(folder)) if os.path.isdir(folder) else set()

    before = tables()
    found = stored_in_turn(spark, spark.range(10), [
        lambda d: stored(d.where("id > 2")), lambda d: d.where("id > 4")])
    assert found.count() == 5
    assert len(tables() - before) == 1
