from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from supplier_mart.llm import byte_windows
from supplier_mart.llm.common import fold
from supplier_mart.llm.language_id import drop_unidentified, identify_languages


def test_windows_are_summed_whatever_the_block_size(monkeypatch):
    texts = [b"abc", b"x" * 50 + b"yz", b"q\x00\x00\x00\xff"]
    plain = [sum((t[i] << 16) + (t[i + 1] << 8) + t[i + 2] for i in range(len(t) - 2))
             for t in texts]
    monkeypatch.setattr(byte_windows.blocks, "__defaults__", (7,))
    got = byte_windows.sums(
        texts, lambda codes: [np.where(codes == byte_windows.BETWEEN, 0, codes)], 1)
    assert got[:, 0].tolist() == plain


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumn("score", F.lit("own"))
    got = identify_languages(docs, fold("doc_id", 4) != 2, per_language=60)
    checked = (got.join(docs.select("doc_id", "lang"), "doc_id").where(fold("doc_id", 4) == 2)
               .agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"),
                    F.max("score"), F.count("*")).first())
    assert checked[0] > 0.97 and 0 <= checked[1] and checked[2] <= 1 and checked[3] > 150


def test_odd_rows(spark):
    english, german = "the cat and the other thing ", "der Hund und die Katze über "
    rows = [(i, (english if i % 2 else german) * (i % 5 + 1), "en" if i % 2 else "de", "x")
            for i in range(40)]
    rows += [(50, None, "en", "x"), (51, "", None, "x"), (52, "12 ###", "de", "x"),
             (53, english * 90_000, None, "x"), (1, rows[1][1], "en", "x"), (None, german, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred string")
    got = {r.doc_id: r.lang_pred for r in identify_languages(docs, F.lit(True)).collect()}
    assert [got[i] for i in (1, 2, 50, 51, 52, 53, None)] == [
        "en", "de", "und", "und", "und", "en", "de"]
    left = drop_unidentified(docs)
    assert left.columns == docs.columns and left.count() == len(rows) - 3
    assert identify_languages(docs.limit(0), F.lit(True)).count() == 0
    unlabelled = identify_languages(docs, F.lit(False))
    assert unlabelled.where("lang_pred = 'und' and score = 0").count() == len(rows)
