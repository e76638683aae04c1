"""Byte-level BPE against tiktoken and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random
import time

import pytest
import tiktoken

from supplier_mart.llm.byte_bpe import (
    SPLIT,
    Encoder,
    decode,
    encode,
    mapped,
    read_ranks,
    round_trip,
    sentencepiece_model,
)

FILES = ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]


def ranks_of(name: str) -> dict[bytes, int]:
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], name))


def odd_texts() -> list[str | None]:
    rng = random.Random(7)
    signs = " \t\n\r'aAbsStTeE0127é字😀 　\x1ć<|>_-."
    return [None, "", " ", "\n\n  x", "<|endoftext|>", "<unk><s></s>", "▁a ▁", "don't DON'T 'll",
            "a" * 1000, "\x00\x7f�", "x  y   z ", *(
                "".join(rng.choices(signs, k=rng.randint(1, 40))) for _ in range(2000))]


@pytest.mark.parametrize("name", FILES)
def test_ids_equal_those_of_tiktoken(spark, name):
    ranks = ranks_of(name)
    expected = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = odd_texts()
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ids = encode(rows, ranks)
    for row in ids.collect():
        assert row.ids == expected.encode_ordinary(texts[row.doc_id] or "")
    for row in decode(ids, ranks).collect():
        assert bytes(row.bytes) == (texts[row.doc_id] or "").encode()


@pytest.mark.parametrize("name", FILES)
def test_every_token_encodes_to_itself(name):
    ranks = ranks_of(name)
    pieces = Encoder(ranks, sentencepiece_model(ranks)).pieces
    assert all(pieces.encode(mapped(t), out_type=int) == [r] for t, r in ranks.items())


def test_vocabulary_with_gaps_between_ranks(spark):
    ranks = {bytes([b]): 3 * b for b in range(256)} | {b"ab": 1000, b"abab": 2000, b"ba": 1500}
    rows = spark.createDataFrame([(1, "ababa bab")], "doc_id long, text string")
    ids = encode(rows, ranks)
    assert ids.first().ids == [2000, 3 * ord("a"), 3 * ord(" "), 3 * ord("b"), 1000]
    assert bytes(decode(ids, ranks).first().bytes) == b"ababa bab"


def test_digests_of_repeated_null_and_clashing_rows(spark):
    ranks = ranks_of(FILES[0])
    rows = spark.createDataFrame(
        [(1, "two words", 5), (1, "two words", 5), (None, None, 6)],
        "doc_id long, text string, ids int")
    found = round_trip(rows, ranks).collect()
    nothing = hashlib.sha256(b"").hexdigest()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in found) == [(0, 0), (1, 2), (1, 2)]
    assert {(r.ids_sha256, r.decoded_sha256) for r in found if r.doc_id is None} == {
        (nothing, nothing)}
    two = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    digest = hashlib.sha256(" ".join(map(str, two.encode("two words"))).encode()).hexdigest()
    assert {r.ids_sha256 for r in found if r.doc_id} == {digest}
    assert round_trip(rows.limit(0), ranks).collect() == []


def test_a_word_of_a_million_letters_ends_in_seconds(spark):
    rows = spark.createDataFrame([(1, "heronblea" * 120_000)], "doc_id long, text string")
    start = time.monotonic()
    row = round_trip(rows, ranks_of(FILES[0])).first()
    assert row.decoded_sha256 == hashlib.sha256(b"heronblea" * 120_000).hexdigest()
    assert time.monotonic() - start < 30
