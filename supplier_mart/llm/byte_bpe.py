"""Byte-level BPE: texts to token ids and back, by the ranks of a public vocabulary.

The vocabulary is written out as a sentencepiece model.  Each byte stands for one
character, each token is a piece of such characters, and its score is its
negative rank, so the merges of sentencepiece are those of the ranks.  A text is
split by a pattern and every match encoded on its own; decoding looks the bytes
of each id up.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from supplier_mart.llm.common import parts, whole

SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
BYTES = {b: chr(0x100 + b) for b in range(256)}  # one printable character for each byte
HELD = 200_000  # matches remembered by a task
LONGEST_HELD = 64
BLOCK = 1 << 22  # characters of text, or ids, per batch of results


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a rank file: a token in base64 and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def mapped(token: bytes) -> str:
    """The characters that stand for the bytes of ``token``."""
    return token.decode("latin-1").translate(BYTES)


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """The vocabulary as a serialised sentencepiece model, with pieces in order of rank."""
    model = ModelProto()
    for token in sorted(ranks, key=ranks.get):
        model.pieces.add(piece=mapped(token), score=-ranks[token])
    # The library asks for an unknown piece; no text has one, as every byte is a piece.
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class Encoder(dict):
    """Ids of the matches of the split pattern, worked out when first asked for."""

    def __init__(self, ranks: dict[bytes, int], model: bytes):
        super().__init__()
        self.ranks = ranks
        self.order = sorted(ranks.values())
        self.pieces = SentencePieceProcessor(model_proto=model)

    def __missing__(self, match: str) -> tuple[int, ...]:
        token = match.encode("utf-8", "replace")
        if token in self.ranks:
            return self.remember(match, (self.ranks[token],))
        return self.remember(match, tuple(
            self.order[i] for i in self.pieces.encode(mapped(token), out_type=int)))

    def remember(self, match: str, ids: tuple[int, ...]) -> tuple[int, ...]:
        if len(match) <= LONGEST_HELD:
            if len(self) >= HELD:
                self.clear()
            self[match] = ids
        return ids


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT,
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id of every row and ``ids``, the tokens of its whole text.

    No special tokens are added, and strings that look like some are ordinary
    text.  A null text counts as empty and has no ids.  Repeated rows each give
    a row, other columns are ignored and an empty table gives an empty result.
    ``ranks`` must hold all 256 single bytes.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast((ranks, sentencepiece_model(ranks)))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, split = Encoder(*vocabulary.value), regex.compile(pattern)
        for batch in batches:
            for part in parts(batch, pc.utf8_length(batch.column(1)), BLOCK):
                ids = [np.fromiter(chain.from_iterable(
                    map(encoder.__getitem__, split.findall(text))), np.int32)
                    for text in part.column(1).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(ends, np.concatenate(ids))],
                    ["id", "ids"])

    texts = docs.select(F.col(id_col).alias("id"), whole(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(encode_batches, f"id {kind}, ids array<int>").withColumnRenamed(
        "id", id_col)


def decode(encoded: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id",
           ids_col: str = "ids") -> DataFrame:
    """The id of every row and ``bytes``, those of its token ids in a row.

    Null ids count as none.  An id that the vocabulary lacks is an error.
    """
    vocabulary = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = vocabulary.value
        places = np.full(max(ranks.values()) + 1, len(ranks))
        places[list(ranks.values())] = np.arange(len(ranks))
        tokens = pa.array(list(ranks), pa.binary())
        for batch in batches:
            for part in parts(batch, pc.list_value_length(batch.column(1)), BLOCK):
                ids = part.column(1)
                each = tokens.take(pa.array(places[ids.flatten().to_numpy()]))
                ends = np.cumsum([0, *pc.list_value_length(ids).to_pylist()], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pc.binary_join(pa.ListArray.from_arrays(ends, each), b"")],
                    ["id", "bytes"])

    rows = encoded.select(F.col(id_col).alias("id"), F.coalesce(
        F.col(ids_col), F.array().cast("array<int>")).alias("ids"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(decode_batches, f"id {kind}, bytes binary").withColumnRenamed(
        "id", id_col)


def round_trip(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Digests of the ids of every text and of the bytes decoded from them.

    Returns the id, ``n_tokens``, ``ids_sha256`` of the decimal ids with blanks
    between, and ``decoded_sha256``.
    """
    encoded = encode(docs, ranks, pattern, id_col, text_col).select(
        F.struct(F.col(id_col).alias("id"), F.size("ids").cast("long").alias("n"),
                 F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256)
                 .alias("sha")).alias("row"), "ids")
    return decode(encoded, ranks, "row").select(
        F.col("row.id").alias(id_col), F.col("row.n").alias("n_tokens"),
        F.col("row.sha").alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))
