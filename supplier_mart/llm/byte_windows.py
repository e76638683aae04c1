"""The three-byte windows of texts, summed or counted in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BETWEEN = 1 << 24  # stands for a window that belongs to no text
BLOCK = 1 << 21


def blocks(texts: Iterable[bytes], size: int = BLOCK) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield ``(codes, starts, owners)``: windows as 24-bit numbers, where each piece
    starts, and the position of the text that it is part of.

    Every text has three bytes or more.  A long text is cut into pieces that
    overlap by two bytes, so each of its windows appears exactly once.
    """
    pieces: list[bytes] = []
    owners: list[int] = []
    held = 0
    for i, text in enumerate(texts):
        for at in range(0, len(text) - 2, size):
            piece = text[at:at + size + 2]
            pieces.append(piece)
            owners.append(i)
            held += len(piece)
            if held >= size:
                yield _codes(pieces, owners)
                pieces, owners, held = [], [], 0
    if pieces:
        yield _codes(pieces, owners)


def _codes(pieces: list[bytes], owners: list[int]) -> tuple[np.ndarray, ...]:
    data = np.frombuffer(b"".join(pieces), dtype=np.uint8).astype(np.int32)
    ends = np.cumsum([len(p) for p in pieces])
    codes = np.full(len(data), BETWEEN, dtype=np.int32)
    codes[:-2] = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    codes[ends - 1] = BETWEEN
    codes[ends - 2] = BETWEEN
    return codes, np.concatenate([[0], ends[:-1]]), np.asarray(owners)


def sums(texts: list[bytes], values: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Per text, the sum of ``values(codes)``: ``width`` rows with a number for each window."""
    total = np.zeros((len(texts), width))
    for codes, starts, owners in blocks(texts):
        for k, value in enumerate(values(codes)):
            np.add.at(total[:, k], owners, np.add.reduceat(value, starts, dtype=np.float64))
    return total


def count_windows(texts: DataFrame, prepare: Callable[[str], bytes]) -> DataFrame:
    """How often each window occurs in a one-column frame of texts: ``code`` and ``n``.

    There are 2**24 different windows at most.  Each task sums its own first.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes, numbers = np.zeros(0, np.int32), np.zeros(0, np.int64)
        for batch in batches:
            for found, _, _ in blocks(map(prepare, batch.iloc[:, 0])):
                new, n = np.unique(found, return_counts=True)
                merged, at = np.unique(np.concatenate([codes, new]), return_inverse=True)
                numbers = np.bincount(at, np.concatenate([numbers, n])).astype(np.int64)
                codes = merged
        inside = codes != BETWEEN
        yield pd.DataFrame({"code": codes[inside], "n": numbers[inside]})

    return (texts.mapInPandas(count, "code int, n long")
            .groupBy("code").agg(F.sum("n").alias("n")))
