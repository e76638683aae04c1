"""Helpers shared by the text operators: storage of intermediate tables and text rules."""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplier_mart.sources.store import shared_root

# A word is a run of anything but the blank and the ASCII control blanks.
WORD = r"[^\x20\x09-\x0D]+"


_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    The copy survives lost executors, is never computed twice, and gives the
    planner its true size, so a later join broadcasts it only if it is small.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/text_operators/{uuid.uuid4().hex}"
    df.write.parquet(path)
    if (made := _made.get()) is not None:
        made.append(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_in_turn(spark: SparkSession, docs: DataFrame,
                   steps: Iterable[Callable[[DataFrame], DataFrame]]) -> DataFrame:
    """Apply steps one after the other, storing each result for the next.

    What a step stored for itself, and the result before, is deleted as soon as
    its own result is stored.
    """
    made: list[str] = []
    token = _made.set(made)
    try:
        for step in steps:
            docs = stored(step(docs))
            while len(made) > 1:
                folder = spark._jvm.org.apache.hadoop.fs.Path(made.pop(0))
                folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    finally:
        _made.reset(token)
    return docs


def whole(text: str | Column) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only.

    ``lower`` does just that on pure ASCII and is much faster than
    ``translate``, which handles the other texts.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def fold(id_col: str, folds: int) -> Column:
    """Fold of a row by its id, 0 to ``folds`` - 1; -1 where the id is null."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds, F.lit(-1))


def unused(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def without_rows(docs: DataFrame, id_col: str,
                 find: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``docs`` without the rows that ``find`` names, all columns kept.

    Ids may be null or repeated, so rows are told apart by a number, which is
    fixed by storing it with them.  ``find`` gets the rows and the name of a
    column that holds the id and this number, and returns the values to leave
    out as a frame of one column.
    """
    row = unused(docs, "row")
    numbered = stored(docs.withColumn(row, F.struct(
        F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("number"))))
    gone = stored(find(numbered, row).toDF("gone").select("gone.number").distinct())
    return numbered.join(gone, numbered[row]["number"] == gone["number"], "left_anti").drop(row)


def parts(batch: pa.RecordBatch, sizes: pa.Array, block: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch where the ``sizes`` of its rows add up to ``block``; no row is cut."""
    held = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64) // block
    cuts = [0, *(np.flatnonzero(np.diff(held)) + 1).tolist(), len(batch)]
    for start, end in zip(cuts, cuts[1:], strict=False):
        if end > start:
            yield batch.slice(start, end - start)
