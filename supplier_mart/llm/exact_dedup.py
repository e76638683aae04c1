"""Exact duplicates by progressive refinement.

Rows are grouped by text length, then by a hash of the first characters, and
only rows that still share a group have their whole text hashed.  What passes
from one level to the next is the set of group numbers with more than one row.
Groups are numbered below a fixed bound, so that this set can be broadcast
whatever the size of the corpus, and texts are never shuffled.  Two groups that
fall on one number cost some needless hashing and never a wrong result,
because the last level compares the full hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplier_mart.llm.common import ascii_lower, stored, whole, without_rows

GROUP_NUMBERS = 1 << 20


def _shared(rows: DataFrame, number: str) -> DataFrame:
    """Group numbers held by more than one row; at most ``GROUP_NUMBERS`` rows."""
    return F.broadcast(rows.groupBy(number).count().where("count > 1").select(number))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     prefix_chars: int = 64, hash_all: bool = False) -> DataFrame:
    """Group equal texts, compared after lower-casing A-Z; the largest id of a group stays.

    Returns one row per input row: the id, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``.  The hash is null where a text was found
    unique before it was read in full, unless ``hash_all`` asks for every hash.

    A null text counts as empty, and empty texts equal each other.  Of repeated
    rows with one id exactly one is kept.  A null id loses to any other id.
    An empty table gives an empty result.  Other columns are ignored.
    """
    text = whole(text_col)
    size = F.octet_length(text)
    rows = docs.select(
        F.col(id_col).alias("id"), text.alias("text"),
        F.pmod(size, F.lit(GROUP_NUMBERS)).alias("by_length"))
    rows = rows.join(_shared(rows, "by_length").withColumn("same_length", F.lit(True)),
                     "by_length", "left")
    start = ascii_lower(F.substring("text", 1, prefix_chars))
    rows = rows.withColumn("by_prefix", F.when(F.col("same_length"), F.pmod(
        F.xxhash64("by_length", start), F.lit(GROUP_NUMBERS))))
    same_prefix = _shared(rows.where("by_prefix is not null"), "by_prefix")
    rows = rows.join(same_prefix.withColumn("same_prefix", F.lit(True)), "by_prefix", "left")
    wanted = F.lit(True) if hash_all else F.col("same_prefix")
    # The row number tells repeated rows of one id apart; it is fixed by storing.
    hashed = stored(rows.select(
        "id", F.col("same_prefix").isNotNull().alias("shared"),
        F.when(wanted, F.sha2(ascii_lower(F.col("text")), 256)).alias("sha"),
        F.monotonically_increasing_id().alias("row")))
    groups = (hashed.where("shared").groupBy("sha")
              .agg(F.max(F.struct("id", "row")).alias("top"), F.count("*").alias("n"))
              .where("n > 1").withColumnRenamed("sha", "group_sha"))
    alone = F.col("n").isNull()
    return (hashed.join(groups, F.col("sha") == F.col("group_sha"), "left")
            .select(F.col("id").alias(id_col),
                    F.when(alone, F.col("id")).otherwise(F.col("top.id")).alias("keep_id"),
                    F.coalesce("n", F.lit(1)).alias("group_size"),
                    (alone | (F.col("row") == F.col("top.row"))).alias("kept"),
                    F.col("sha").alias("text_sha256")))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, that with the largest id.

    All columns are kept.  Rows that share an id or have none count like others.
    """
    return without_rows(docs, id_col, lambda rows, row: exact_duplicates(
        rows, row, text_col).where("not kept").select(row))
