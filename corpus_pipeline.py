"""Prepare a training corpus: from raw documents to a mixture of clean, distinct ones.

Each stage takes ``(spark, docs, location)`` and returns the documents that it
keeps.  ``run`` stores every stage's result in the shared checkpoint folder and
reads it back for the next, so a lost executor never repeats finished stages.
A stage's copy is deleted once the next one is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplier_mart.llm.common import stored_in_turn
from supplier_mart.llm.decontaminate import drop_contaminated
from supplier_mart.llm.exact_dedup import drop_exact_duplicates
from supplier_mart.llm.language_id import drop_unidentified
from supplier_mart.llm.mixing import mix
from supplier_mart.llm.simhash import drop_near_duplicates
from supplier_mart.sources.tables import read_table


def identified(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents in a recognisable language."""
    return drop_unidentified(docs)


def distinct(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_duplicates(docs)


def dissimilar(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return drop_near_duplicates(docs, shingle=4, distance=4)


def uncontaminated(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, read_table(spark, location, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents in the target mix of sources, repeated as often as they are taken."""
    return mix(docs, weights=(3, 1, 2), share=1.5, most_copies=2)


STAGES = [
    ("language identification", identified),
    ("exact deduplication", distinct),
    ("near deduplication", dissimilar),
    ("benchmark decontamination", uncontaminated),
    ("source mixture", mixed),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the ``documents`` table at ``location``."""
    return stored_in_turn(spark, read_table(spark, location, "documents"), [
        lambda docs, stage=stage: stage(spark, docs, location) for _, stage in STAGES])
