"""The text operators applied to whole tables, each a function of (spark, source_location)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from supplier_mart.llm.byte_bpe import read_ranks, round_trip
from supplier_mart.llm.collocations import collocations
from supplier_mart.llm.common import fold
from supplier_mart.llm.decontaminate import find_items
from supplier_mart.llm.exact_dedup import exact_duplicates
from supplier_mart.llm.language_id import identify_languages
from supplier_mart.llm.lm_scoring import score_texts
from supplier_mart.llm.mixing import mixture_report
from supplier_mart.llm.ranked_search import rank_documents
from supplier_mart.llm.secret_scan import secret_report
from supplier_mart.llm.simhash import near_duplicates
from supplier_mart.llm.toxicity import score_toxicity
from supplier_mart.llm.url_filter import judge_urls
from supplier_mart.sources.tables import read_table


def exact_dedup(spark: SparkSession, source_location: str) -> DataFrame:
    """Every document with the copy that stays for its text."""
    return exact_duplicates(read_table(spark, source_location, "documents"), hash_all=True)


def url_verdicts(spark: SparkSession, source_location: str) -> DataFrame:
    """Every page's url judged by the rules below: the longest one that fits decides."""
    return judge_urls(read_table(spark, source_location, "pages"),
                      allow=[("com", "/"), ("www.example.com", "/en/")],
                      block=[("example.com", "/en/"), ("net", "/es/"), ("net", "/fr/")])


def source_mixture(spark: SparkSession, source_location: str) -> DataFrame:
    """Words taken from every document when sources are mixed 3 : 1 : 2 to 150% of the corpus."""
    return mixture_report(read_table(spark, source_location, "documents"),
                          weights=(3, 1, 2), share=1.5, most_copies=2)


def language_id(spark: SparkSession, source_location: str) -> DataFrame:
    """Language of every document, learned from three folds of four by document id."""
    docs = read_table(spark, source_location, "documents")
    held_out = fold("doc_id", 4) == 2
    return identify_languages(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def simhash_near_dedup(spark: SparkSession, source_location: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate group."""
    return near_duplicates(read_table(spark, source_location, "documents"), shingle=4, distance=4)


def secret_scan(spark: SparkSession, source_location: str) -> DataFrame:
    """Known forms of secrets and random-looking tokens in every document."""
    return secret_report(read_table(spark, source_location, "documents"))


def benchmark_leaks(spark: SparkSession, source_location: str) -> DataFrame:
    """Every benchmark item found in a document, with the number of edits between them."""
    return find_items(read_table(spark, source_location, "documents"),
                      read_table(spark, source_location, "benchmark"))


def lm_scores(spark: SparkSession, source_location: str) -> DataFrame:
    """Model scores of every document, learned from six folds of seven by document id."""
    docs = read_table(spark, source_location, "documents")
    held_out = fold("doc_id", 7) == 2
    scored = score_texts(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def toxicity(spark: SparkSession, source_location: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four folds of five by id."""
    docs = read_table(spark, source_location, "documents")
    labels = read_table(spark, source_location, "labels")
    held_out = fold("doc_id", 5) == 0
    return score_toxicity(docs, labels, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted")


def byte_bpe(spark: SparkSession, source_location: str) -> DataFrame:
    """Every document encoded by a public vocabulary of 50,256 tokens and decoded again."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return round_trip(read_table(spark, source_location, "documents"), ranks)


def ranked_search(spark: SparkSession, source_location: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return rank_documents(read_table(spark, source_location, "documents"),
                          read_table(spark, source_location, "benchmark"))


def phrase_collocations(spark: SparkSession, source_location: str) -> DataFrame:
    """The 2,000 strongest collocations of each language of the documents."""
    return collocations(read_table(spark, source_location, "documents"))
