"""The best documents for each query text, ranked by their terms.

Documents become vectors of term frequencies, restricted to the terms of the
queries.  Tasks arrange them in trees: with the most frequent terms first,
documents that begin with the same terms share a path.  The greatest frequency
of every term below a branch and the shortest document there bound what any of
its documents can score.  Going down depth first, a query leaves a branch as
soon as it can't reach the scores that it has found already.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplier_mart.llm.common import parts, stored, whole

# Letters, digits and all but ASCII make up terms; only A-Z are lower-cased.
TERM_BYTES = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
VOCABULARY = 1_000_000  # terms of the queries that are sent to tasks, to restrict vectors
CELLS = 1 << 22  # terms times queries that are searched for in one pass
TREE = 1 << 20  # terms in the tree of a task


def term_vectors(texts: DataFrame, id_col: str, text_col: str,
                 only: set[bytes] | None = None) -> DataFrame:
    """``id``, ``n`` (terms with repeats), ``terms`` and their frequencies ``tf``.

    ``only`` restricts ``terms``, not ``n``.  A null text has no terms.
    """
    wanted = texts.sparkSession.sparkContext.broadcast(only)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        only = wanted.value
        for batch in batches:
            for part in parts(batch, pc.binary_length(batch.column(1)), 1 << 23):
                totals, ends, terms, times = [], [0], [], []
                for text in part.column(1).to_pylist():
                    found = text.encode("utf-8", "replace").translate(TERM_BYTES).split()
                    totals.append(len(found))
                    seen = Counter(found)
                    kept = seen.keys() if only is None else seen.keys() & only
                    terms.extend(kept)
                    times.extend(map(seen.__getitem__, kept))
                    ends.append(len(terms))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(totals, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                              pa.array(terms, pa.binary()).cast(pa.string())),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                              pa.array(times, pa.int64()))],
                    ["id", "n", "terms", "tf"])

    rows = texts.select(F.col(id_col).alias("id"), whole(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {kind}, n long, terms array<string>, tf array<long>")


class Queries:
    """Queries searched for together: their terms, the most frequent first, and weights."""

    def __init__(self, documents: int):
        self.documents = documents
        self.numbers: list[int] = []
        self.wanted: list[dict[str, int]] = []
        self.held_by: dict[str, int] = {}

    def fits(self, terms: list) -> bool:
        return not self.numbers or (
            (len(self.numbers) + 1) * (len(self.held_by) + len(terms)) <= CELLS)

    def add(self, number: int, terms: list) -> None:
        self.numbers.append(number)
        self.wanted.append({t.term: t.tf for t in terms})
        self.held_by.update((t.term, t.df) for t in terms)

    def tables(self) -> tuple[list[str], np.ndarray]:
        """Terms, and for each term and query the weight times its repeats in the query."""
        order = sorted(self.held_by, key=lambda t: (-self.held_by[t], t))
        place = {t: i for i, t in enumerate(order)}
        weights = np.zeros((len(order), len(self.numbers)), np.int64)
        for q, terms in enumerate(self.wanted):
            for term, times in terms.items():
                weights[place[term], q] = times * math.floor(1000 * math.log(
                    (2 * self.documents + 2) / (2 * self.held_by[term] + 1)))
        return order, weights


class Tree:
    """Documents in the order of their term vectors, so that each branch is a run of them."""

    def __init__(self, batch: pa.RecordBatch, vocabulary: pa.Array):
        ids, lengths, terms, tf = (batch.column(i) for i in range(4))
        places = pc.index_in(terms.flatten(), vocabulary)
        known = pc.is_valid(places).to_numpy(zero_copy_only=False)
        rows = np.repeat(np.arange(len(ids)), pc.list_value_length(terms))[known]
        places = pc.drop_null(places).to_numpy()
        within = np.lexsort((places, rows))
        places, tf = places[within], tf.flatten().to_numpy()[known][within]
        ends = np.cumsum(np.bincount(rows, minlength=len(ids)))
        vectors = np.split(places, ends[:-1])
        keys = [v.astype(">u4").tobytes() for v in vectors]
        order = sorted(range(len(ids)), key=keys.__getitem__)
        times = np.split(tf, ends[:-1])
        self.ids = ids.take(pa.array(order)).to_pylist()
        self.lengths = lengths.to_numpy()[order]
        self.terms = np.concatenate([vectors[i] for i in order])
        self.tf = np.concatenate([times[i] for i in order])
        self.starts = np.cumsum([0, *(len(vectors[i]) for i in order)])
        # How many first terms each document shares with the one before it.
        self.shared = np.array([0, *(_common(vectors[i], vectors[j])
                                     for i, j in zip(order, order[1:], strict=False))])
        self.most = np.zeros(len(vocabulary), np.int64)

    def bounds(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Terms of a branch, and the most that each can add to a score, before weights."""
        run = slice(self.starts[start], self.starts[end])
        terms, tf = self.terms[run], self.tf[run]
        if end - start > 1:
            np.maximum.at(self.most, terms, tf)
            terms = np.unique(terms)
            tf = self.most[terms]
            self.most[terms] = 0
        return terms, 1_000_000_000 * tf // (1000 * tf + 8 * self.lengths[start:end].min())

    def branches(self, start: int, end: int) -> Iterator[tuple[int, int]]:
        """The runs in which the documents of a branch part."""
        shared = self.shared[start + 1:end]
        cuts = [start, *(np.flatnonzero(shared == shared.min()) + start + 1).tolist(), end]
        return zip(cuts, cuts[1:], strict=False)


def _common(a: np.ndarray, b: np.ndarray) -> int:
    size = min(len(a), len(b))
    differ = a[:size] != b[:size]
    return int(differ.argmax()) if differ.any() else size


class Best:
    """The ``k`` best documents of each query so far, and the least score that still counts."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.found: list[list[tuple]] = [[] for _ in range(queries)]
        self.least = np.ones(queries, np.int64)

    def offer(self, query: int, score: int, doc_id: int | None) -> None:
        found = self.found[query]
        entry = (score, -math.inf if doc_id is None else -doc_id)
        if len(found) < self.k:
            heapq.heappush(found, entry)
        else:
            heapq.heappushpop(found, entry)
        if len(found) == self.k:
            self.least[query] = found[0][0]


def search(tree: Tree, weights: np.ndarray, best: Best) -> None:
    """Go through the tree depth first, with the queries that can still gain from a branch."""
    size = len(tree.ids)
    branches = [(0, size, 2 * size, np.arange(weights.shape[1]))] if size else []
    while branches:
        start, end, judged, queries = branches.pop()
        # A branch little smaller than one above it has much the same bounds.
        if end - start == 1 or 2 * (end - start) <= judged:
            judged = end - start
            terms, most = tree.bounds(start, end)
            scores = most @ weights[terms[:, None], queries]
            reached = scores >= best.least[queries]
            queries, scores = queries[reached], scores[reached]
        if end - start > 1:
            if len(queries):
                branches.extend((*run, judged, queries) for run in tree.branches(start, end))
        else:
            for query, score in zip(queries.tolist(), scores.tolist(), strict=True):
                best.offer(query, score, tree.ids[start])


def best_documents(vectors: DataFrame, queries: Queries, k: int) -> DataFrame:
    """The ``k`` best documents of each task for each query: ``number``, ``doc``, ``score``."""
    model = vectors.sparkSession.sparkContext.broadcast((queries.numbers, *queries.tables()))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, terms, weights = model.value
        vocabulary, best = pa.array(terms, pa.string()), Best(len(numbers), k)
        for batch in batches:
            for part in parts(batch, pc.list_value_length(batch.column(2)), TREE):
                search(Tree(part, vocabulary), weights, best)
        rows = [(number, None if doc == -math.inf else -doc, score)
                for number, found in zip(numbers, best.found, strict=True)
                for score, doc in found]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], pa.int64()) for i in range(3)],
            ["number", "doc", "score"])

    return vectors.mapInArrow(find, "number long, doc long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id",
                   item_id: str = "item_id", text_col: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for every item.

    Returns the item's id, ``rank`` from 1, the document's id (a whole number)
    and ``score``.  Rare terms weigh most, repeats in a document add less and
    less, and short documents gain.  Equal scores are ranked by the document's
    id, nulls last.  Null texts have no terms.  Items equal in id and text count
    once; other items that share an id are each ranked on their own.  Repeated
    documents are documents of their own.  Other columns are ignored, and if
    either table is empty, so is the result.

    Vectors are made in one pass over the texts.  They hold only the terms of
    the items, unless these have more than ``VOCABULARY`` different ones.
    """
    spark = docs.sparkSession
    asked = stored(term_vectors(items.select(item_id, text_col).distinct(), item_id, text_col)
                   .select(F.monotonically_increasing_id().alias("number"), "*"))
    wanted = asked.select(F.explode("terms")).distinct().limit(VOCABULARY + 1).toArrow()
    vectors = stored(term_vectors(
        docs.withColumn(doc_id, F.col(doc_id).cast("long")), doc_id, text_col,
        set(wanted.column(0).cast(pa.binary()).to_pylist())
        if len(wanted) <= VOCABULARY else None))
    documents, length = vectors.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    spread = vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(
        F.count("*").alias("df"))
    terms = (asked.select("number", F.explode(F.arrays_zip("terms", "tf")).alias("t"))
             .select("number", F.col("t.terms").alias("term"), "t.tf").join(spread, "term")
             .groupBy("number").agg(F.collect_list(F.struct("term", "tf", "df")).alias("terms")))
    sized = vectors.where(F.size("terms") > 0).select(
        "id", F.expr(f"25 + (75 * n * {documents}L) div {length or 1}L").alias("m"),
        "terms", "tf")
    found = spark.createDataFrame([], "number long, doc long, score long")
    queries = Queries(documents)
    for row in stored(terms).toLocalIterator():
        if not queries.fits(row.terms):
            found = found.union(stored(best_documents(sized, queries, k)))
            queries = Queries(documents)
        queries.add(row.number, row.terms)
    if queries.numbers:
        found = found.union(best_documents(sized, queries, k))
    order = Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(asked.select("number", F.col("id").alias("item")), "number")
            .select(F.col("item").alias(item_id), "rank", F.col("doc").alias(doc_id), "score"))
