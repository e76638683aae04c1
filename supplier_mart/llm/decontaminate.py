"""Benchmark items inside documents, found although up to a few characters differ.

An item may differ by a share of its length, its error budget.  Cut into one
piece more than the budget allows errors, at least one piece of a leaked item
is unchanged.  All pieces are searched at once with an Aho-Corasick automaton,
and the text around each hit is compared with the whole item by Myers'
bit-parallel edit distance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from supplier_mart.llm.common import whole, without_rows

ERROR_RATE = 0.06
BLOCK_CHARS = 2_000_000

# ASCII characters other than letters and digits separate words.
_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def normalise(text: str) -> str:
    """Lower-cased words joined by single blanks, one character for each UTF-8 byte."""
    words = text.lower().encode("utf-8", "replace").translate(_WORDS).split()
    return (b" " + b" ".join(words) + b" ").decode("latin-1") if words else ""


def distance(item: str, text: str) -> int:
    """Fewest edits that turn ``item`` into some part of ``text`` (Myers 1999).

    Each column of the edit table is held as the bits where it rises and falls.
    """
    size = len(item)
    full, last = (1 << size) - 1, 1 << (size - 1)
    places: dict[str, int] = defaultdict(int)
    for i, c in enumerate(item):
        places[c] |= 1 << i
    rises, falls, score = full, 0, size
    best = score
    for c in text:
        equal = places.get(c, 0)
        across = (((equal & rises) + rises) ^ rises) | equal
        up = falls | (full & ~(across | rises))
        down = rises & across
        if up & last:
            score += 1
        elif down & last:
            score -= 1
            best = min(best, score)
        up, down = (up << 1) & full, (down << 1) & full
        level = equal | falls
        rises = down | (full & ~(level | up))
        falls = up & level
    return best


class ItemFinder:
    """Searches texts for all items of one block."""

    def __init__(self, items: list[str], error_rate: float):
        self.items = [normalise(item) for item in items]
        self.budgets = [int(len(item) * error_rate) for item in self.items]
        self.pieces = ahocorasick.Automaton()
        where: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for number, (item, budget) in enumerate(zip(self.items, self.budgets, strict=True)):
            edges = [len(item) * i // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(edges, edges[1:], strict=False):
                if end > start:
                    where[item[start:end]].append((number, start))
        for piece, places in where.items():
            self.pieces.add_word(piece, (len(piece), places))
        self.pieces.make_automaton()

    def search(self, text: str) -> dict[int, int]:
        """Numbers of the items in ``text`` with their edit distance."""
        text = normalise(text)
        starts: dict[int, list[int]] = defaultdict(list)
        if text and len(self.pieces):
            for end, (size, places) in self.pieces.iter(text):
                for number, offset in places:
                    starts[number].append(end + 1 - size - offset)
        found = {}
        for number, at in starts.items():
            best = self._closest(text, number, sorted(at))
            if best <= self.budgets[number]:
                found[number] = best
        return found

    def _closest(self, text: str, number: int, starts: list[int]) -> int:
        item, budget = self.items[number], self.budgets[number]
        if item in text:
            return 0
        best, done = budget + 1, -1
        for start in starts:
            low, high = max(0, start - budget), start + len(item) + budget
            if high > done:  # hits of one place share a window
                done = high + budget
                best = min(best, distance(item, text[low:done]))
        return best


def find_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
               text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
               error_rate: float = ERROR_RATE) -> DataFrame:
    """Rows of document id, item id and ``edits`` for every item found in a document.

    Case, punctuation and blanks do not count.  An item is found if at most
    ``error_rate`` of its characters have to be edited.  Null and empty texts
    and items match nothing.  Repeated rows give repeated results, other columns
    are ignored, and an empty table on either side gives an empty result.

    The benchmark is searched in blocks of about ``BLOCK_CHARS`` characters, so
    what is sent to the tasks stays small however long it is.
    """
    items = benchmark.select(F.col(item_id_col).alias("item"), whole(item_text_col).alias("text"))
    total = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    count = total // BLOCK_CHARS + 1
    texts = docs.select(F.col(id_col).alias("doc"), whole(text_col).alias("text"))
    schema = StructType([StructField(id_col, texts.schema["doc"].dataType),
                         StructField(item_id_col, items.schema["item"].dataType),
                         StructField("edits", IntegerType())])
    found = None
    for number in range(count):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(count)) == number).collect()
        block = docs.sparkSession.sparkContext.broadcast(
            ([r["item"] for r in rows], [r["text"] for r in rows]))

        def search(batches: Iterator[pd.DataFrame], block=block) -> Iterator[pd.DataFrame]:
            ids, item_texts = block.value
            finder = ItemFinder(item_texts, error_rate)
            for batch in batches:
                hits = [(doc, ids[n], edits)
                        for doc, text in zip(batch["doc"], batch["text"], strict=True)
                        for n, edits in finder.search(text).items()]
                yield pd.DataFrame(hits, columns=schema.names)

        part = texts.mapInPandas(search, schema)
        found = part if found is None else found.unionByName(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item.

    Each row is judged by its own text, whatever its id.
    """
    return without_rows(docs, id_col, lambda rows, row: find_items(
        rows.withColumn(row, F.col(row)["number"]), benchmark, row, text_col, **options)
        .select(F.struct(F.col(row).alias("number"))))
