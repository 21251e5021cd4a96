"""Benchmark passages inside documents, with a budget of edits.

A test item may differ from the passage in up to k edits. Cut into k + 1 pieces, at least
one piece then stands unchanged in the document. So all pieces are searched exactly, in
one scan of each text, and around each hit a bit-parallel edit distance (Myers, 1999)
decides whether the whole item is there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

ERROR_RATE = 0.08
# Test items are searched in blocks of this many characters, one scan of the documents each.
BLOCK_CHARACTERS = 4_000_000


def plain(text: str | None) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join((text or "").lower().split())


def pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """``errors`` + 1 pieces of nearly equal length, with their offsets."""
    edges = [len(item) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(edges, edges[1:], strict=False)]


def closest(item: str, text: str) -> tuple[int, int]:
    """The smallest edit distance between ``item`` and any part of ``text``, and where that part ends."""
    full = (1 << len(item)) - 1
    top = 1 << (len(item) - 1)
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    rises, falls, distance = full, 0, len(item)
    best, end = distance, 0
    for at, c in enumerate(text, 1):
        match = places.get(c, 0)
        diagonal = (((match & rises) + rises) ^ rises) | match | falls
        up = falls | ~(diagonal | rises) & full
        down = rises & diagonal
        if up & top:
            distance += 1
        elif down & top:
            distance -= 1
        up, down = up << 1 & full, down << 1 & full  # a part may begin anywhere in the text
        rises = (down | ~(diagonal | up)) & full
        falls = up & diagonal
        if distance < best:
            best, end = distance, at
    return best, end


def stands_alone(text: str, start: int, end: int) -> bool:
    """False if the part of the text begins or ends inside a word."""
    begins_inside = start > 0 and text[start - 1].isalnum() and text[start].isalnum()
    return not begins_inside and not (end < len(text) and text[end - 1].isalnum() and text[end].isalnum())


class ItemIndex:
    """All pieces of some test items, searchable in one scan."""

    def __init__(self, items: list[tuple[object, str]], error_rate: float):
        self.items = [(key, text, int(len(text) * error_rate)) for key, text in items]
        found: dict[str, list[tuple[int, int]]] = {}
        for i, (_, text, errors) in enumerate(self.items):
            for offset, piece in pieces(text, errors):
                found.setdefault(piece, []).append((i, offset))
        self.scan = ahocorasick.Automaton()
        for piece, owners in found.items():
            self.scan.add_word(piece, (len(piece), owners))
        self.scan.make_automaton()

    def find(self, text: str) -> Iterator[tuple[object, int, int]]:
        """Key of each item in ``text``, the least number of edits and where the first such passage ends."""
        tried: dict[int, int] = {}  # where the last stretch compared with an item begins
        best: dict[int, tuple[int, int]] = {}
        for last, (length, owners) in self.scan.iter(text):
            for i, offset in owners:
                key, item, errors = self.items[i]
                start = last + 1 - length - offset
                if not errors and not stands_alone(text, start, last + 1):
                    continue
                if i in tried and tried[i] <= start <= tried[i] + errors:
                    continue  # any passage around this piece lies in that stretch
                # A passage begins up to `errors` from where this piece, or one skipped later, puts it.
                low, high = max(0, start - errors), start + len(item) + 3 * errors
                tried[i] = start
                distance, end = closest(item, text[low:high])
                if distance <= errors and (i not in best or distance < best[i][0]):
                    best[i] = distance, low + end
        for i, (distance, end) in best.items():
            yield self.items[i][0], distance, end


@lru_cache(maxsize=2)
def _index(items: tuple, error_rate: float) -> ItemIndex:
    return ItemIndex(list(items), error_rate)


def _blocks(benchmark: DataFrame) -> Iterator[tuple]:
    block, held = [], 0
    for row in benchmark.select("item_id", F.col("text").cast("string")).toLocalIterator():
        text = plain(row["text"])
        if not text:
            continue
        if block and held + len(text) > BLOCK_CHARACTERS:
            yield tuple(block)
            block, held = [], 0
        block.append((row["item_id"], text))
        held += len(text)
    if block:
        yield tuple(block)


def find_passages(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """Every test item found in a document: doc_id, item_id, edits, ends_at.

    Case and white space don't count. An item of n characters may differ by up to
    ``error_rate`` x n edits; one too short for any must stand there as whole words. ``ends_at`` is the character at which the best passage ends
    in the text with single spaces. Each document and item pair gives one row, rows that
    repeat a document included. Empty and null items and texts match nothing.
    """
    spark = docs.sparkSession
    key = docs.schema["doc_id"].dataType.simpleString()
    item_key = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {key}, item_id {item_key}, edits int, ends_at int"
    texts = docs.select("doc_id", F.col("text").cast("string"))
    none = spark.createDataFrame([], schema)

    def searcher(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = _index(shared.value, error_rate)
            for batch in batches:
                rows = [
                    (doc.as_py(), *hit)
                    for doc, text in zip(batch.column(0), batch.column(1), strict=True)
                    for hit in index.find(plain(text.as_py()))
                ]
                if rows:
                    yield pa.RecordBatch.from_pylist(
                        [dict(zip(("doc_id", "item_id", "edits", "ends_at"), r, strict=True)) for r in rows], schema=arrow
                    )

        return run

    arrow = to_arrow_schema(none.schema)
    parts = [texts.mapInArrow(searcher(spark.sparkContext.broadcast(b)), schema) for b in _blocks(benchmark)]
    return reduce(DataFrame.union, parts) if parts else none


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """Keep the documents in which no test item was found; all columns stay.

    Rows that share an id are one document. Rows without an id stay.
    """
    found = find_passages(docs, benchmark, error_rate).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti")
