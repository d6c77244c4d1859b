"""Find benchmark items inside documents by MinHash containment search.

An item of a few dozen words is a tiny part of a long document, so their whole
sets never look alike.  Items are therefore partitioned by size, and for each
size class a document is seen as overlapping windows of about an item's length:
a window that holds the item shares at least a third of its shingles, and equal
minima under one of the hash functions reveal it.  Every hit is then verified by
exact shingle containment over the whole document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.llm import words

#: Hash functions; an item contained whole is missed with a chance of (2/3) ** 40, about 1 in 10 million.
HASHES = 40
#: Items searched for in one pass over the documents, which bounds what is sent to each task.
ITEMS_PER_PASS = 10_000
_TABLE_BITS = 20
_ODD = words.mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
SCHEMA = "doc_id long, item_id long, shared_shingles long, item_shingles long, containment double"


class ItemIndex:
    """Shingle sets of some items and, by size class, their minima under every hash function."""

    def __init__(self, ids: list[int | None], texts: list[str | None], n: int):
        self.ids, self.sets = [], []
        base = 0
        for chunk in words.chunks(pa.array(texts, pa.large_string())):
            hashes, bounds = words.distinct(*words.shingles(chunk, n))
            for k in range(chunk.texts):
                if bounds[k] < bounds[k + 1]:
                    self.ids.append(ids[base + k])
                    self.sets.append(hashes[bounds[k] : bounds[k + 1]])
            base += chunk.texts
        by_class: dict[int, list[int]] = {}
        for item, shingles in enumerate(self.sets):
            by_class.setdefault(max(2, (len(shingles) - 1).bit_length()), []).append(item)
        self.classes = {}
        for size, items in sorted(by_class.items()):
            minima = np.array([[(self.sets[i] * odd).min() for i in items] for odd in _ODD])
            order = np.argsort(minima, axis=1)
            table = np.zeros(1 << _TABLE_BITS, bool)
            table[(minima & np.uint64((1 << _TABLE_BITS) - 1)).astype(np.int64)] = True
            self.classes[size] = (np.take_along_axis(minima, order, 1), np.array(items)[order], table)


def _candidates(hashes: np.ndarray, bounds: np.ndarray, index: ItemIndex) -> set[tuple[int, int]]:
    """Pairs of text and item that share a minimum in some window of the item's size class."""
    found: set[tuple[int, int]] = set()
    filled = np.flatnonzero(np.diff(bounds))
    if not len(filled) or not index.classes:
        return found
    mask = np.uint64((1 << _TABLE_BITS) - 1)
    for k, odd in enumerate(_ODD):
        level, blocks, starts, counts = 0, hashes * odd, bounds[filled], np.diff(bounds)[filled]
        for size, (minima, items, table) in index.classes.items():
            # Half a size class per block; three neighbouring blocks always hold an item of the class.
            step = 1 << (size - 1 - level)
            per_text = -(-counts // step)
            firsts = np.concatenate([[0], np.cumsum(per_text)])
            owner = np.repeat(np.arange(len(filled)), per_text)
            blocks = np.minimum.reduceat(blocks, starts[owner] + (np.arange(firsts[-1]) - firsts[owner]) * step)
            level, starts, counts = size - 1, firsts[:-1], per_text
            window = blocks.copy()
            for ahead in (1, 2):
                same = owner[ahead:] == owner[:-ahead]
                window[:-ahead] = np.where(same, np.minimum(window[:-ahead], blocks[ahead:]), window[:-ahead])
            hit = np.flatnonzero(table[(window & mask).astype(np.int64)])
            left, right = np.searchsorted(minima[k], window[hit]), np.searchsorted(minima[k], window[hit], "right")
            for at in np.flatnonzero(left < right):
                text = int(filled[owner[hit[at]]])
                found.update((text, int(item)) for item in items[k, left[at] : right[at]])
    return found


def contaminated(documents: DataFrame, items: DataFrame, text: str = "text", doc_id: str = "doc_id", item_text: str = "text",
                 item_id: str = "item_id", n: int = 5, containment: float = 0.8) -> DataFrame:
    """List the documents that contain benchmark items.

    A document contains an item when it holds at least ``containment`` of the item's
    distinct ``n``-word shingles (case folded).  Returns one row per pair: ``doc_id``,
    ``item_id``, ``shared_shingles``, ``item_shingles``, ``containment``.

    The items are read in passes of ``ITEMS_PER_PASS``; each pass scans the documents
    once and shuffles nothing.  Null and blank texts match nothing.  An item of fewer
    than ``n`` words matches only a document that consists of the same words.  Repeated
    rows of either table give repeated results; other columns are ignored.
    """
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    result = documents.sparkSession.createDataFrame([], SCHEMA)
    for index in _indexes(items, item_text, item_id, n):
        result = result.unionByName(rows.mapInArrow(_listing(index, containment, n), SCHEMA))
    return result


def _indexes(items: DataFrame, item_text: str, item_id: str, n: int) -> Iterator[Broadcast]:
    """The items in blocks, each sent to the executors once."""
    rows = items.select(F.col(item_id).cast("long"), F.col(item_text)).toLocalIterator()
    for block in batched(rows, ITEMS_PER_PASS):
        yield items.sparkSession.sparkContext.broadcast(ItemIndex([r[0] for r in block], [r[1] for r in block], n))


def _hits(column: pa.Array, index: ItemIndex, containment: float, n: int) -> Iterator[tuple[int, int, int]]:
    """Row, item and number of common shingles of every verified hit."""
    for chunk in words.chunks(column):
        hashes, bounds = words.shingles(chunk, n)
        for row, item in sorted(_candidates(hashes, bounds, index)):
            common = int(np.isin(index.sets[item], hashes[bounds[row] : bounds[row + 1]]).sum())
            if common >= containment * len(index.sets[item]):
                yield chunk.first + row, item, common


def _listing(shared: Broadcast, containment: float, n: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index: ItemIndex = shared.value
        for batch in batches:
            hits = np.array([*_hits(batch.column(1), index, containment, n)], np.int64).reshape(-1, 3)
            sizes = np.array([len(index.sets[item]) for item in hits[:, 1]], np.int64)
            yield pa.record_batch({
                "doc_id": batch.column(0).take(pa.array(hits[:, 0])), "item_id": pa.array([index.ids[item] for item in hits[:, 1]], pa.int64()),
                "shared_shingles": pa.array(hits[:, 2]), "item_shingles": pa.array(sizes), "containment": pa.array(hits[:, 2] / sizes)})

    return search


def without_contaminated(documents: DataFrame, items: DataFrame, text: str = "text", n: int = 5, containment: float = 0.8) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns; they are filtered where they are read."""
    at, schema = documents.columns.index(text), documents.schema

    def clean(shared: Broadcast):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                kept = np.ones(len(batch), bool)
                kept[[row for row, _, _ in _hits(batch.column(at), shared.value, containment, n)]] = False
                yield batch.filter(pa.array(kept))

        return keep

    for index in _indexes(items, "text", "item_id", n):
        documents = documents.mapInArrow(clean(index), schema)
    return documents


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """All pairs of a document and a benchmark item that it contains."""
    return contaminated(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
