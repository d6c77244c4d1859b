"""Pack tokenized documents into few fixed-length training sequences.

Pieces of one length are interchangeable, so the problem is solved on the length
histogram alone: which combinations of lengths fill a sequence, and how often to
use each.  That linear program is solved by multiplicative weights, with a
knapsack over the capacity as pricing step, and rounded down; what rounding leaves
over is placed best-fit.  Spark then numbers the pieces of each length and looks
up their places in the plan.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimsmith.llm.storage import stored
from claimsmith.llm.tokens import segment_tokenizer, vocabulary_path

#: The token that closes each document.
END_ID = 0
#: Share of its scarcest length's demand that one use of a combination covers, and how far from the best price it may be.
STEP, SLACK = 0.5, 0.01
#: Exponent of a length in its first price: over 1, so that long pieces, which are hard to place, go first.
LONG_FIRST = 1.05
#: A length counts as covered once at most this share of its demand is left.
COVERED = 1e-9
#: Pieces of one length that one task numbers, about.
PIECES_PER_SHARD = 100_000

#: How a group of equal sequences is filled: pairs of a length and its copies.
Filling = tuple[tuple[int, int], ...]


def best_fills(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every room up to ``capacity``: the highest total price that fits, the last length of that choice, and the room before it.

    An unbounded knapsack over the rising ``lengths``.  A last length of 0 marks rooms that hold nothing.
    """
    value = np.zeros(capacity + 1)
    last, before = np.zeros(capacity + 1, np.int64), np.zeros(capacity + 1, np.int64)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for room in range(1, capacity + 1):
        value[room], last[room], before[room] = value[room - 1], last[room - 1], before[room - 1]
        if fitting[room]:
            own = lengths[: fitting[room]]
            totals = value[room - own] + prices[: fitting[room]]
            choice = int(np.argmax(totals))
            if totals[choice] > value[room]:
                value[room], last[room], before[room] = totals[choice], own[choice], room - own[choice]
    return value, last, before


def covering_program(demand: np.ndarray) -> dict[Filling, float]:
    """Fractional use of combinations that covers the whole demand with nearly as few sequences as possible.

    Lengths get cheaper as they are covered, and every combination within ``SLACK`` of the
    dearest one is used.  Each use covers the share ``STEP`` of some length, or all its rest,
    so there are at most ``1 / STEP`` uses per distinct length, however many pieces there are.
    """
    capacity = len(demand) - 1
    left, used = demand.astype(float), {}
    while len(wanted := np.flatnonzero(left > COVERED * demand)):
        prices = (wanted / capacity) ** LONG_FIRST * np.exp(left[wanted] / demand[wanted] - 1)
        value, last, before = best_fills(wanted, prices, capacity)
        near_best = prices + value[capacity - wanted] >= (1 - SLACK) * value[capacity]
        for length in wanted[near_best][::-1].tolist():
            copies, room = {length: 1}, capacity - length
            while last[room]:
                copies[int(last[room])] = copies.get(int(last[room]), 0) + 1
                room = before[room]
            if any(left[k] <= COVERED * demand[k] for k in copies):
                continue
            amount = min(min(left[k], STEP * demand[k]) / n for k, n in copies.items())
            for k, n in copies.items():
                left[k] -= amount * n
            filling = tuple(sorted(copies.items(), reverse=True))
            used[filling] = used.get(filling, 0.0) + float(amount)
    return used


def _best_fit(demand: np.ndarray) -> dict[Filling, int]:
    """Place what is left, longest first, each into the fullest sequence with room; equal sequences move as a group."""
    capacity = len(demand) - 1
    groups: dict[int, dict[Filling, int]] = {}

    def put(room: int, filling: Filling, count: int) -> None:
        if count:
            here = groups.setdefault(room, {})
            here[filling] = here.get(filling, 0) + count

    for length in range(capacity, 0, -1):
        left = int(demand[length])
        for room in [r for r in sorted(groups) if r >= length]:
            for filling, count in list(groups[room].items()):
                copies = room // length
                full = min(count, left // copies)
                part = left - full * copies if full < count and left - full * copies < copies else 0
                if full or part:
                    rest = count - full - bool(part)
                    del groups[room][filling]
                    put(room, filling, rest)
                    put(room - copies * length, (*filling, (length, copies)), full)
                    if part:
                        put(room - part * length, (*filling, (length, part)), 1)
                    left -= full * copies + part
                if not left:
                    break
            if not left:
                break
        per_sequence = capacity // length
        put(capacity - per_sequence * length, ((length, per_sequence),), left // per_sequence)
        if left % per_sequence:
            put(capacity - left % per_sequence * length, ((length, left % per_sequence),), 1)
    out: dict[Filling, int] = {}
    for fillings in groups.values():
        for filling, count in fillings.items():
            out[filling] = out.get(filling, 0) + count
    return out


def plan_sequences(demand: np.ndarray) -> list[tuple[Filling, int]]:
    """Fillings and how many sequences use each, so that every piece has exactly one place.

    ``demand[k]`` is the number of pieces of length ``k``; the last index is the capacity.
    """
    left, plan = demand.astype(np.int64).copy(), []
    for filling, amount in sorted(covering_program(left).items(), key=lambda x: -x[1]):
        count = min(int(amount + 1e-6), *(int(left[length]) // copies for length, copies in filling))
        if count:
            plan.append((filling, count))
            for length, copies in filling:
                left[length] -= count * copies
    return plan + list(_best_fit(left).items())


def places(plan: list[tuple[Filling, int]]) -> np.ndarray:
    """The plan by length: rows of (length, first number, copies, first sequence, offset), sorted."""
    rows, numbered, sequence = [], {}, 0
    for filling, count in plan:
        offset = 0
        for length, copies in filling:
            rows.append((length, numbered.get(length, 0), copies, sequence, offset))
            numbered[length] = numbered.get(length, 0) + count * copies
            offset += copies * length
        sequence += count
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def token_pieces(documents: DataFrame, capacity: int, path: str | None = None, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Tokenize every document, close it with ``END_ID`` and cut it where it exceeds ``capacity``.

    All pieces but a document's first are ``capacity`` long.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = segment_tokenizer(path or vocabulary_path())
        for batch in batches:
            owners, pieces, starts, lengths, checks = [], [], [], [], []
            for row, ids in enumerate(tokenizer.ids(batch.column(1))):
                ids = np.append(ids, np.uint32(END_ID)).astype("<u4")
                first = (len(ids) - 1) % capacity + 1
                for piece, start in enumerate([0, *range(first, len(ids), capacity)]):
                    part = ids[start : start + capacity if piece else first]
                    owners.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(len(part))
                    checks.append(zlib.crc32(part.tobytes()))
            yield pa.record_batch({"doc_id": batch.column(0).take(pa.array(owners, pa.int64())), "piece": pa.array(pieces, pa.int32()), "start": pa.array(starts, pa.int64()),
                                   "length": pa.array(lengths, pa.int64()), "ids_crc32": pa.array(checks, pa.int64())})

    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def packed_sequences(documents: DataFrame, capacity: int = 2048, path: str | None = None, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Place all documents in sequences of at most ``capacity`` tokens.

    Returns one row per piece of a document: ``doc_id``, ``piece``, ``start`` (its
    document's ids before it), ``length``, ``ids_crc32`` of the little-endian 32-bit ids,
    ``sequence_id`` and ``offset``.  Sequences are filled from 0 without gaps.

    A null or empty text is one piece holding only the closing token.  Repeated rows are
    packed as often as they occur.  The driver handles the length histogram only, which
    has ``capacity`` entries whatever the input.
    """
    pieces = stored(token_pieces(documents, capacity, path, text, doc_id))
    counted = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    demand = np.zeros(capacity + 1, np.int64)
    demand[list(counted)] = list(counted.values())
    table = places(plan_sequences(demand))

    shards = max(16, int(demand.sum()) // PIECES_PER_SHARD)
    split = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)))
    sizes = split.groupBy("length", "shard").count()
    earlier = Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("length", "shard", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    own = Window.partitionBy("length", "shard").orderBy("doc_id", "piece", "ids_crc32")
    numbered = split.withColumn("number", F.row_number().over(own) - 1).join(offsets, ["length", "shard"])
    numbered = numbered.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("number") + F.col("before")).alias("number"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = table[:, 0] << 48 | table[:, 1]
        for batch in batches:
            length, number = (batch.column(k).to_numpy() for k in (3, 5))
            _, first, copies, sequence, offset = table[np.searchsorted(keys, length << 48 | number, "right") - 1].T
            sequence = sequence + (number - first) // copies
            offset = offset + (number - first) % copies * length
            yield pa.record_batch([*batch.columns[:5], pa.array(sequence), pa.array(offset)], [*batch.schema.names[:5], "sequence_id", "offset"])

    return numbered.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packed_sequences(spark.read.parquet(f"{root}/documents.parquet"))
