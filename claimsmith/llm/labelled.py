"""Fit the trained classifiers on all labelled documents, and turn their scores into probabilities.

No task and no driver ever holds all labelled texts.  They are dealt into groups by a
hash of their id; a model is trained on each group from the same start, and the models are
averaged.  A fifth of the labelled texts is kept from training and calibrates the scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsmith.llm.storage import Scratch, small_batches

#: Text of a group, in bytes; this bounds the memory of a task that trains.
GROUP_BYTES = 8 << 20
#: Vectors are added up in blocks of so many numbers, so that no task adds up all of them.
_BLOCK = 1 << 15
_BLOCKS = "block long, numbers binary"


def _in_blocks(vector: np.ndarray) -> dict[str, pa.Array]:
    """The numbered blocks of a vector that hold anything but zeros."""
    filled = {k: part.tobytes() for k in range(-(-len(vector) // _BLOCK)) if (part := vector[k * _BLOCK : (k + 1) * _BLOCK].astype(np.float64)).any()}
    return {"block": pa.array(filled.keys(), pa.int64()), "numbers": pa.array(filled.values(), pa.binary())}


def _total(blocks: DataFrame, size: int) -> np.ndarray:
    """The sum of all vectors whose blocks are given."""

    def add(table: pa.Table) -> pa.Table:
        # Added in a fixed order, so that rounding does not depend on which task ended first.
        parts = sorted(table["numbers"].to_pylist())
        return pa.table({"block": table["block"][:1], "numbers": pa.array([sum(np.frombuffer(part) for part in parts).tobytes()], pa.binary())})

    out = np.zeros(size)
    for row in blocks.groupBy("block").applyInArrow(add, _BLOCKS).collect():
        out[row.block * _BLOCK : (row.block + 1) * _BLOCK] = np.frombuffer(row.numbers)
    return out


@dataclass(frozen=True)
class LabelledTexts:
    """Stored rows (doc_id, text, lang, label, calibrates, group) and how many other rows than calibrating ones each class has."""

    rows: DataFrame
    others: int
    marked: int
    groups: int

    def total(self, vector: Callable[[pa.Array, np.ndarray], np.ndarray], size: int) -> np.ndarray:
        """The sum of ``vector(texts, labels)`` over all training rows."""

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = np.zeros(size)
            for batch in batches:
                own += vector(batch.column(0), batch.column(1).to_numpy(zero_copy_only=False))
            yield pa.record_batch(_in_blocks(own))

        return _total(self.rows.where("not calibrates").select("text", "label").mapInArrow(add, _BLOCKS), size)

    def average(self, train: Callable[[pa.Array, np.ndarray], np.ndarray], size: int) -> np.ndarray:
        """The mean of ``train(texts, labels)`` over the groups of training rows."""

        def fit(rows: list[pa.RecordBatch]) -> np.ndarray:
            group = pa.Table.from_batches(rows).sort_by([("doc_id", "ascending"), ("text", "ascending"), ("label", "ascending")])
            return np.append(train(group["text"].combine_chunks(), group["label"].to_numpy()), 1)

        def fit_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # The rows of a group lie side by side in one file, so texts need not move again.
            own, rows, current = np.zeros(size + 1), [], None
            for batch in batches:
                ids = batch["group"].to_numpy()
                starts = [0, *(np.flatnonzero(np.diff(ids)) + 1), len(ids)]
                for start, end in zip(starts[:-1], starts[1:], strict=True):
                    if start == end:
                        continue
                    if rows and ids[start] != current:
                        own += fit(rows)
                        rows = []
                    rows.append(batch.slice(start, end - start))
                    current = ids[start]
            if rows:
                own += fit(rows)
            yield pa.record_batch(_in_blocks(own))

        learnt = _total(self.rows.where("not calibrates").select("doc_id", "text", "label", "group").mapInArrow(fit_all, _BLOCKS), size + 1)
        return learnt[:-1] / learnt[-1]

    def judged(self, raw: Callable[[pa.Array], np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Raw scores of the calibrating rows to two places, with label, language and number of rows of each."""

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                scores = np.round(np.clip(raw(batch.column(0)), -30, 30), 2)
                yield pa.record_batch({"score": pa.array(scores, pa.float64()), "label": batch.column(1), "lang": batch.column(2)})

        scored = self.rows.where("calibrates").select("text", "label", F.coalesce("lang", F.lit("")).alias("lang"))
        found = scored.mapInArrow(score, "score double, label double, lang string").groupBy("score", "label", "lang").count().toArrow()
        found = found.sort_by([(name, "ascending") for name in ("score", "label", "lang")])
        return tuple(found[name].to_numpy() for name in ("score", "label", "lang", "count"))


@contextmanager
def labelled_texts(documents: DataFrame, labels: DataFrame, label: str) -> Iterator[LabelledTexts]:
    """All texts with a label of 0 or 1, stored until the block ends."""
    named = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("double").alias("label")).distinct()
    language = F.col("lang") if "lang" in documents.columns else F.lit(None).cast("string")
    texts = documents.select("doc_id", "text", language.alias("lang")).where(F.length("text") > 0)
    calibrates = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    # Only ids and lengths move to find the number of groups; texts then move once, to their label and their group alike.
    lengths = texts.where(~calibrates).select("doc_id", F.octet_length("text").alias("bytes"))
    learnt = lengths.join(named, "doc_id").agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    groups = max(1, -(-learnt // GROUP_BYTES))
    joined = texts.repartition(groups, "doc_id").join(named.repartition(groups, "doc_id"), "doc_id")
    scratch = Scratch(documents.sparkSession)
    # The texts lie beside their shuffled copy on disk, so they are packed tighter than usual.
    rows = scratch.store("labelled", joined.withColumns({"calibrates": calibrates, "group": F.spark_partition_id()}), compression="zstd")
    try:
        size = rows.where("not calibrates").agg(F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)).first()
        with small_batches(documents.sparkSession):
            yield LabelledTexts(rows, size[0], size[1], groups)
    finally:
        scratch.drop("labelled")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def calibration(scores: np.ndarray, labels: np.ndarray, counts: np.ndarray | None = None) -> tuple[float, float]:
    """Slope and shift that turn raw scores into probabilities (Platt scaling by Newton's method, held near slope 1).

    ``counts`` tells how many texts each score and label stand for, 1 by default.
    """
    if len(np.unique(labels)) < 2:
        return 1.0, 0.0
    x = np.stack([scores, np.ones_like(scores)], 1)
    counts = np.ones_like(scores) if counts is None else counts
    marked, others = (counts * labels).sum(), (counts * (1 - labels)).sum()
    target = np.where(labels > 0, (marked + 1) / (marked + 2), 1 / (others + 2))
    fit = np.array([1.0, 0.0])
    for _ in range(50):
        p = sigmoid(x @ fit)
        hessian = (x * (counts * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (counts * (p - target)) + 0.1 * (fit - [1, 0]))
        fit -= step / max(1.0, float(np.abs(step).max()))  # short steps, as separable scores overshoot
    return float(fit[0]), float(fit[1])


class Adam:
    """Adam updates for a list of arrays, in place."""

    def __init__(self, arrays: list[np.ndarray], rate: float):
        self.arrays, self.rate, self.step = arrays, rate, 0
        self.means = [np.zeros_like(a) for a in arrays]
        self.squares = [np.zeros_like(a) for a in arrays]

    def update(self, gradients: list[np.ndarray]) -> None:
        self.step += 1
        for array, gradient, mean, square in zip(self.arrays, gradients, self.means, self.squares, strict=True):
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient**2 - square)
            array -= self.rate * (mean / (1 - 0.9**self.step)) / (np.sqrt(square / (1 - 0.999**self.step)) + 1e-8)
