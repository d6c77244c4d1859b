"""Keep well-written documents: counting rules and a calibrated n-gram classifier.

The counts are exact and cover the whole text.  The classifier is a logistic
regression on hashed word, word-pair and character n-grams, trained on labelled
rows; a text's raw score is the mean weight of its n-grams, so long and short
texts are judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.llm import words
from claimsmith.llm.labelled import Adam, calibration, labelled_texts, sigmoid

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A document is kept from this probability of good quality on.
THRESHOLD = 0.5
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: Hashed weights: word features use the first half, character features the second.
_BITS = 17
_ROUNDS = 60


def _ratio_sum(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values of each text."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def rule_counts(chunk: words.Chunk) -> dict[str, np.ndarray]:
    """Whole-text counts for the texts of a case-keeping chunk."""
    letters = (chunk.data & 0xC0) != 0x80
    owners = np.arange(chunk.texts, dtype=np.uint64)
    salt = words.mix(owners + np.uint64(1))

    breaks = np.flatnonzero(chunk.data == 0x0A)
    line_starts = np.sort(np.concatenate([chunk.bounds[:-1], breaks + 1]))
    line_owner = np.concatenate([np.arange(chunk.texts), np.searchsorted(chunk.bounds, breaks, "right") - 1])
    line_owner = np.sort(line_owner)
    line_ends = np.sort(np.concatenate([chunk.bounds[1:], breaks]))
    filled = np.searchsorted(chunk.starts, line_ends) > np.searchsorted(chunk.starts, line_starts)
    lines = words.mix(words.span_hashes(chunk.data, line_starts[filled], line_ends[filled]) + salt[line_owner[filled]])
    fresh = np.bincount(line_owner[filled][np.unique(lines, return_index=True)[1]], minlength=chunk.texts)

    threes, bounds = words.windows(chunk, 3)
    counts = np.diff(bounds)
    keys = words.mix(threes + np.repeat(salt, counts))
    order = np.argsort(keys)
    again = np.zeros(len(keys) + 1, bool)
    again[1:-1] = keys[order][1:] == keys[order][:-1]
    first_words = np.arange(len(keys)) + np.repeat(chunk.word_bounds[:-1] - bounds[:-1], counts)
    at = first_words[order[again[1:] | again[:-1]]]
    repeated = np.zeros(len(chunk.starts), np.int64)
    for k in range(3):
        repeated[at + k] = 1
    return {
        "n_words": np.diff(chunk.word_bounds),
        "word_chars": _ratio_sum(letters & ~words.SPACE[chunk.data], chunk.bounds),
        "n_symbols": _ratio_sum(_SYMBOLS[chunk.data], chunk.bounds),
        "n_dup_lines": np.bincount(line_owner[filled], minlength=chunk.texts) - fresh,
        "n_repeat_words": _ratio_sum(repeated, chunk.word_bounds),
    }


def _features(chunk: words.Chunk) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hashed n-grams of each kind with their text bounds."""
    half = 1 << (_BITS - 1)
    word_shift = np.uint64(64 - _BITS + 1)
    pairs, pair_bounds = words.windows(chunk, 2)
    data = chunk.data.astype(np.uint32)
    threes = np.zeros(len(data), np.uint32)
    if len(data) > 2:
        threes[:-2] = (data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)) * np.uint32(0x9E3779B1) >> np.uint32(32 - _BITS + 1)
    return [((chunk.hashes >> word_shift).astype(np.int64), chunk.word_bounds), ((pairs >> word_shift).astype(np.int64), pair_bounds),
            (threes.astype(np.int64) + half, chunk.bounds)]


def _shares(chunk: words.Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct n-grams: the text, the n-gram, and its share of the text's n-grams of its kind."""
    entries, shares = [], []
    for grams, bounds in _features(chunk):
        sizes = np.diff(bounds)
        entries.append((np.repeat(np.arange(chunk.texts), sizes) << _BITS) + grams)
        shares.append(np.repeat(1 / np.maximum(sizes, 1), sizes))
    found, place = np.unique(np.concatenate(entries), return_inverse=True)
    return (found >> _BITS).astype(np.int32), (found & ((1 << _BITS) - 1)).astype(np.int32), np.bincount(place, np.concatenate(shares)).astype(np.float32)


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def raw(self, chunk: words.Chunk) -> np.ndarray:
        """Uncalibrated score of each text: the mean weights of its n-grams of each kind."""
        out = np.full(chunk.texts, self.bias)
        for grams, bounds in _features(chunk):
            out += _ratio_sum(self.weights[grams], bounds) / np.maximum(np.diff(bounds), 1)
        return out

    def probability(self, chunk: words.Chunk) -> np.ndarray:
        return sigmoid(self.slope * self.raw(chunk) + self.shift)


def fit_quality(texts: pa.Array, labels: np.ndarray, importance: np.ndarray | None = None) -> QualityModel:
    """Fit an uncalibrated model on texts in memory.

    ``importance`` is that of a text of class 0 and of class 1; by default both classes weigh the same.
    """
    if importance is None:
        importance = 0.5 / np.maximum([(1 - labels).sum(), labels.sum()], 1)
    weights, bias = np.zeros(1 << _BITS), np.zeros(1)
    adam = Adam([weights, bias], 0.5)
    each = importance[labels.astype(np.int64)]
    chunks = [(labels[c.first : c.first + c.texts], each[c.first : c.first + c.texts], *_shares(c)) for c in words.chunks(texts, fold_case=False)]
    for _ in range(_ROUNDS):
        change, bias_change = 1e-6 * weights, np.zeros(1)
        for target, importance_of, owners, grams, shares in chunks:
            score = bias[0] + np.bincount(owners, weights[grams] * shares, minlength=len(target))
            error = (sigmoid(score) - target) * importance_of
            bias_change += error.sum()
            change += np.bincount(grams, error[owners] * shares, minlength=len(weights))
        adam.update([change, bias_change])
    return QualityModel(weights, float(bias[0]))


def train_quality(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Train on four fifths of all labelled documents and calibrate on the rest; classes weigh the same.

    Without rows of both classes the model accepts every text.
    """
    with labelled_texts(documents, labels, "quality") as known:
        if not known.marked or not known.others:
            return QualityModel(np.zeros(1 << _BITS), 5.0)
        importance = 0.5 * known.groups / np.array([known.others, known.marked])

        def fit_group(texts: pa.Array, good: np.ndarray) -> np.ndarray:
            own = fit_quality(texts, good, importance)
            return np.append(own.weights, own.bias)

        fit = known.average(fit_group, (1 << _BITS) + 1)
        model = QualityModel(fit[:-1], float(fit[-1]))
        trained = documents.sparkSession.sparkContext.broadcast(model)
        raw, good, _, texts = known.judged(
            lambda column: np.concatenate([np.zeros(0), *(trained.value.raw(c) for c in words.chunks(column, fold_case=False))]))
    model.slope, model.shift = calibration(raw, good, texts)
    return model


def _judged(chunk: words.Chunk, model: QualityModel) -> dict[str, np.ndarray]:
    """Counts and verdicts for the texts of a chunk."""
    counts, quality = rule_counts(chunk), model.probability(chunk)
    failed = (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"])
    return counts | {"base_failed": failed, "kept": ~failed & (quality >= THRESHOLD), "quality": quality}


def quality_verdicts(documents: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Judge every document by the counting rules and by a classifier trained on ``labels(doc_id, quality)``.

    Returns one row per input row: ``doc_id``, ``n_words``, ``word_chars`` (code points in
    words), ``n_symbols``, ``n_dup_lines`` (non-blank lines equal to an earlier one),
    ``n_repeat_words`` (words in three-word windows that occur again), ``base_failed``,
    ``kept`` and the classifier's ``quality`` (0 to 1).  A null text counts as empty,
    and an empty text fails.  Repeated rows give repeated results.
    """
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), *(["lang"] if "lang" in documents.columns else []))
    model = documents.sparkSession.sparkContext.broadcast(train_quality(rows, labels))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in words.chunks(batch.column(1), fold_case=False):
                out = {k: pa.array(v) for k, v in _judged(chunk, model.value).items()}
                yield pa.record_batch({"doc_id": batch.column(0).slice(chunk.first, chunk.texts)} | out)

    return rows.select("doc_id", "text").mapInArrow(
        judge, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, quality double")


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Only the documents that pass, with all their columns.

    Null and empty texts fail; repeated rows all stay or all go.
    """
    model = documents.sparkSession.sparkContext.broadcast(train_quality(documents, labels))

    @F.arrow_udf("boolean")
    def kept(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0, bool), *(_judged(chunk, model.value)["kept"] for chunk in words.chunks(texts, fold_case=False))]))

    return documents.where(kept("text"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdicts of all documents."""
    return quality_verdicts(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
