"""Score texts for toxicity with a small convolutional network.

Words are hashed into embeddings, each the sum of one for the whole word and two
for its first letters, so that unseen forms of a known stem are recognised.  Filters one, two and three words wide slide
over a text, each keeps its strongest response, and a linear layer turns these
into a score.  Single offensive words and short phrases thus decide, wherever they
stand and however long the text is.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.llm import words
from claimsmith.llm.labelled import Adam, calibration, labelled_texts, sigmoid

WIDTHS = (1, 2, 3)
FILTERS = 8
EMBEDDING = 8
_BITS = 16
#: Bytes of a word's beginning that have embeddings of their own.
STEMS = (4, 5)
#: Words of fewer training texts have a fixed zero embedding, so that nothing is learnt from chance.
_FEWEST_TEXTS = 8
_EPOCHS = 8
_BATCH = 128
#: Steps of an epoch where there are fewer than so many batches, as long as 8 texts are left for each.
_STEPS = 20


def _buckets(chunk: words.Chunk) -> np.ndarray:
    """For each word, the rows of its embeddings: one of the word, one of each stem."""
    stems = [words.span_hashes(chunk.data, chunk.starts, np.minimum(chunk.starts + size, chunk.ends), fold_case=True) for size in STEMS]
    return np.stack([(h >> np.uint64(64 - _BITS)).astype(np.int64) + (k << _BITS) for k, h in enumerate([chunk.hashes, *stems])], 1)


def _chunks(texts: pa.Array) -> Iterator[words.Chunk]:
    return words.chunks(texts, separators=words.PUNCTUATION)


@dataclass
class ToxicityModel:
    embeddings: np.ndarray
    filters: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray
    slope: float = 1.0
    shift: float = 0.0
    #: Score from which a text in a language is flagged; other languages use 0.5.
    thresholds: dict[str, float] = field(default_factory=dict)

    def parameters(self) -> list[np.ndarray]:
        """The arrays that training changes."""
        return [self.embeddings, *self.filters, self.output, self.bias]

    def strongest(self, buckets: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response in each text (0 if it has none), and the window that gave it (-1)."""
        texts = len(bounds) - 1
        values, places = np.zeros((texts, len(WIDTHS) * FILTERS), np.float32), np.full((texts, len(WIDTHS) * FILTERS), -1)
        vectors = sum(self.embeddings[part] for part in buckets.T)
        for k, (width, weights) in enumerate(zip(WIDTHS, self.filters, strict=True)):
            counts = np.maximum(np.diff(bounds) - width + 1, 0)
            filled = np.flatnonzero(counts)
            if not len(filled):
                continue
            response = sum(vectors[j : len(vectors) - width + 1 + j] @ weights[j] for j in range(width))
            ends = np.concatenate([[0], np.cumsum(counts)])
            at = np.arange(ends[-1]) + np.repeat(bounds[:-1] - ends[:-1], counts)
            response = response[at]
            top = np.maximum.reduceat(response, ends[filled])
            columns = slice(k * FILTERS, (k + 1) * FILTERS)
            values[filled, columns] = np.maximum(top, 0)
            row, column = np.nonzero(response >= np.repeat(top, counts[filled], 0))
            owner = np.repeat(filled, counts[filled])[row]
            places[owner[::-1], column[::-1] + k * FILTERS] = at[row[::-1]]
        places[values <= 0] = -1
        return values, places

    def raw(self, texts: pa.Array) -> np.ndarray:
        """Uncalibrated score of each text."""
        out = [self.strongest(_buckets(c), c.word_bounds)[0] @ self.output + self.bias for c in _chunks(texts)]
        return np.concatenate([*out, np.zeros(0)])

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Calibrated probability of toxicity for each text."""
        return sigmoid(self.slope * self.raw(texts) + self.shift)


def _class_counts(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """For each embedding, how many toxic texts and then how many others use it."""
    rows = (1 + len(STEMS)) << _BITS
    counts = np.zeros((2, rows))
    for chunk in _chunks(texts):
        seen = np.unique(chunk.owners()[:, None] * rows + _buckets(chunk))
        toxic = labels[chunk.first + seen // rows] > 0
        counts += [np.bincount(seen[side] % rows, minlength=rows) for side in (toxic, ~toxic)]
    return counts.ravel()


def _initial(counts: np.ndarray, toxic: int, others: int) -> ToxicityModel:
    """Random small weights, with log-odds between the classes as one coordinate for words and one for each kind of stem."""
    random = np.random.default_rng(7)
    kinds = 1 + len(STEMS)
    positive, negative = counts.reshape(2, -1)
    odds = np.log((positive + 1) / (toxic + 2)) - np.log((negative + 1) / (others + 2))
    embeddings = random.normal(0, 0.05, (kinds << _BITS, EMBEDDING)).astype(np.float32)
    for k in range(kinds):
        embeddings[k << _BITS : (k + 1) << _BITS, k] = odds[k << _BITS : (k + 1) << _BITS]
    embeddings[positive + negative < _FEWEST_TEXTS] = 0
    filters = [random.normal(0, 0.2, (w, EMBEDDING, FILTERS)).astype(np.float32) for w in WIDTHS]
    for weights in filters:
        weights[0, :kinds, : FILTERS // 2] += 0.5
    return ToxicityModel(embeddings, filters, np.full(len(WIDTHS) * FILTERS, 0.1, np.float32), np.full(1, -1, np.float32))


def _train(start: ToxicityModel, texts: pa.Array, labels: np.ndarray) -> list[np.ndarray]:
    """How the parameters change when the model is trained on the given texts."""
    parts = list(_chunks(texts))
    # Only embeddings that the texts use can change, so only these are worked on.
    used, buckets = np.unique(np.concatenate([_buckets(c) for c in parts]), return_inverse=True)
    buckets = buckets.reshape(-1, 1 + len(STEMS)).astype(np.int32)
    sizes = np.concatenate([np.diff(c.word_bounds) for c in parts])
    rows = np.split(buckets, np.cumsum(sizes)[:-1])
    model = ToxicityModel(start.embeddings[used], [f.copy() for f in start.filters], start.output.copy(), start.bias.copy())
    common = np.any(model.embeddings != 0, axis=1, keepdims=True)
    adam = Adam(model.parameters(), 0.01)
    random = np.random.default_rng(11)
    steps = max(1, len(rows) // _BATCH, min(_STEPS, len(rows) // 8))
    for _ in range(_EPOCHS):
        for batch in np.array_split(random.permutation(len(rows)), steps):
            buckets, bounds = np.concatenate([rows[i] for i in batch]), np.concatenate([[0], np.cumsum(sizes[batch])])
            values, places = model.strongest(buckets, bounds)
            error = (sigmoid(values @ model.output + model.bias) - labels[batch]).astype(np.float32) / len(batch)
            text, column = np.nonzero(places >= 0)
            flow = error[text] * model.output[column]
            embedding_change, filter_changes = np.zeros_like(model.embeddings), [np.zeros_like(f) for f in model.filters]
            for k, width in enumerate(WIDTHS):
                mine = column // FILTERS == k
                at, unit, amount = places[text[mine], column[mine]], column[mine] % FILTERS, flow[mine]
                for j in range(width):
                    word = buckets[at + j]
                    np.add.at(filter_changes[k][j].T, unit, model.embeddings[word].sum(1) * amount[:, None])
                    np.add.at(embedding_change, word, (model.filters[k][j][:, unit].T * amount[:, None])[:, None])
            adam.update([embedding_change * common, *filter_changes, values.T @ error + 1e-4 * model.output, error.sum(keepdims=True)])
    embeddings = np.zeros_like(start.embeddings)
    embeddings[used] = model.embeddings - start.embeddings[used]
    return [embeddings, *[new - old for new, old in zip(model.parameters()[1:], start.parameters()[1:], strict=True)]]


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on four fifths of all labelled documents; calibrate scores and language thresholds on the rest.

    Without rows of both classes the model scores every text near 0.
    """
    with labelled_texts(documents, labels, "toxic") as known:
        counts = known.total(_class_counts, 2 * (1 + len(STEMS)) << _BITS) if known.marked and known.others else np.zeros(2 * (1 + len(STEMS)) << _BITS)
        model = _initial(counts, known.marked, known.others)
        if not known.marked or not known.others:
            model.output[:], model.bias[:] = 0, -5
            return model
        start = documents.sparkSession.sparkContext.broadcast(model)

        def change(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
            return np.concatenate([part.ravel() for part in _train(start.value, texts, toxic)])

        learnt, at = known.average(change, sum(p.size for p in model.parameters())), 0
        for parameter in model.parameters():
            parameter += learnt[at : at + parameter.size].reshape(parameter.shape).astype(np.float32)
            at += parameter.size
        trained = documents.sparkSession.sparkContext.broadcast(model)
        raw, toxic, language, texts = known.judged(lambda column: trained.value.raw(column))
    model.slope, model.shift = calibration(raw, toxic, texts)
    scores = sigmoid(model.slope * raw + model.shift)
    for name in np.unique(language.astype(str)):
        mine = language == name
        model.thresholds[str(name)] = _threshold(scores[mine], toxic[mine], texts[mine])
    return model


def _threshold(scores: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> float:
    """The cut with the fewest errors, midway between the scores beside it; 0.5 where it does as well or rows are few."""
    if counts.sum() < 50 or len(np.unique(labels)) < 2:
        return 0.5
    order = np.sort(np.unique(scores))
    cuts = np.concatenate([[0.5], (order[1:] + order[:-1]) / 2])
    errors = [int(counts[(scores >= cut) != (labels > 0)].sum()) for cut in cuts]
    return float(cuts[int(np.argmin(errors))])


def toxicity_scores(documents: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Score every document with a network trained on ``labels(doc_id, toxic)``.

    A fifth of the ids, those with crc32(id as text) divisible by 5, is never learnt from, so
    that accuracy can be measured on it.  Returns one row per input row: ``doc_id``,
    ``held_out``, ``score`` (0 to 1), ``predicted`` (1 from 0.5 on) and ``flagged``, which
    uses the threshold of the document's language where ``lang`` is given.  The score itself
    depends on the text alone; a null or empty text scores like a text without any signal.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    language = F.col("lang") if "lang" in documents.columns else F.lit(None).cast("string")
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), language.alias("lang"))
    model = documents.sparkSession.sparkContext.broadcast(fit_toxicity(rows, labels.where(~held_out)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.value.scores(batch.column(1))
            cuts = np.array([model.value.thresholds.get(x or "", 0.5) for x in batch.column(2).to_pylist()])
            held = [x is not None and zlib.crc32(str(x).encode()) % 5 == 0 for x in batch.column(0).to_pylist()]
            yield pa.record_batch({"doc_id": batch.column(0), "held_out": pa.array(held, pa.bool_()), "score": pa.array(scores), "predicted": pa.array((scores >= 0.5).astype(np.int32)),
                                   "flagged": pa.array(scores >= cuts)})

    return rows.mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int, flagged boolean")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity scores of all documents."""
    return toxicity_scores(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
