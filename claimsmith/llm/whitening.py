"""Whiten embeddings: project them on their leading principal components, each scaled to variance one.

The components are eigenvectors of the covariance, found by a block
Jacobi-Davidson iteration.  The covariance is never formed: Spark multiplies it
with a few vectors at a time, in one pass over the table, and only those
products reach the driver, so neither the number of rows nor the square of the
dimension bounds the work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.llm.storage import stored

#: Entries are rounded down to this part of one and shifted, so that sums over them are exact.
STEPS, SHIFT = 64, 1_000_000
COMPONENTS = 32
#: Steps of the inner solver for each correction; more of them save outer rounds, which cost one pass each too.
INNER_STEPS = 6
#: A pair is done when its residual is this part of the largest eigenvalue: what sums in double precision can reach.
TOLERANCE = 2e-14
#: An eigenvalue below this part of the largest is that of a constant direction, which can't be scaled to variance one.
LEAST_SHARE = 1e-12
#: Rounds without smaller residuals after which the search gives up.
_IDLE_ROUNDS = 12
#: Rows in one batch of results.
_ROWS = 2_000


class Moments(NamedTuple):
    n: int
    sums: list[int]
    variance: float  # the trace of the covariance

    def centred(self, whole: np.ndarray) -> np.ndarray:
        """Rows minus the mean; the mean's whole part goes first, so that no digits are lost."""
        base = np.array([s // self.n for s in self.sums], np.int64)
        return (whole - base) - np.array([s % self.n / self.n for s in self.sums])


def whole_vectors(vectors: DataFrame, vector: str = "embedding", vec_id: str = "vec_id") -> DataFrame:
    """Usable vectors as whole numbers: ``(vec_id, x)`` with ``x = floor(64 c) + 1000000``.

    Null vectors and those with a null or non-finite entry are left out, and so are vectors
    whose length is not the table's most frequent one (the greater of equally frequent ones).
    """
    entries = F.transform(F.col(vector), lambda c: c.cast("double"))
    usable = vectors.select(F.col(vec_id).alias("vec_id"), entries.alias("x")).where(
        F.col("x").isNotNull() & F.forall("x", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))))
    lengths = usable.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).limit(1).collect()
    length = lengths[0]["length"] if lengths else 0
    return usable.where(F.size("x") == length).select("vec_id", F.transform("x", lambda c: F.floor(c * STEPS) + SHIFT).alias("x"))


def _matrix(column: pa.ListArray, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Add up ``part`` of all batches of vectors.  What comes to the driver is one array of its shape."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = part(_matrix(batch.column(0), batch.num_rows))
                total = own if total is None else total + own
        if total is not None:
            yield pa.record_batch({"row": pa.array(np.arange(len(total)).repeat(total[0].size)), "place": pa.array(np.tile(np.arange(total[0].size), len(total))), "value": pa.array(total.ravel())})

    cells = vectors.select("x").mapInArrow(add, f"row long, place long, value {kind}").groupBy("row", "place").agg(F.sum("value").alias("value")).toPandas()
    out = np.zeros((cells["row"].max() + 1, cells["place"].max() + 1), np.int64 if kind == "long" else float)
    out[cells["row"], cells["place"]] = cells["value"]
    return out


def moments(vectors: DataFrame) -> Moments | None:
    """Count, exact sums and total variance; nothing for a table without vectors."""
    n = vectors.count()
    if not n or not vectors.select(F.size("x")).first()[0]:
        return None
    sums = [int(s) for s in _summed(vectors, lambda x: x.sum(axis=0)[:, None], "long").ravel()]
    found = Moments(n, sums, 0.0)
    return found._replace(variance=float(_summed(vectors, lambda x: np.square(found.centred(x)).sum(axis=0)[:, None]).sum() / n))


def _orthonormal(block: np.ndarray, against: np.ndarray) -> np.ndarray:
    """The directions that ``block`` adds to the orthonormal columns of ``against``."""
    for _ in range(2):
        block = block - against @ (against.T @ block)
        lengths = np.linalg.norm(block, axis=0)
        block = block[:, lengths > 0] / lengths[lengths > 0]
        left, sizes, _ = np.linalg.svd(block, full_matrices=False)
        block = left[:, sizes > 1e-10 * sizes.max(initial=0)]
    return block


def _corrections(times: Callable[[np.ndarray], np.ndarray], found: np.ndarray, values: np.ndarray, residuals: np.ndarray, steps: int) -> np.ndarray:
    """Solve the projected correction equations of all open pairs side by side with MINRES.

    Each column solves ``(I - UU')(V - value)(I - UU') t = -residual``; a step costs one product for all of them.
    """

    def operate(block: np.ndarray) -> np.ndarray:
        out = times(block) - block * values
        return out - found @ (found.T @ out)

    right = -(residuals - found @ (found.T @ residuals))
    beta = np.linalg.norm(right, axis=0)
    now, before = right / np.where(beta > 0, beta, 1), np.zeros_like(right)
    solution, older, old = (np.zeros_like(right) for _ in range(3))
    c1, s1, c0, s0 = np.ones_like(beta), np.zeros_like(beta), np.ones_like(beta), np.zeros_like(beta)
    phi, coupling = beta.copy(), np.zeros_like(beta)
    for _ in range(steps):
        ahead = operate(now)
        alpha = (now * ahead).sum(axis=0)
        ahead = ahead - alpha * now - coupling * before
        following = np.linalg.norm(ahead, axis=0)
        # The new column of the tridiagonal matrix, turned by the two last rotations and then by its own.
        above2, mixed = s0 * coupling, c0 * coupling
        above1, diagonal = c1 * mixed + s1 * alpha, c1 * alpha - s1 * mixed
        radius = np.hypot(diagonal, following)
        safe = np.where(radius > 0, radius, 1)
        c0, s0, c1, s1 = c1, s1, np.where(radius > 0, diagonal / safe, 1), following / safe
        direction = (now - above2 * older - above1 * old) / safe
        solution = solution + np.where(radius > 0, c1 * phi, 0) * direction
        phi = -s1 * phi
        older, old = old, direction
        before, now, coupling = now, ahead / np.where(following > 0, following, 1), following
    return solution


def leading_pairs(times: Callable[[np.ndarray], np.ndarray], dimension: int, wanted: int, most: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` greatest eigenvalues and unit eigenvectors of a symmetric operator known only by its products.

    A search space grows by corrections of the pairs that are still open.  A pair whose residual has
    reached double precision is locked: it stays in the space and gets no more corrections.  The
    space is cut back to its best vectors when it would outgrow ``most`` columns (four times
    ``wanted``, by default).  Raises ``ArithmeticError`` if the residuals stop falling before that.
    """
    wanted = min(wanted, dimension)
    most = min(dimension, most or 4 * wanted)
    dice = np.random.default_rng(1)
    basis = _orthonormal(dice.standard_normal((dimension, min(dimension, wanted + 4))), np.zeros((dimension, 0)))
    image = times(basis)
    least, idle = np.inf, 0
    while True:
        small = basis.T @ image
        values, turns = np.linalg.eigh((small + small.T) / 2)
        values, turns = values[::-1], turns[:, ::-1]
        vectors, images = basis @ turns, image @ turns
        residuals = images[:, :wanted] - vectors[:, :wanted] * values[:wanted]
        sizes = np.linalg.norm(residuals, axis=0)
        is_open = sizes > TOLERANCE * np.sqrt(dimension) * abs(values[0])
        idle = idle + 1 if sizes.max() > least / 2 else 0
        least = min(least, sizes.max())
        complete = basis.shape[1] == dimension
        # A space of all directions is exact but for rounding; then the products are renewed as long as that helps.
        if not is_open.any() or complete and idle:
            return values[:wanted], vectors[:, :wanted]
        if idle > _IDLE_ROUNDS:
            raise ArithmeticError(f"eigenvectors of the covariance are only found to {least:.1e}")
        if complete:
            basis = np.linalg.qr(vectors)[0]
            image = times(basis)
            continue
        fresh = _corrections(times, vectors[:, :wanted], values[:wanted][is_open], residuals[:, is_open], INNER_STEPS)
        if most < dimension and basis.shape[1] + fresh.shape[1] > most:
            basis = np.linalg.qr(vectors[:, : max(wanted, most - fresh.shape[1])])[0]
            image = times(basis)
        fresh = _orthonormal(fresh, basis)
        if not fresh.shape[1]:
            fresh = _orthonormal(dice.standard_normal((dimension, 1)), basis)
        basis, image = np.hstack([basis, fresh]), np.hstack([image, times(fresh)])


def whitened(vectors: DataFrame, vector: str = "embedding", vec_id: str = "vec_id", components: int = COMPONENTS) -> DataFrame:
    """Project every usable vector on the leading components, scaled to variance one.

    Returns one row per vector and component (numbered from 1 by falling variance): ``vec_id``,
    ``component``, ``n`` (usable vectors), ``deviation`` (sum of ``(n x - sum)^2`` over the entries,
    exact; null if it needs more than 64 bits), ``whitened``, ``explained`` (the component's share of
    the variance) and ``identity_error`` (how far the covariance of the result is from the identity).

    See :func:`whole_vectors` for the vectors left out.  Repeated rows all count and all have a
    result.  Directions without variance have no component, so equal vectors give no rows.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = stored(whole_vectors(vectors, vector, vec_id).withColumn("vec_id", F.col("vec_id").cast("long")))
    found = moments(rows)
    if not found or not found.variance:
        return vectors.sparkSession.createDataFrame([], schema)

    def times(block: np.ndarray) -> np.ndarray:
        def product(x: np.ndarray) -> np.ndarray:
            centred = found.centred(x)
            return centred.T @ (centred @ block)

        return _summed(rows, product) / found.n

    values, axes = leading_pairs(times, len(found.sums), components)
    varied = values > LEAST_SHARE * values[0]
    values, scaled = values[varied], axes[:, varied] / np.sqrt(values[varied])

    def spread(x: np.ndarray) -> np.ndarray:
        result = found.centred(x) @ scaled
        return result.T @ result

    error = float(np.abs(_summed(rows, spread) / found.n - np.eye(len(values))).max())
    explained, sums = values / found.variance, np.array(found.sums, np.int64)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for whole in batches:
            for batch in (whole.slice(start, _ROWS) for start in range(0, whole.num_rows, _ROWS)):
                m = batch.num_rows
                x = _matrix(batch.column(1), m)
                away = found.n * x - sums
                fits = np.square(away.astype(float)).sum(axis=1) < 2.0**63 * (1 - 1e-12)
                yield pa.record_batch({
                    "vec_id": batch.column(0).take(pa.array(np.arange(m).repeat(k))), "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)), "n": pa.array(np.full(m * k, found.n)),
                    "deviation": pa.array(np.square(away).sum(axis=1).repeat(k), mask=~fits.repeat(k)), "whitened": pa.array((found.centred(x) @ scaled).ravel()),
                    "explained": pa.array(np.tile(explained, m)), "identity_error": pa.array(np.full(m * k, error))})

    return rows.select("vec_id", "x").mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The embeddings on their 32 leading components."""
    return whitened(spark.read.parquet(f"{root}/embeddings.parquet"))
