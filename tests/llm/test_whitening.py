"""Whitening against the full covariance, on small random vectors."""

from __future__ import annotations

import numpy as np
import pytest

from claimsmith.llm.whitening import leading_pairs, whitened

SCHEMA = "vec_id long, embedding array<float>, x string, n int"


def test_every_value_equals_that_of_the_full_covariance(spark):
    dice = np.random.default_rng(3)
    vectors = (dice.standard_normal((300, 12)) @ dice.standard_normal((12, 12)) / 4 + 2).astype(np.float32)
    vectors[7] = vectors[8]
    odd = [None, [None] * 12, [float("nan")] + [0.0] * 11, [float("inf")] * 12, [], [1.0, 2.0]]
    rows = [(i, v.tolist(), "a", 1) for i, v in enumerate(vectors)] + [(1000 + i, v, None, None) for i, v in enumerate(odd)]
    got = whitened(spark.createDataFrame(rows, SCHEMA), components=5).toPandas().sort_values(["vec_id", "component"])
    assert len(got) == 300 * 5 and set(got.n) == {300}
    x = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    away = 300 * x - x.sum(axis=0)
    assert (got.deviation.to_numpy()[::5] == (away**2).sum(axis=1)).all()
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 300)
    values, axes = values[::-1][:5], axes[:, ::-1][:, :5]
    result = got.whitened.to_numpy().reshape(300, 5)
    want = centred @ axes / np.sqrt(values)
    assert np.abs(result * np.sign((result * want).sum(axis=0)) - want).max() < 1e-9
    assert got.explained.to_numpy()[:5] == pytest.approx(values / np.trace(centred.T @ centred / 300), rel=1e-9)
    assert got.identity_error.max() < 1e-9


@pytest.mark.parametrize("dimension, wanted", [(400, 6), (90, 32), (40, 32), (3, 32)])
def test_pairs_of_an_operator_known_by_its_products(dimension, wanted):
    dice = np.random.default_rng(dimension)
    turn = np.linalg.qr(dice.standard_normal((dimension, dimension)))[0]
    values = np.sort(dice.uniform(0, 1, dimension) ** 3)[::-1]
    values[1] = values[2]
    matrix = (turn * values) @ turn.T
    widths = []
    found, axes = leading_pairs(lambda block: widths.append(block.shape[1]) or matrix @ block, dimension, wanted)
    wanted = min(wanted, dimension)
    assert found == pytest.approx(values[:wanted], abs=1e-12)
    assert np.abs(matrix @ axes - axes * found).max() < 1e-12
    assert np.abs(axes.T @ axes - np.eye(wanted)).max() < 1e-12
    assert max(widths) <= max(4 * wanted, wanted + 4)


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)], [(1, [], None, None)], [(i, [0.5, 1.0], None, None) for i in range(5)]])
def test_nothing_varies_nothing_is_returned(spark, rows):
    assert whitened(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_constant_directions_have_no_component(spark):
    rows = [(i, [float(i), 3.0, float(i)], None, None) for i in range(4)]
    got = whitened(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.component for r in got} == {1} and got[0].explained == pytest.approx(1)
