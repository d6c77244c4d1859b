"""The plan behind sequence packing: every piece placed once, nearly as few sequences as the tokens need."""

from __future__ import annotations

import numpy as np
import pytest

from claimsmith.llm import packing


def planted(capacity: int, sequences: int, seed: int) -> np.ndarray:
    """Numbers of pieces by length, cut from ``sequences`` full sequences, so that exactly so many suffice."""
    dice, demand = np.random.default_rng(seed), np.zeros(capacity + 1, np.int64)
    for _ in range(sequences):
        cuts = np.sort(dice.choice(np.arange(1, capacity), dice.integers(1, 6), replace=False))
        np.add.at(demand, np.diff([0, *cuts, capacity]), 1)
    return demand


@pytest.mark.parametrize("times", [1, 1000])
def test_the_program_covers_all_lengths_with_few_sequences(times):
    demand = planted(256, 600, 3) * times
    used = packing.covering_program(demand)
    covered = np.zeros(len(demand))
    for filling, amount in used.items():
        assert sum(length * copies for length, copies in filling) <= 256
        for length, copies in filling:
            covered[length] += amount * copies
    assert np.allclose(covered, demand, rtol=1e-6)
    assert sum(used.values()) <= 600 * times * 1.01


@pytest.mark.parametrize("demand", [planted(256, 600, 4), planted(64, 5, 5), np.zeros(65, np.int64), np.eye(65, dtype=np.int64)[64] * 7, np.eye(65, dtype=np.int64)[33] * 7])
def test_every_piece_has_one_place(demand):
    plan = packing.plan_sequences(demand)
    placed = np.zeros_like(demand)
    for filling, count in plan:
        assert count > 0 and sum(length * copies for length, copies in filling) < len(demand)
        for length, copies in filling:
            placed[length] += copies * count
    assert (placed == demand).all()


def test_most_tokens_are_placed_by_the_program(monkeypatch):
    demand, left = planted(256, 2000, 6), []
    best_fit = packing._best_fit
    monkeypatch.setattr(packing, "_best_fit", lambda rest: left.append(rest.copy()) or best_fit(rest))
    sequences = sum(count for _, count in packing.plan_sequences(demand))
    lengths = np.arange(len(demand))
    assert left[0] @ lengths < 0.2 * (demand @ lengths)
    assert sequences <= 2000 * 1.01
