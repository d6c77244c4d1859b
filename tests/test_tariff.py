"""The claim-frequency tariff on small made-up summaries."""

import numpy as np
import pandas as pd
import pytest

from claimsmith.plans import tariff


def _expected(spark, rows):
    schema = "year int, risk_category string, customer_state string, policy_years double, claims long"
    cells = pd.DataFrame(rows, columns=["year", "risk_category", "customer_state", "policy_years", "claims"])
    factors = spark.createDataFrame(tariff.fit_factors(cells), "trait string, value string, factor double")
    got = tariff.priced(spark.createDataFrame(rows, schema), factors).toPandas()
    for trait in tariff.TRAITS:
        sums = got.groupby(trait, dropna=False)[["claims", "expected_claims"]].sum()
        assert np.allclose(sums["claims"], sums["expected_claims"], rtol=1e-8, atol=1e-8), trait
    return {tuple(None if pd.isna(v) else v for v in r[:3]): r[5] for r in got.itertuples(index=False)}


def test_expected_claims_keep_every_total(spark):
    dice = np.random.default_rng(5)
    rows = [(y, r, s, float(dice.uniform(0.1, 90)), int(dice.poisson(4))) for y in (2022, 2023, 2024) for r in ("LOW", "HIGH", None) for s in ("MH", "KA", "UP", None)]
    _expected(spark, rows)


def test_independent_traits_are_recovered(spark):
    rows = [(y, r, "MH", years, int(years * a * b)) for y, a in ((2022, 1), (2023, 2)) for r, b, years in (("LOW", 1, 40.0), ("HIGH", 3, 10.0))]
    assert list(_expected(spark, rows).values()) == pytest.approx([r[4] for r in rows])


def test_values_without_claims_and_forced_gaps(spark):
    # Without HIGH in 2023, the totals leave no room for claims of LOW in 2022: only a limit of factors fits.
    rows = [(2022, "LOW", "MH", 5.0, 0), (2022, "HIGH", "MH", 5.0, 7), (2023, "LOW", "MH", 5.0, 3), (2023, "LOW", "KA", 9.0, 0)]
    got = _expected(spark, rows)
    assert list(got.values()) == pytest.approx([0, 7, 3, 0], abs=1e-9)
    assert set(_expected(spark, [(2022, None, None, 2.0, 0)]).values()) == {0.0}


def test_claims_without_time_in_force_are_left_out(spark):
    in_force = spark.createDataFrame([(2022, None, "MH", 2.0), (2022, "LOW", "MH", 1.0)], "year int, risk_category string, customer_state string, policy_years double")
    claims = spark.createDataFrame([(2022, None, "MH"), (2022, None, "MH"), (2021, "LOW", "MH")], "year int, risk_category string, customer_state string")
    got = {tuple(r) for r in tariff.claims_and_exposure(in_force, claims).collect()}
    assert got == {(2022, None, "MH", 2.0, 2), (2022, "LOW", "MH", 1.0, 0)}
