"""A claim-frequency tariff: expected claims as time in force times one factor per year, risk category and state.

The factors make expected and actual claims agree in total for every year, every risk category and every
state, which is the fit of a Poisson regression.  Spark reduces policies and claims to one row for each combination
of traits; the fit works on that summary, whose size depends on the number of years, categories and states only.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.plans.at_landing import fact_claims_at_landing
from claimsmith.plans.earned import latest_arrival, time_in_force, utc_year
from claimsmith.plans.history import customer_history_scd2_full, policy_history_scd2
from claimsmith.streaming.store import Warehouse, new_run_root

TRAITS = ("year", "risk_category", "customer_state")
#: Largest difference between expected and actual claims of a trait value, as a share of all claims.
TOLERANCE = 1e-12
#: A combination that must have no claims is approached by a factor of about e per step.
MAX_STEPS = 200


def claims_and_exposure(in_force: DataFrame, claims: DataFrame, traits: Sequence[str] = TRAITS) -> DataFrame:
    """``(*traits, policy_years, claims)`` for every combination with time in force; NULL is a value of its own."""
    counted = claims.groupBy(*traits).agg(F.count(F.lit(1)).alias("claims"))
    both = in_force.select(*traits, "policy_years").unionByName(counted, allowMissingColumns=True).groupBy(*traits)
    return both.agg(F.sum("policy_years").alias("policy_years"), F.coalesce(F.sum("claims"), F.lit(0)).alias("claims")).filter("policy_years > 0")


def _log_factors(exposure: np.ndarray, claims: np.ndarray, design: np.ndarray) -> np.ndarray:
    """Logarithms of the factors, by Newton steps that are halved until the likelihood stops falling."""

    def likelihood(factors: np.ndarray) -> float:
        fitted = design @ factors
        return float(claims @ fitted - exposure @ np.exp(np.minimum(fitted, 700)))

    # Every row of the design has one 1 per trait, so equal factors start from the overall frequency.
    factors = np.full(design.shape[1], np.log(claims.sum() / exposure.sum()) / design[0].sum())
    for _ in range(MAX_STEPS):
        expected = exposure * np.exp(design @ factors)
        root = np.sqrt(expected)
        step = np.linalg.lstsq(root[:, None] * design, (claims - expected) / root, rcond=None)[0]
        before, size = likelihood(factors), 1.0
        while size > 1e-6 and likelihood(factors + size * step) < before - 1e-9 * abs(before):
            size /= 2
        factors = factors + size * step
        moved = np.abs(exposure * np.exp(design @ factors) - expected).max()
        if moved <= TOLERANCE * claims.sum():
            break
    return factors


def fit_factors(cells: pd.DataFrame, traits: Sequence[str] = TRAITS) -> list[tuple[str, str | None, float]]:
    """``(trait, value, factor)`` for every trait value in ``cells``; a value without claims gets 0."""
    codes = {t: pd.factorize(cells[t], use_na_sentinel=False) for t in traits}
    exposure, claims = cells["policy_years"].to_numpy(float), cells["claims"].to_numpy(float)
    seen = {t: np.bincount(code, claims, len(values)) > 0 for t, (code, values) in codes.items()}
    rows = np.logical_and.reduce([seen[t][code] for t, (code, _) in codes.items()])
    design = np.hstack([np.eye(len(values))[code][:, seen[t]] for t, (code, values) in codes.items()])[rows]
    fitted = iter(np.exp(_log_factors(exposure[rows], claims[rows], design)) if rows.any() else ())
    return [(t, None if pd.isna(value) else str(value), float(next(fitted)) if known else 0.0)
            for t, (_, values) in codes.items() for value, known in zip(values, seen[t])]


def priced(policies: DataFrame, factors: DataFrame, traits: Sequence[str] = TRAITS) -> DataFrame:
    """Adds ``expected_claims`` and ``frequency`` to rows with ``policy_years``; NULL where a trait value is not in the tariff."""
    columns, frequency = policies.columns, F.lit(1.0)
    for trait in traits:
        own = factors.filter(F.col("trait") == trait).select(F.col("value").alias(f"_{trait}"), F.col("factor").alias(f"_{trait}_factor"))
        policies = policies.join(own, F.col(trait).cast("string").eqNullSafe(F.col(f"_{trait}")), "left")
        frequency = frequency * F.col(f"_{trait}_factor")
    return policies.select(*columns, (F.col("policy_years") * frequency).alias("expected_claims"), frequency.alias("frequency"))


def claim_frequency_tariff(spark: SparkSession, root: str) -> DataFrame:
    """Expected claims per year, risk category and state, priced with the stored factors."""
    customers = customer_history_scd2_full(spark, root)
    in_force = time_in_force(policy_history_scd2(spark, root), customers, latest_arrival(spark, root), ("risk_category", "state_clean"))
    claims = fact_claims_at_landing(spark, root).filter("policy_status = 'ACTIVE'").withColumn("year", utc_year("landed_at"))
    wh = Warehouse(spark, new_run_root(spark, "tariff"))
    wh.replace("tariff_cells", claims_and_exposure(in_force.withColumnRenamed("state_clean", "customer_state"), claims))
    cells = wh.read("tariff_cells")
    factors = fit_factors(cells.toPandas())
    wh.replace("tariff_factors", spark.createDataFrame(factors, "trait string, value string, factor double").coalesce(1))
    return priced(cells, wh.read("tariff_factors")).select(*TRAITS, "policy_years", "claims", "expected_claims", "frequency")
