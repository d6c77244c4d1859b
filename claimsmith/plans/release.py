"""Claims for outside research: every released combination of traits is shared by many customers.

Traits are dropped level by level until a claim's group holds enough customers.  Claims with
equal traits always share their fate, so the levels are worked out on the distinct pairs of
traits and customer, and the claims are read once more to be released.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.plans.model import fact_claims

#: From the trait kept longest to the one dropped first.
TRAITS = ["claim_year", "customer_state", "risk_category", "claim_quarter", "city"]
MIN_CUSTOMERS = 10


def _same(traits: list[str]) -> Column:
    same = F.lit(True)
    for name in traits:
        same = same & F.col(f"a.{name}").eqNullSafe(F.col(f"b.{name}"))
    return same


def release_levels(pairs: DataFrame, min_customers: int = MIN_CUSTOMERS) -> DataFrame:
    """``(*TRAITS, level)`` for each combination of traits that can be released; ``pairs`` holds distinct traits and customers."""
    left, levels = pairs.checkpoint(), None
    for level in range(1, len(TRAITS) + 1):
        kept = TRAITS[: len(TRAITS) + 1 - level]
        large = left.groupBy(*kept).agg(F.count_distinct("customer_id").alias("customers")).filter(F.col("customers") >= min_customers)
        released = left.select(*TRAITS).distinct().alias("a").join(large.alias("b"), _same(kept), "left_semi").withColumn("level", F.lit(level))
        levels = released if levels is None else levels.unionByName(released)
        if level < len(TRAITS):
            left = left.alias("a").join(large.alias("b"), _same(kept), "left_anti").checkpoint()
    return levels


def anonymous_claims(fact: DataFrame, min_customers: int = MIN_CUSTOMERS) -> DataFrame:
    """One row per released claim: its level, the traits left at that level, its status and its amount in whole hundreds.

    Claims without a known customer are not released, nor are those whose group stays too small to the end.
    """
    known = fact.filter(F.col("customer_id").isNotNull())
    levels = release_levels(known.select(*TRAITS, "customer_id").distinct(), min_customers)
    released = known.alias("a").join(levels.alias("b"), _same(TRAITS)).select("b.level", *[f"a.{c}" for c in (*TRAITS, "claim_status", "claim_amount")])

    def shown(name: str) -> Column:
        return F.when(F.col("level") <= len(TRAITS) - TRAITS.index(name), F.col(name)).alias(name)

    hundreds = F.round(F.col("claim_amount") / 100, 0) * 100
    return released.select("level", *[shown(c) for c in ("city", "customer_state", "risk_category", "claim_year", "claim_quarter")],
                           "claim_status", hundreds.cast("long").alias("claim_amount"))


def anonymous_claims_release(spark: SparkSession, root: str) -> DataFrame:
    """Claims released with traits that at least ten customers share."""
    return anonymous_claims(fact_claims(spark, root))
