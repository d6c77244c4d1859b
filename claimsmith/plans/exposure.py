"""How much of the portfolio single customers hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.operators.ranking import numbered
from claimsmith.plans.cleaning import silver_table


def _share(part: str, whole: str) -> Column:
    return F.when(F.col(whole) > 0, F.col(part).cast("double") / F.col(whole).cast("double"))


def customer_holdings(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Policies, premium, claims and claimed amount per customer that holds a policy.

    Claims are summed per policy before the join, so a fleet policy is a single row there.
    """
    per_policy = claims.groupBy("policy_id").agg(
        F.count(F.lit(1)).alias("_claims"), F.sum("claim_amount_clean").alias("_amount"))
    return (
        policies.select("policy_id", "customer_id", "premium_amount_clean")
        .join(per_policy, "policy_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("policies"),
            F.sum("premium_amount_clean").alias("total_premium"),
            F.coalesce(F.sum("_claims"), F.lit(0)).alias("claims"),
            F.coalesce(F.sum("_amount"), F.lit(0)).cast("decimal(22,2)").alias("total_claim_amount"),
        )
    )


def concentration(holdings: DataFrame, claims: DataFrame) -> DataFrame:
    """Rank customers by claims and by premium, with their shares of all ``claims`` and of all premium."""
    by_premium = numbered(holdings, [F.col("total_premium").desc(), F.col("customer_id").asc()], "premium_rank")
    ranked = numbered(by_premium, [F.col("claims").desc(), F.col("customer_id").asc()], "claim_rank",
                      running={"_claims_so_far": "claims"})
    totals = claims.agg(F.count(F.lit(1)).alias("_all_claims")).crossJoin(
        by_premium.agg(F.sum("total_premium").alias("_all_premium")))
    return ranked.crossJoin(F.broadcast(totals)).select(
        "customer_id", "policies", "total_premium", "claims", "total_claim_amount",
        _share("claims", "_all_claims").alias("claim_share"),
        _share("total_premium", "_all_premium").alias("premium_share"),
        "claim_rank", "premium_rank",
        _share("_claims_so_far", "_all_claims").alias("cumulative_claim_share"),
    )


def customer_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Customers ranked by the claims and premium they hold, to size fleet-operator exposure."""
    claims = silver_table(spark, root, "claims")
    return concentration(customer_holdings(claims, silver_table(spark, root, "policies")), claims)
