"""The claims fact and the dimension copies.

The fact is each cleaned claim with its policy (by the claim's policy_id) and
that policy's customer, plus calendar parts of the loss date.  Unmatched
claims keep NULL policy and customer columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.operators.layout import clustered_within
from claimsmith.operators.lookup import hot_keys, hot_keys_of, lookup
from claimsmith.plans.cleaning import silver_table
from claimsmith.sources.feeds import read_feed

FACT_COLUMNS = (
    "claim_id", "policy_id", "customer_id", "claim_amount", "claim_status", "claim_date",
    "premium_amount", "policy_status", "risk_category", "customer_name", "city", "customer_state",
    "claim_year", "claim_month", "claim_quarter", "claim_dayofweek",
)


def calendar_parts() -> dict[str, Column]:
    """The fact's last columns, which follow from its loss date."""
    d = F.col("claim_date")
    return {"claim_year": F.year(d), "claim_month": F.month(d), "claim_quarter": F.quarter(d), "claim_dayofweek": F.dayofweek(d)}


def fact_in_order(fact: DataFrame) -> DataFrame:
    """The fact's rows as they are stored: those of a status and year side by side within each task.

    They are sorted by loss date, which keeps years together, before the calendar parts widen them;
    a sort holds a task's rows in memory, and equal neighbours store smaller.
    """
    parts = calendar_parts()
    return clustered_within(fact.drop(*parts), ["claim_status", "claim_date"]).withColumns(parts)


def claim_columns(claims: DataFrame) -> DataFrame:
    """The fact's claim-side columns, taken straight from cleaned claims.

    The fact keeps every cleaned claim exactly once (both joins are left joins
    on a unique lookup key), so a report that reads only these columns can skip
    the joins without changing a single row.
    """
    return claims.select(
        "claim_id", "policy_id",
        F.col("claim_amount_clean").alias("claim_amount"),
        "claim_status",
        F.col("claim_date_clean").alias("claim_date"),
    ).withColumns(calendar_parts())


def claims_only(spark: SparkSession, root: str) -> DataFrame:
    """Claim-side fact columns for reports that need no policy or customer attribute."""
    return claim_columns(silver_table(spark, root, "claims"))


def policy_lookup(policies: DataFrame, customers: DataFrame, *, hot_customers: Sequence = ()) -> DataFrame:
    """Cleaned policies with their customer's attributes: the policy-level side of the fact join.

    ``hot_customers`` are customer ids holding many policies (a fleet operator).
    """
    p = policies.select(
        "policy_id", "customer_id",
        F.col("premium_amount_clean").alias("premium_amount"),
        F.col("status").alias("policy_status"),
    )
    u = customers.select(
        "customer_id", "risk_category",
        F.col("name_clean").alias("customer_name"),
        F.col("city_clean").alias("city"),
        F.col("state_clean").alias("customer_state"),
    )
    return lookup(p, u, "customer_id", hot=hot_customers, spread=["policy_id"])


def attach_policies(claims: DataFrame, policy_level: DataFrame, *, hot_policies: Sequence = ()) -> DataFrame:
    """The fact: cleaned claims left-joined once to the policy-level lookup.

    ``hot_policies`` are policy ids holding many claims (a fleet policy).
    """
    c = claims.select(
        "claim_id", "policy_id",
        F.col("claim_amount_clean").alias("claim_amount"),
        "claim_status",
        F.col("claim_date_clean").alias("claim_date"),
    )
    enriched = lookup(c, policy_level, "policy_id", hot=hot_policies, spread=["claim_id"])
    return enriched.select(
        "claim_id", "policy_id", "customer_id", "claim_amount", "claim_status", "claim_date",
        "premium_amount", "policy_status", "risk_category", "customer_name", "city", "customer_state",
    ).withColumns(calendar_parts())


def build_fact(
    claims: DataFrame,
    policies: DataFrame,
    customers: DataFrame,
    *,
    hot_policies: Sequence = (),
    hot_customers: Sequence = (),
) -> DataFrame:
    """Join cleaned claims to cleaned policies and the policies' customers (both left joins).

    Policies meet their customers first, at policy grain; the claims are then
    joined once, so the claim-sized side is shuffled (or streamed) only once.
    """
    policy_level = policy_lookup(policies, customers, hot_customers=hot_customers)
    return attach_policies(claims, policy_level, hot_policies=hot_policies)


def fact_hot_keys(raw_claims: DataFrame, raw_policies: DataFrame) -> tuple[list, list]:
    """Policies holding many claims and customers holding many policies, found on the raw feeds in one job."""
    hot_pol, hot_cus = hot_keys_of([(raw_claims, "policy_id"), (raw_policies, "customer_id")])
    return hot_pol, hot_cus


def fact_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    raw_claims = read_feed(spark, root, "claims")
    raw_policies = read_feed(spark, root, "policies")
    claims = silver_table(spark, root, "claims")
    policies = silver_table(spark, root, "policies")
    customers = silver_table(spark, root, "customers")
    hot_pol, hot_cus = fact_hot_keys(raw_claims, raw_policies)
    return build_fact(claims, policies, customers, hot_policies=hot_pol, hot_customers=hot_cus)


def claimed_policies(spark: SparkSession, root: str) -> DataFrame:
    """The fact's distinct policies with their policy and customer columns, for reports that count no claims.

    Claims shrink to their policy ids before the join, so neither their number nor a fleet policy weighs on it.
    """
    raw_policies = read_feed(spark, root, "policies")
    policy_level = policy_lookup(silver_table(spark, root, "policies"), silver_table(spark, root, "customers"),
                                 hot_customers=hot_keys(raw_policies, "customer_id"))
    return silver_table(spark, root, "claims").select("policy_id").distinct().join(policy_level, "policy_id", "left")


def fact_claims(spark: SparkSession, root: str) -> DataFrame:
    """Claims fact: each cleaned claim with its policy, the policy's customer and calendar parts."""
    return fact_from_feeds(spark, root)


def gold_base_mv(spark: SparkSession, root: str) -> DataFrame:
    """Base view of the fact read by the outlier and policy-ratio KPIs: the fact unchanged."""
    return fact_from_feeds(spark, root)


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension: the cleaned customers (the streaming job appends them incrementally)."""
    return silver_table(spark, root, "customers")


def dim_policy(spark: SparkSession, root: str) -> DataFrame:
    """Policy dimension: the cleaned policies."""
    return silver_table(spark, root, "policies")


def dim_vehicle(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle dimension: the cleaned vehicles."""
    return silver_table(spark, root, "vehicles")
