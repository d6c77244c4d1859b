"""Claims seen at the moment they landed: the policy and customer known then, and the policies that came late.

Claims of one file share their landing time, so a policy has at most one
(policy, landing time) pair per file, however many claims it holds.  Versions
and waits are worked out once per pair, which also takes the weight off a fleet
policy holding a large share of all claims.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimsmith.operators.as_of_join import as_of_join
from claimsmith.plans.cleaning import clean
from claimsmith.plans.history import customer_history_scd2_full, policy_history_scd2
from claimsmith.sources.feeds import read_feed

DAY_MICROS = 24 * 60 * 60 * 1_000_000


def known_at_landing(moments: DataFrame, policies: DataFrame, customers: DataFrame) -> DataFrame:
    """Policy and customer attributes per distinct (policy_id, landed_at) of ``moments``.

    ``policies`` and ``customers`` are type-2 histories.  Columns stay NULL where no version was valid yet.
    """
    with_policy = as_of_join(
        moments.distinct(), policies, "policy_id", "landed_at", "valid_from", ["customer_id", "premium_amount_clean", "status"],
    ).withColumnsRenamed({"premium_amount_clean": "premium_amount", "status": "policy_status"})
    holders = with_policy.select("customer_id", "landed_at").filter(F.col("customer_id").isNotNull()).distinct()
    with_customer = as_of_join(
        holders, customers, "customer_id", "landed_at", "valid_from", ["risk_category", "name_clean", "city_clean", "state_clean"],
    ).withColumnsRenamed({"name_clean": "customer_name", "city_clean": "city", "state_clean": "customer_state"})
    return with_policy.join(with_customer, ["customer_id", "landed_at"], "left")


def fact_claims_at_landing(spark: SparkSession, root: str) -> DataFrame:
    """Each cleaned claim with its policy and customer as they stood when the claim landed."""
    raw = read_feed(spark, root, "claims")
    claims = clean(raw, "claims", keep_arrival=True).withColumnRenamed("file_time", "landed_at")
    moments = raw.select("policy_id", F.col("file_time").alias("landed_at")).filter(F.col("policy_id").isNotNull())
    known = known_at_landing(moments, policy_history_scd2(spark, root), customer_history_scd2_full(spark, root))
    return claims.join(known, ["policy_id", "landed_at"], "left").select(
        "claim_id", "policy_id", "landed_at",
        F.col("claim_amount_clean").alias("claim_amount"),
        "claim_status", "customer_id", "premium_amount", "policy_status",
        "risk_category", "customer_name", "city", "customer_state",
    )


def policy_waits(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Per landing month: claims, those that landed before their policy, and how many days the policies took.

    A percentile is the smallest wait that at least that share of the month's late claims do not exceed.
    Equal waits are counted together first, so a month's window holds one row per distinct wait.
    """
    month = F.trunc(F.to_date(F.convert_timezone(None, F.lit("UTC"), F.col("file_time"))), "month")
    wait = F.unix_micros("_policy_time") - F.unix_micros("file_time")
    counted = (
        claims.groupBy("policy_id", "file_time").agg(F.count(F.lit(1)).alias("_claims"))
        .join(policies.select("policy_id", F.col("file_time").alias("_policy_time")), "policy_id", "left")
        .groupBy(month.alias("landing_month"), F.when(wait > 0, wait).alias("_wait"))
        .agg(F.sum("_claims").alias("_claims"))
        .withColumn("_late", F.when(F.col("_wait").isNotNull(), F.col("_claims")).otherwise(0))
    )
    in_month = Window.partitionBy("landing_month")
    running = counted.select(
        "*",
        F.sum("_late").over(in_month.orderBy("_wait")).alias("_so_far"),
        F.sum("_late").over(in_month).alias("_all_late"),
    )

    def reached(percent: int) -> Column:
        return F.min(F.when(F.col("_so_far") * 100 >= F.col("_all_late") * percent, F.col("_wait"))) / DAY_MICROS

    return running.groupBy("landing_month").agg(
        F.sum("_claims").alias("claims"),
        F.sum("_late").alias("late_claims"),
        reached(50).alias("median_wait_days"),
        reached(95).alias("p95_wait_days"),
        (F.max("_wait") / DAY_MICROS).alias("max_wait_days"),
    )


def late_policy_claims(spark: SparkSession, root: str) -> DataFrame:
    """Claims that landed before their policy, per landing month, to time the repair of the fact."""
    claims, policies = (clean(read_feed(spark, root, feed), feed, keep_arrival=True) for feed in ("claims", "policies"))
    return policy_waits(claims, policies)
