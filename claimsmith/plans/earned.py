"""Claims against the premium earned in the same year and risk category.

Policies come and go and customers change their risk category.  Both are turned into
changes per customer and instant and run up in time order: between two changes
the number of policies in force, their premium and the risk category are constant.  No policy
version is paired with a customer version, and a customer has at most one row
per landed file, however many policies it holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimsmith.plans.at_landing import fact_claims_at_landing
from claimsmith.plans.history import customer_history_scd2_full, policy_history_scd2
from claimsmith.sources.feeds import read_feed

YEAR_MICROS = 365 * 24 * 60 * 60 * 1_000_000


def utc_year(instant: str) -> Column:
    return F.year(F.convert_timezone(None, F.lit("UTC"), F.col(instant)))


def time_in_force(policies: DataFrame, customers: DataFrame, latest: DataFrame, traits: Sequence[str] = ("risk_category",)) -> DataFrame:
    """``(year, *traits, policy_years, earned_premium)`` of active policy versions, by UTC year.

    ``policies`` and ``customers`` are type-2 histories; open versions last until the instant in
    the one row of ``latest(latest)``.  The customer's ``traits`` are NULL while the customer is unknown.
    """
    active = policies.filter("status = 'ACTIVE'").join(F.broadcast(latest)).withColumn("until", F.coalesce("valid_to", "latest"))
    premium = F.col("premium_amount_clean").cast("decimal(28,2)")
    begun = active.select("customer_id", F.col("valid_from").alias("at"), F.lit(1).alias("policies"), premium.alias("premium"))
    ended = active.select("customer_id", F.col("until").alias("at"), F.lit(-1).alias("policies"), (-premium).alias("premium"))
    risks = customers.select("customer_id", F.col("valid_from").alias("at"), F.struct(*traits).alias("known"))
    changes = begun.unionByName(ended).unionByName(risks, allowMissingColumns=True).groupBy("customer_id", "at").agg(
        F.sum("policies").alias("policies"), F.sum("premium").alias("premium"), F.max("known").alias("known"))
    in_order = Window.partitionBy("customer_id").orderBy("at")
    spans = changes.select(
        "at", F.lead("at").over(in_order).alias("until"), F.sum("policies").over(in_order).alias("policies"),
        F.sum("premium").over(in_order).alias("premium"), F.last("known", ignorenulls=True).over(in_order).alias("known"),
    ).filter("policies > 0 AND until IS NOT NULL")
    by_year = spans.withColumn("year", F.explode(F.sequence(utc_year("at"), utc_year("until"))))
    start, end = (F.unix_micros(F.expr(f"make_timestamp(year + {k}, 1, 1, 0, 0, 0, 'UTC')")) for k in (0, 1))
    share = (F.least(F.unix_micros("until"), end) - F.greatest(F.unix_micros("at"), start)) / YEAR_MICROS
    return by_year.withColumn("share", share).filter("share > 0").groupBy("year", *[F.col(f"known.{t}").alias(t) for t in traits]).agg(
        F.sum(F.col("policies") * F.col("share")).alias("policy_years"),
        F.sum(F.col("premium").cast("double") * F.col("share")).alias("earned_premium"))


def loss_ratios(in_force: DataFrame, claims: DataFrame) -> DataFrame:
    """Earned premium and the claims landed, side by side per year and risk category; a side without entries is 0."""
    landed = claims.groupBy(utc_year("landed_at").alias("year"), "risk_category").agg(
        F.count(F.lit(1)).alias("claims"), F.sum("claim_amount").alias("claim_amount"))
    sides = in_force.unionByName(landed, allowMissingColumns=True).groupBy("year", "risk_category")

    def total(name: str, kind: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name)

    both = sides.agg(total("policy_years", "double"), total("earned_premium", "double"), total("claims", "long"), total("claim_amount", "decimal(22,2)"))
    ratio = F.when(F.col("earned_premium") > 0, F.col("claim_amount").cast("double") / F.col("earned_premium"))
    return both.withColumn("loss_ratio", ratio)


def latest_arrival(spark: SparkSession, root: str) -> DataFrame:
    """One row: when the last file of claims, policies or customers landed."""
    arrivals = [read_feed(spark, root, feed).select("file_time") for feed in ("claims", "policies", "customers")]
    return arrivals[0].unionByName(arrivals[1]).unionByName(arrivals[2]).agg(F.max("file_time").alias("latest"))


def earned_premium_loss_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Loss ratio per calendar year and risk category, as policies and customers stood at each moment."""
    in_force = time_in_force(policy_history_scd2(spark, root), customer_history_scd2_full(spark, root), latest_arrival(spark, root))
    return loss_ratios(in_force, fact_claims_at_landing(spark, root))
