"""Rings of customers who claim for the same vehicle and loss day, for fraud investigators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.operators.lookup import hot_keys, lookup
from claimsmith.plans.cleaning import silver_table
from claimsmith.plans.links import first_links
from claimsmith.sources.feeds import read_feed, read_table

INCIDENT = ["vehicle_id", "claim_date"]


def ring_ids(members: DataFrame) -> DataFrame:
    """``(customer_id, ring_id)``: the smallest customer that shared incidents lead to, directly or through others.

    Each round takes the smallest id over every incident, then over every customer, then
    follows that id to its own ring, which keeps long chains to few rounds.  Neighbours are never listed.
    """
    rings = members.groupBy("customer_id").agg(F.min("customer_id").alias("ring_id")).checkpoint()
    before = None
    while (state := rings.agg(F.sum(F.col("ring_id").cast("decimal(38,0)"))).first()[0]) != before:
        before = state
        lowest = members.join(rings, "customer_id").groupBy(*INCIDENT).agg(F.min("ring_id").alias("ring_id"))
        lower = members.join(lowest, INCIDENT).groupBy("customer_id").agg(F.min("ring_id").alias("_next"))
        further = rings.select(F.col("customer_id").alias("_next"), "ring_id")
        rings = lower.join(further, "_next").select("customer_id", F.least("_next", "ring_id").alias("ring_id")).checkpoint()
    return rings


def customer_rings(claims: DataFrame) -> DataFrame:
    """One row per tied customer from ``claims(customer_id, vehicle_id, claim_date, claim_amount)``.

    Most claims share their incident with nobody and are dropped after one aggregation.  Only customers
    with several shared incidents are paired with others, to count nobody twice.
    """
    per_customer = claims.groupBy(*INCIDENT, "customer_id").agg(F.count(F.lit(1)).alias("claims"), F.sum("claim_amount").alias("amount")).checkpoint()
    shared = per_customer.groupBy(*INCIDENT).agg(F.count(F.lit(1)).alias("customers")).filter("customers > 1")
    members = per_customer.join(shared, INCIDENT).checkpoint()
    incidents = members.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("incidents"), F.sum(F.col("customers") - 1).alias("ties"), F.sum("claims").alias("claims"), F.sum("amount").alias("amount"))
    several = members.join(incidents.filter("incidents > 1").select("customer_id"), "customer_id", "left_semi").select(*INCIDENT, "customer_id")
    others = members.select(*INCIDENT, F.col("customer_id").alias("other"))
    met = several.join(others, INCIDENT).filter("customer_id != other").groupBy("customer_id").agg(F.count_distinct("other").alias("met"))
    rings = ring_ids(members)
    tied = incidents.join(rings, "customer_id").join(met, "customer_id", "left")
    totals = tied.groupBy("ring_id").agg(
        F.count(F.lit(1)).alias("ring_customers"), F.sum("claims").alias("ring_claims"), F.sum("amount").cast("decimal(22,2)").alias("ring_amount"))
    return tied.select("customer_id", "ring_id", F.coalesce("met", "ties").alias("ties")).join(totals, "ring_id").select(
        "customer_id", "ring_id", "ties", "ring_customers", "ring_claims", "ring_amount")


def claim_rings(spark: SparkSession, root: str) -> DataFrame:
    """Every customer tied to another by claims for one vehicle on one loss day, with the ring it belongs to."""
    vehicles = first_links(read_table(spark, root, "claim_vehicle_feed"), "claim_id", "vehicle_id")
    claims = silver_table(spark, root, "claims").filter(F.col("claim_date_clean").isNotNull()).join(vehicles, "claim_id")
    holders = silver_table(spark, root, "policies").select("policy_id", "customer_id")
    hot = hot_keys(read_feed(spark, root, "claims"), "policy_id")
    held = lookup(claims, holders, "policy_id", how="inner", hot=hot, spread=["claim_id"])
    return customer_rings(held.select("customer_id", "vehicle_id", F.col("claim_date_clean").alias("claim_date"), F.col("claim_amount_clean").alias("claim_amount")))
