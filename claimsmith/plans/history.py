"""Customer and policy histories built from cleaned but undeduplicated feed rows.

First-arrival dedup keeps one row per key and discards later changes.  The
histories here keep them: every cleaned feed row is a change, sequenced by the
time its file landed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.operators.dedup import last_arrival, require
from claimsmith.operators.scd2 import as_of, current, scd2, transitions
from claimsmith.plans.cleaning import clean, conform
from claimsmith.sources.feeds import ARRIVAL, FEEDS, read_feed

CUSTOMER_TRACKED = ("name_clean", "city_clean", "state_clean", "risk_category")
POLICY_TRACKED = ("customer_id", "premium_amount_clean", "status")
DEFAULT_AS_OF = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)


def changes(raw: DataFrame, feed: str) -> DataFrame:
    """Every raw row with its required keys, cleaned row by row, with its arrival columns."""
    spec = FEEDS[feed]
    return conform(require(raw, spec.required), feed, keep_arrival=True).drop("ingestion_timestamp")


def customer_history(customer_changes: DataFrame) -> DataFrame:
    return scd2(customer_changes, ["customer_id"], "file_time", CUSTOMER_TRACKED,
                tiebreak=["file_name", "line_no"])


def policy_history(policy_changes: DataFrame) -> DataFrame:
    return scd2(policy_changes, ["policy_id"], "file_time", POLICY_TRACKED,
                tiebreak=["file_name", "line_no"], untracked=["last_updated_clean"])


def project_history(silver_customers: DataFrame) -> DataFrame:
    """History fed by the deduplicated cleaned customers, sequenced by ingestion time."""
    return scd2(silver_customers, ["customer_id"], "ingestion_timestamp", CUSTOMER_TRACKED)


def customer_history_scd2_full(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 customer history from every cleaned customer row."""
    return customer_history(changes(read_feed(spark, root, "customers"), "customers"))


def gold_customer_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 customer history over the deduplicated customers: one open version per customer."""
    return project_history(clean(read_feed(spark, root, "customers"), "customers"))


def current_customer_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The open version of every customer in the full history."""
    hist = customer_history_scd2_full(spark, root)
    return current(hist).select("customer_id", *CUSTOMER_TRACKED, "valid_from")


def customer_as_of(spark: SparkSession, root: str, instant: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Customer attributes as they stood at ``instant`` (UTC)."""
    hist = customer_history_scd2_full(spark, root)
    return as_of(hist, instant).select("customer_id", *CUSTOMER_TRACKED, "valid_from")


def risk_category_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Risk-category changes between consecutive customer versions, by old and new value."""
    moves = transitions(customer_history_scd2_full(spark, root), ["customer_id"], "risk_category")
    return moves.select(F.col("_from").alias("from_risk"), F.col("_to").alias("to_risk"), "transitions")


def policy_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 policy history versioning holder, premium and status."""
    return policy_history(changes(read_feed(spark, root, "policies"), "policies"))


def latest_policies(policy_changes: DataFrame) -> DataFrame:
    """One row per policy: its last arrival."""
    latest = last_arrival(policy_changes, "policy_id", ARRIVAL)
    return latest.select("policy_id", "customer_id", "premium_amount_clean", "status",
                         "last_updated_clean", "file_time")


def current_policy_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Every policy with its latest sent values (last arrival wins)."""
    return latest_policies(changes(read_feed(spark, root, "policies"), "policies"))
