"""Every dataset of the job as its stored table, one function each.

A call loads what the dataset needs into a new folder under the session's checkpoint
folder, layer by layer with checkpoints, and returns the stored rows.  To keep a dataset
current instead, run :class:`~claimsmith.streaming.pipeline.Pipeline` or
:class:`~claimsmith.streaming.ingest.LandingIngest` again and again on one folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsmith.sources.feeds import FEEDS
from claimsmith.streaming.ingest import QUARANTINE, LandingIngest
from claimsmith.streaming.pipeline import Pipeline, feed_sources
from claimsmith.streaming.store import new_run_root


def _loaded(spark: SparkSession, root: str, name: str) -> DataFrame:
    return Pipeline(spark, feed_sources(root), new_run_root(spark, name)).run_for(name)


def _landed(spark: SparkSession, root: str, *feeds: str) -> LandingIngest:
    job = LandingIngest(spark, root, new_run_root(spark, "landing"), feeds=feeds)
    job.run()
    return job


def landing_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine: landing lines that are no records of their file's header, with the reason."""
    return _landed(spark, root).wh.read(QUARANTINE)


def infer_feed_schema(spark: SparkSession, root: str) -> DataFrame:
    """The stored column types of all raw feeds, which later loads refine."""
    return _landed(spark, root, *FEEDS).schema()


def silver_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """How many rows passed and failed each quality rule, counted while the cleaned tables were written."""
    job = Pipeline(spark, feed_sources(root), new_run_root(spark, "quality"))
    job.run_cleaned()
    return job.quality_report()


def bronze_claims(spark: SparkSession, root: str) -> DataFrame:
    """Raw claims: every well-formed record of their landing files, bound by header name."""
    return _landed(spark, root, "claims").bronze("claims")


def bronze_customers(spark: SparkSession, root: str) -> DataFrame:
    """Raw customers: every well-formed record of their landing files, bound by header name."""
    return _landed(spark, root, "customers").bronze("customers")


def bronze_fnol(spark: SparkSession, root: str) -> DataFrame:
    """Raw first notices of loss: every well-formed record of their landing files, bound by header name."""
    return _landed(spark, root, "fnol").bronze("fnol")


def bronze_payments(spark: SparkSession, root: str) -> DataFrame:
    """Raw payments: every well-formed record of their landing files, bound by header name."""
    return _landed(spark, root, "payments").bronze("payments")


def bronze_policies(spark: SparkSession, root: str) -> DataFrame:
    """Raw policies: every well-formed record of their landing files, bound by header name."""
    return _landed(spark, root, "policies").bronze("policies")


def bronze_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """Raw vehicles: every well-formed record of their landing files, bound by header name."""
    return _landed(spark, root, "vehicles").bronze("vehicles")


def silver_claims(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned claims: the first arrival of each, with typed amount and date."""
    return _loaded(spark, root, "silver_claims")


def silver_customers(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned customers: the first arrival of each, with trimmed names."""
    return _loaded(spark, root, "silver_customers")


def silver_fnol(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned first notices of loss with typed event times."""
    return _loaded(spark, root, "silver_fnol")


def silver_payments(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned payments with typed amounts."""
    return _loaded(spark, root, "silver_payments")


def silver_policies(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned policies: the first arrival of each, with typed premium."""
    return _loaded(spark, root, "silver_policies")


def silver_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned vehicles with whole model years."""
    return _loaded(spark, root, "silver_vehicles")


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """The customer dimension, copied from the cleaned customers and clustered by id."""
    return _loaded(spark, root, "dim_customer")


def dim_policy(spark: SparkSession, root: str) -> DataFrame:
    """The policy dimension, copied from the cleaned policies and clustered by id."""
    return _loaded(spark, root, "dim_policy")


def dim_vehicle(spark: SparkSession, root: str) -> DataFrame:
    """The vehicle dimension, copied from the cleaned vehicles and clustered by id."""
    return _loaded(spark, root, "dim_vehicle")


def fact_claims(spark: SparkSession, root: str) -> DataFrame:
    """Claims with the policy and customer known when they were loaded."""
    return _loaded(spark, root, "fact_claims")


def gold_customer_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Versions of the cleaned customers, with the time each was valid."""
    return _loaded(spark, root, "gold_customer_history_scd2")


def gold_base_mv(spark: SparkSession, root: str) -> DataFrame:
    """A stored copy of the claims fact, clustered by status."""
    return _loaded(spark, root, "gold_base_mv")


def kpi_claims_by_status_mv(spark: SparkSession, root: str) -> DataFrame:
    """Claim totals, counts and means per status."""
    return _loaded(spark, root, "kpi_claims_by_status_mv")


def kpi_customers_by_state_mv(spark: SparkSession, root: str) -> DataFrame:
    """Customers with claims per state and risk category."""
    return _loaded(spark, root, "kpi_customers_by_state_mv")


def kpi_policy_status_summary_mv(spark: SparkSession, root: str) -> DataFrame:
    """Premiums of policies with claims, per policy status."""
    return _loaded(spark, root, "kpi_policy_status_summary_mv")


def kpi_premium_by_risk_category_mv(spark: SparkSession, root: str) -> DataFrame:
    """Premiums per customer risk category."""
    return _loaded(spark, root, "kpi_premium_by_risk_category_mv")


def high_claim_outliers_mv(spark: SparkSession, root: str) -> DataFrame:
    """Z-scores of all claim amounts, in three bands."""
    return _loaded(spark, root, "high_claim_outliers_mv")


def repeat_claims_mv(spark: SparkSession, root: str) -> DataFrame:
    """Customers with more than one claim."""
    return _loaded(spark, root, "repeat_claims_mv")


def policy_kpi_mv(spark: SparkSession, root: str) -> DataFrame:
    """Claimed amounts against the premium of each policy."""
    return _loaded(spark, root, "policy_kpi_mv")


def settlement_rate_kpi_mv(spark: SparkSession, root: str) -> DataFrame:
    """Total and settled claims and their ratio."""
    return _loaded(spark, root, "settlement_rate_kpi_mv")


def high_risk_customers_kpi_mv(spark: SparkSession, root: str) -> DataFrame:
    """Claims of each high-risk customer."""
    return _loaded(spark, root, "high_risk_customers_kpi_mv")


def gold_customer_masked(spark: SparkSession, root: str) -> DataFrame:
    """Customers with name and city masked."""
    return _loaded(spark, root, "gold_customer_masked")


def current_policy_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Each policy's latest sent values, merged load by load."""
    return _loaded(spark, root, "current_policy_snapshot")
