"""Cleaned (silver) tables: one row per key, typed values and defaults.

Each raw feed is cleaned in the same order: drop rows missing a required key,
keep the first arrival of each key, convert and default the values, stamp the
processing time.  Failing a quality rule never removes a row; rules are
reported by :func:`quality_report` and listed by :func:`rule_failure_rows`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.functions import (
    parse_day_first_minute,
    parse_decimal,
    parse_int,
    parse_iso_date,
    parse_iso_timestamp,
)
from claimsmith.operators.dedup import first_arrival, require
from claimsmith.operators.quality import rule_failures, rule_report
from claimsmith.sources.feeds import ARRIVAL, FEEDS, read_feed


def _default(c: Column, value, dtype: str | None = None) -> Column:
    lit = F.lit(value) if dtype is None else F.lit(value).cast(dtype)
    return F.coalesce(c, lit)


def _conform_claims() -> list[Column]:
    return [
        F.col("claim_id"),
        F.col("policy_id"),
        _default(parse_decimal("claim_amount", 12, 2), 0, "decimal(12,2)").alias("claim_amount_clean"),
        _default(F.col("claim_status"), "UNKNOWN").alias("claim_status"),
        parse_iso_date("claim_date").alias("claim_date_clean"),
    ]


def _conform_customers() -> list[Column]:
    return [
        F.col("customer_id"),
        _default(F.trim("name"), "UNKNOWN").alias("name_clean"),
        _default(F.trim("city"), "UNKNOWN").alias("city_clean"),
        _default(F.upper(F.trim("state")), "UNKNOWN").alias("state_clean"),
        _default(F.col("risk_category"), "MEDIUM").alias("risk_category"),
    ]


def _conform_fnol() -> list[Column]:
    return [
        F.col("event_id"),
        parse_day_first_minute("event_time").alias("event_time_clean"),
        _default(F.col("event_type"), "UNKNOWN").alias("event_type"),
        _default(F.col("description"), "NO DESCRIPTION").alias("description"),
    ]


def _conform_payments() -> list[Column]:
    return [
        F.col("payment_id"),
        _default(parse_decimal("amount", 10, 2), 0, "decimal(10,2)").alias("amount_clean"),
    ]


def _conform_policies() -> list[Column]:
    return [
        F.col("policy_id"),
        F.col("customer_id"),
        _default(parse_decimal("premium_amount", 10, 2), 0, "decimal(10,2)").alias("premium_amount_clean"),
        _default(F.col("status"), "UNKNOWN").alias("status"),
        parse_iso_timestamp("last_updated").alias("last_updated_clean"),
    ]


def _conform_vehicles() -> list[Column]:
    return [
        F.col("vehicle_id"),
        _default(F.col("vehicle_type"), "OTHER").alias("vehicle_type"),
        _default(F.trim("brand"), "UNKNOWN").alias("brand_clean"),
        _default(F.trim("model"), "UNKNOWN").alias("model_clean"),
        _default(parse_int("year"), 0).alias("year_clean"),
    ]


CONFORM: dict[str, Callable[[], list[Column]]] = {
    "claims": _conform_claims,
    "customers": _conform_customers,
    "fnol": _conform_fnol,
    "payments": _conform_payments,
    "policies": _conform_policies,
    "vehicles": _conform_vehicles,
}


def rules(feed: str) -> dict[str, Column]:
    """The quality rules of a cleaned table, as predicates over its columns."""
    c = F.col
    return {
        "claims": {
            "valid_claim_id": c("claim_id").isNotNull(),
            "valid_policy_id": c("policy_id").isNotNull(),
            "valid_claim_amount": c("claim_amount_clean") >= 0,
        },
        "customers": {
            "valid_customer_id": c("customer_id").isNotNull(),
            "valid_name": c("name_clean").isNotNull(),
        },
        "fnol": {
            "valid_event_id": c("event_id").isNotNull(),
            "valid_event_time": c("event_time_clean").isNotNull(),
        },
        "payments": {
            "valid_payment_id": c("payment_id").isNotNull(),
            "valid_amount": c("amount_clean") >= 0,
        },
        "policies": {
            "valid_policy_id": c("policy_id").isNotNull(),
            "valid_customer_id": c("customer_id").isNotNull(),
            "valid_premium": c("premium_amount_clean") >= 0,
        },
        "vehicles": {
            "valid_vehicle_id": c("vehicle_id").isNotNull(),
            "valid_year": c("year_clean").isNull() | c("year_clean").between(1900, 2030),
        },
    }[feed]


def conform(raw: DataFrame, feed: str, *, clock: Column | None = None, keep_arrival: bool = False) -> DataFrame:
    """Row-level cleaning of raw feed rows, without dropping or deduplicating anything."""
    cols = CONFORM[feed]()
    if keep_arrival:
        cols += [F.col(c) for c in ARRIVAL]
    stamp = F.current_timestamp() if clock is None else clock
    return raw.select(*cols, stamp.alias("ingestion_timestamp"))


def winning_rows(raw: DataFrame, feed: str) -> DataFrame:
    """Raw rows that survive the required-key filter and win first-arrival dedup."""
    spec = FEEDS[feed]
    rows = require(raw.select(*spec.columns, *ARRIVAL), spec.required)
    return first_arrival(rows, spec.key)


def clean(raw: DataFrame, feed: str, *, clock: Column | None = None, keep_arrival: bool = False) -> DataFrame:
    """The cleaned table of one feed from its raw rows."""
    return conform(winning_rows(raw, feed), feed, clock=clock, keep_arrival=keep_arrival)


def silver_table(spark: SparkSession, root: str, feed: str) -> DataFrame:
    return clean(read_feed(spark, root, feed), feed)


def silver_claims(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned claims: one row per claim_id, typed amount and loss date, status default."""
    return silver_table(spark, root, "claims")


def silver_customers(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned customers: one row per customer_id, trimmed text, upper-case state, risk default."""
    return silver_table(spark, root, "customers")


def silver_fnol(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned first notices of loss: one row per event_id, day-first event time, defaults."""
    return silver_table(spark, root, "fnol")


def silver_payments(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned payments: one row per payment_id with an amount defaulting to zero."""
    return silver_table(spark, root, "payments")


def silver_policies(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned policies: one row per policy_id, typed premium and update time, status default."""
    return silver_table(spark, root, "policies")


def silver_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned vehicles: one row per vehicle_id, trimmed make and model, integer year."""
    return silver_table(spark, root, "vehicles")


def quality_report_of(tables: dict[str, DataFrame]) -> DataFrame:
    """Pass and fail counts of every rule over the given cleaned tables (feed name -> table)."""
    reports = [rule_report(df, feed, rules(feed)) for feed, df in tables.items()]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Pass and fail counts of the fourteen quality rules over the six cleaned tables."""
    return quality_report_of({feed: silver_table(spark, root, feed) for feed in FEEDS})


def rule_failure_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every cleaned row that fails a rule, as (table_name, rule, record_key)."""
    out = None
    for feed, spec in FEEDS.items():
        part = rule_failures(silver_table(spark, root, feed), feed, rules(feed), spec.key)
        out = part if out is None else out.unionByName(part)
    return out
