"""The six raw insurance feeds and how to read them.

A feed table holds one row per CSV data line as the loader handed it over:
every value is text except the integer keys, plus the arrival columns
``file_name``, ``file_time`` and ``line_no``.  Arrival order is
(``file_time``, ``file_name``, ``line_no``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

ARRIVAL = ("file_time", "file_name", "line_no")


@dataclass(frozen=True)
class Feed:
    name: str  # short name used by quality rules and routing: "claims", ...
    table: str  # raw feed table: "claim_feed", ...
    key: str  # the record key, always the first column
    required: tuple[str, ...]  # rows with NULL in any of these are dropped
    columns: tuple[str, ...]  # data columns the cleaning job reads
    aliases: tuple[str, ...]  # substrings that route a landing file to this feed
    extra: tuple[str, ...] = ()  # columns later files add, carried raw but not cleaned

    @property
    def silver(self) -> str:
        return f"silver_{self.name}"

    @property
    def bronze(self) -> str:
        return f"bronze_{self.name}"


# The misspelt aliases match real landing file names and must stay.
FEEDS: dict[str, Feed] = {
    f.name: f
    for f in (
        Feed("claims", "claim_feed", "claim_id", ("claim_id", "policy_id"),
             ("claim_id", "policy_id", "claim_amount", "claim_status", "claim_date"),
             ("claims",), ("adjuster_code",)),
        Feed("customers", "customer_feed", "customer_id", ("customer_id",),
             ("customer_id", "name", "city", "state", "risk_category"),
             ("customrs", "customers"), ("loyalty_tier",)),
        Feed("fnol", "fnol_feed", "event_id", ("event_id",),
             ("event_id", "event_time", "event_type", "description"),
             ("fnol",), ("reported_via",)),
        Feed("payments", "payment_feed", "payment_id", ("payment_id",),
             ("payment_id", "amount"),
             ("paymnts", "payments"), ("method",)),
        Feed("policies", "policy_feed", "policy_id", ("policy_id", "customer_id"),
             ("policy_id", "customer_id", "premium_amount", "status", "last_updated"),
             ("policies",)),
        Feed("vehicles", "vehicle_feed", "vehicle_id", ("vehicle_id",),
             ("vehicle_id", "vehicle_type", "brand", "model", "year"),
             ("vehiclees", "vehicles"), ("fuel_type",)),
    )
}


def table_path(root: str, table: str) -> str:
    """Location of a stored table (a Parquet file or a folder of Parquet files) under ``root``."""
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(root, table))


def read_feed(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Batch read of one raw feed table, e.g. ``read_feed(spark, root, "claims")``."""
    return read_table(spark, root, FEEDS[feed].table)
