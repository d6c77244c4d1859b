"""Masked views of customer data for readers without clearance.

The masks are plain column expressions evaluated when the view is read, so a
member check runs against the group table and the user of the reading session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.functions import mask_first_char, mask_for_member, mask_proportional
from claimsmith.plans.cleaning import silver_table
from claimsmith.plans.kpis import high_risk_customers
from claimsmith.plans.model import FACT_COLUMNS, fact_from_feeds
from claimsmith.sources.feeds import read_table

CLEAR_GROUP = "account_users"


def masked_customers(dim: DataFrame) -> DataFrame:
    return dim.select(
        "customer_id",
        mask_proportional("name_clean").alias("customer_name"),
        mask_proportional("city_clean").alias("city"),
        F.col("state_clean").alias("state"),
        "risk_category",
        "ingestion_timestamp",
    )


def first_char_customers(dim: DataFrame) -> DataFrame:
    return dim.select(
        "customer_id",
        mask_first_char("name_clean").alias("customer_name"),
        mask_first_char("city_clean").alias("city"),
        F.col("state_clean").alias("state"),
        "risk_category",
    )


def membership(group_members: DataFrame, user: Column, group: str = CLEAR_GROUP) -> DataFrame:
    """One row with ``_member``: whether ``user`` is in ``group`` (exact names).

    The aggregate always has exactly one row, so broadcasting it is bounded.
    """
    hit = (F.col("user_name") == user) & (F.col("group_name") == F.lit(group))
    return group_members.agg(F.coalesce(F.max(hit), F.lit(False)).alias("_member"))


def customers_for_user(dim: DataFrame, group_members: DataFrame, user: Column | None = None) -> DataFrame:
    user = F.expr("current_user()") if user is None else user
    flag = membership(group_members, user)
    member = F.col("_member")
    return dim.crossJoin(F.broadcast(flag)).select(
        "customer_id",
        mask_for_member("name_clean", member).alias("customer_name"),
        mask_for_member("city_clean", member).alias("city"),
        F.col("state_clean").alias("state"),
        "risk_category",
    )


def masked_fact(fact: DataFrame) -> DataFrame:
    masks = {"customer_name": mask_proportional("customer_name"), "city": mask_proportional("city")}
    return fact.select(*[masks[c].alias(c) if c in masks else F.col(c) for c in FACT_COLUMNS])


def masked_high_risk(summary: DataFrame) -> DataFrame:
    return summary.withColumn("customer_name", mask_proportional("customer_name"))


def gold_customer_masked(spark: SparkSession, root: str) -> DataFrame:
    """Customers with name and city masked proportionally."""
    return masked_customers(silver_table(spark, root, "customers"))


def customer_masked_first_char(spark: SparkSession, root: str) -> DataFrame:
    """Customers with name and city masked to first character plus '***'."""
    return first_char_customers(silver_table(spark, root, "customers"))


def customer_masked_for_user(spark: SparkSession, root: str, user: str | None = None) -> DataFrame:
    """Customers in clear text for members of account_users, masked for everyone else."""
    members = read_table(spark, root, "group_members")
    return customers_for_user(silver_table(spark, root, "customers"), members, None if user is None else F.lit(user))


def high_risk_customers_masked(spark: SparkSession, root: str) -> DataFrame:
    """High-risk customer claim summary with names masked proportionally."""
    return masked_high_risk(high_risk_customers(fact_from_feeds(spark, root)))


def fact_claims_masked(spark: SparkSession, root: str) -> DataFrame:
    """Claims fact with customer name and city masked proportionally."""
    return masked_fact(fact_from_feeds(spark, root))
