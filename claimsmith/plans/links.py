"""KPIs that follow the link feeds: claims to vehicles, payments to claims, notices to claims.

A link feed names, for each record, the one record it belongs to.  It is cleaned
like every other feed: rows missing a key are dropped and the first arrival of a
record's link wins.  Both sides of the first join are then unique on its key and
already distributed by it; what follows is aggregated per target before the
second join, so a vehicle or claim with very many links is one row there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.operators.dedup import first_arrival, require
from claimsmith.plans.cleaning import silver_table
from claimsmith.sources.feeds import ARRIVAL, read_table


def first_links(raw: DataFrame, record: str, target: str) -> DataFrame:
    """One (record, target) row per record that has a link."""
    rows = require(raw.select(record, target, *ARRIVAL), [record, target])
    return first_arrival(rows, record).select(record, target)


def claims_per_vehicle_type(claims: DataFrame, vehicle_of_claim: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Claims and claimed amount per vehicle type; claims without a known vehicle form the NULL group."""
    per_vehicle = (
        claims.select("claim_id", "claim_amount_clean")
        .join(vehicle_of_claim, "claim_id", "left")
        .groupBy("vehicle_id")
        .agg(F.count(F.lit(1)).alias("_claims"), F.sum("claim_amount_clean").alias("_amount"))
    )
    return (
        per_vehicle.join(vehicles.select("vehicle_id", "vehicle_type"), "vehicle_id", "left")
        .groupBy("vehicle_type")
        .agg(
            F.sum("_claims").alias("total_claims"),
            F.sum("_amount").cast("decimal(22,2)").alias("total_claim_amount"),
        )
        .orderBy(F.col("total_claim_amount").desc())
    )


def payments_per_claim(payments: DataFrame, claim_of_payment: DataFrame, claims: DataFrame) -> DataFrame:
    """Number, total and mean of the payments made on each known claim that has any."""
    per_claim = (
        payments.select("payment_id", "amount_clean")
        .join(claim_of_payment, "payment_id")
        .groupBy("claim_id")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount_clean").alias("total_payment"))
    )
    mean = F.col("total_payment").cast("double") / F.col("payments")
    return per_claim.join(claims.select("claim_id"), "claim_id", "left_semi").withColumn("avg_payment", mean)


def _notices_per_claim(notices: DataFrame, claim_of_notice: DataFrame, claims: DataFrame, *extra: Column) -> DataFrame:
    per_claim = notices.join(claim_of_notice, "event_id").groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("notices"), *extra)
    return per_claim.join(claims.select("claim_id"), "claim_id", "left_semi")


def claims_with_several_notices(notices: DataFrame, claim_of_notice: DataFrame, claims: DataFrame) -> DataFrame:
    """Known claims that more than one first notice of loss led to, with the notices' time span."""
    t = F.col("event_time_clean")
    span = F.min(t).alias("first_event_time"), F.max(t).alias("last_event_time")
    return _notices_per_claim(notices, claim_of_notice, claims, *span).filter(F.col("notices") > 1)


def notice_conversion(notices: DataFrame, claim_of_notice: DataFrame, claims: DataFrame) -> DataFrame:
    """One row: all notices, those that became a known claim, and their share (NULL without notices)."""
    total = notices.agg(F.count(F.lit(1)).alias("notices"))
    converted = _notices_per_claim(notices, claim_of_notice, claims).agg(
        F.coalesce(F.sum("notices"), F.lit(0)).alias("converted_notices"))
    share = F.try_divide(F.col("converted_notices"), F.col("notices"))
    return total.crossJoin(converted).withColumn("conversion_rate", share)


def kpi_claims_by_vehicle_type_mv(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned claims counted and summed per type of the vehicle they are about."""
    links = first_links(read_table(spark, root, "claim_vehicle_feed"), "claim_id", "vehicle_id")
    return claims_per_vehicle_type(silver_table(spark, root, "claims"), links, silver_table(spark, root, "vehicles"))


def avg_payment_per_claim_kpi_mv(spark: SparkSession, root: str) -> DataFrame:
    """Mean payment amount of every claim that was paid on."""
    links = first_links(read_table(spark, root, "payment_claim_feed"), "payment_id", "claim_id")
    return payments_per_claim(silver_table(spark, root, "payments"), links, silver_table(spark, root, "claims"))


def _notice_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    links = first_links(read_table(spark, root, "notice_claim_feed"), "event_id", "claim_id")
    return silver_table(spark, root, "fnol"), links, silver_table(spark, root, "claims")


def multiple_fnol_mv(spark: SparkSession, root: str) -> DataFrame:
    """Claims with more than one first notice of loss."""
    return claims_with_several_notices(*_notice_tables(spark, root))


def fnol_conversion_kpi_mv(spark: SparkSession, root: str) -> DataFrame:
    """Share of first notices of loss that became claims."""
    return notice_conversion(*_notice_tables(spark, root))
