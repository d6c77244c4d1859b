"""Repair fact rows stored before their policy or customer arrived.

A claim joins the lookups present when it is processed, so a policy or
customer that lands later leaves NULL attributes on rows already stored.
``repair_fact`` re-joins exactly those rows to the current cleaned tables and
stores the ones that change in a table of their own; ``current_fact`` puts the
latest repair of a claim in place of its appended row.  The appended files are
never rewritten, so a stream over the fact sees each claim once, and a repair
that stops halfway leaves the fact as it was.  A second repair finds nothing to
change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsmith.operators.dedup import last_arrival
from claimsmith.plans.model import FACT_COLUMNS, build_fact
from claimsmith.streaming.store import BATCH, Warehouse

FACT = "fact_claims"
REPAIRS = "fact_claims_repairs"


def _claim_part(rows: DataFrame) -> DataFrame:
    return rows.select(
        "claim_id", "policy_id",
        F.col("claim_amount").alias("claim_amount_clean"),
        "claim_status",
        F.col("claim_date").alias("claim_date_clean"),
    )


def current_fact(wh: Warehouse) -> DataFrame:
    """The stored fact, one row per claim, with repaired rows in place of the appended ones."""
    appended = wh.read(FACT).select(*FACT_COLUMNS)
    if not wh.exists(REPAIRS):
        return appended
    log = wh.spark.read.parquet(wh.path(REPAIRS))
    repaired = last_arrival(log, ["claim_id"], [BATCH]).select(*FACT_COLUMNS)
    untouched = appended.join(repaired.select("claim_id"), "claim_id", "left_anti")
    return untouched.select(*FACT_COLUMNS).unionByName(repaired)


def _next_repair(wh: Warehouse) -> int:
    if not wh.exists(REPAIRS):
        return 0
    return wh.spark.read.parquet(wh.path(REPAIRS)).agg(F.max(BATCH)).first()[0] + 1


def repair_fact(wh: Warehouse, policies: DataFrame, customers: DataFrame) -> int:
    """Merge late lookups into the stored fact; returns the number of rows changed."""
    missing = current_fact(wh).filter(F.col("policy_status").isNull() | F.col("customer_name").isNull())
    old = missing.select("claim_id", F.struct(*FACT_COLUMNS).alias("_old"))
    changed = (build_fact(_claim_part(missing), policies, customers).join(old, "claim_id")
               .filter(~F.struct(*FACT_COLUMNS).eqNullSafe(F.col("_old")))
               .select(*FACT_COLUMNS)).persist()
    try:
        n = changed.count()
        if n:
            wh.write_batch(REPAIRS, _next_repair(wh), changed)
        return n
    finally:
        changed.unpersist()
