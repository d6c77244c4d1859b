"""Erase the personal data of departed customers from every stored layer.

A customer has departed when all of their policies are cancelled.  Their rows are deleted
from the raw feed, the cleaned table, the dimension, the history and the masked view.  Their
claims stay for the statistics, without name and city.  The ids are remembered, so that
neither a resend nor a later run brings a customer back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.plans.model import fact_in_order
from claimsmith.sources.feeds import FEEDS, read_feed
from claimsmith.streaming.pipeline import ERASED, FeedSource, Pipeline, feed_sources
from claimsmith.streaming.repair import REPAIRS
from claimsmith.streaming.store import Warehouse, new_run_root

RAW = FEEDS["customers"].table
#: Tables that lose the customers' rows, and tables that only lose name and city.
DELETED = (RAW, "silver_customers", "dim_customer", "gold_customer_history_scd2", "gold_customer_masked")
BLANKED = ("fact_claims", "gold_base_mv", "high_risk_customers_kpi_mv")
PERSONAL = ("customer_name", "city")


def departed_customers(wh: Warehouse) -> DataFrame:
    """Known customers with policies, all of them cancelled."""
    policies = wh.read("silver_policies").groupBy("customer_id").agg(F.bool_and(F.col("status") == "CANCELLED").alias("_left")).where("_left")
    return wh.read("silver_customers").select("customer_id").join(policies, "customer_id", "left_semi")


def _stored(job: Pipeline, name: str) -> DataFrame:
    if name == "gold_customer_history_scd2":
        return job.customer_history().read()
    return job.fact() if name == "fact_claims" else job.wh.read(name)


def _named(rows: DataFrame) -> F.Column:
    return F.greatest(*[F.col(c).isNotNull() for c in PERSONAL if c in rows.columns], F.lit(False))


def erase(job: Pipeline, customers: DataFrame) -> DataFrame:
    """Erase ``customers(customer_id)`` from the stored tables of a job whose layers are all up to date.

    The job must own its raw customer feed, stored as the table ``RAW``.  Returns one row per
    table: ``dataset``, ``rows_erased`` (deleted or blanked) and ``rows_left``.
    """
    wh = job.wh
    name = f"{ERASED}_now"
    wh.replace(name, customers.select("customer_id").distinct())
    keys = wh.read(name)
    wh.replace(ERASED, wh.read(ERASED, keys.schema).unionByName(keys).distinct())
    erased = {}
    for dataset in (*DELETED, *BLANKED):
        rows = _stored(job, dataset).join(keys, "customer_id", "left_semi")
        erased[dataset] = (rows.where(_named(rows)) if dataset in BLANKED else rows).count()
    for dataset in (RAW, "silver_customers", "dim_customer"):
        wh.rewrite(dataset, wh.read(dataset).join(keys, "customer_id", "left_anti"))
    job.customer_history().erase(keys)
    fact = job.fact()
    gone = fact.join(keys.withColumn("_gone", F.lit(True)), "customer_id", "left")
    blanked = gone.withColumns({c: F.when(F.col("_gone").isNull(), F.col(c)) for c in PERSONAL}).select(*fact.columns)
    wh.rewrite("fact_claims", fact_in_order(blanked))
    wh.remove(REPAIRS)
    job.refresh_views(["gold_base_mv", "high_risk_customers_kpi_mv", "gold_customer_masked"])
    wh.remove(name)
    report = [(dataset, count, _stored(job, dataset).count()) for dataset, count in erased.items()]
    return job.spark.createDataFrame(report, "dataset string, rows_erased bigint, rows_left bigint")


def loaded_job(spark: SparkSession, root: str) -> Pipeline:
    """Load claims, policies and customers into a new folder, the raw customer feed included."""
    folder = new_run_root(spark, "erasure")
    raw = Warehouse(spark, folder)
    raw.write_batch(RAW, 0, read_feed(spark, root, "customers"))
    job = Pipeline(spark, feed_sources(root) | {"customers": FeedSource(raw.path(RAW))}, folder)
    run_layers(job)
    return job


def run_layers(job: Pipeline) -> None:
    """Bring the layers that hold customers up to date."""
    job.run_cleaned(["claims", "policies", "customers"])
    job.run_gold_streams(["dim_customer", "fact_claims", "gold_customer_history_scd2"])
    job.refresh_views(["gold_base_mv", "high_risk_customers_kpi_mv", "gold_customer_masked"])


def erase_customers(spark: SparkSession, root: str) -> DataFrame:
    """Load all layers, then erase the departed customers; rows erased and left per table."""
    job = loaded_job(spark, root)
    return erase(job, departed_customers(job.wh))
