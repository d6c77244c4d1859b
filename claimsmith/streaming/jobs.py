"""Whole-job runs over the raw feed tables stored under ``root``.

Each job runs the pipeline in a fresh folder under the session's checkpoint
folder and returns a DataFrame read back from the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from claimsmith.streaming import running
from claimsmith.streaming.pipeline import APPENDED, DIMENSIONS, VIEWS, Pipeline, feed_sources
from claimsmith.streaming.store import BATCH, new_run_root

FIRST_LOAD = (
    "silver_claims", "silver_customers", "silver_fnol", "silver_payments", "silver_policies", "silver_vehicles",
    *DIMENSIONS, "fact_claims",
    *[v for v in VIEWS if v != "gold_customer_masked"],
    "gold_customer_history_scd2", "gold_customer_masked",
)


def pipeline_for(spark: SparkSession, root: str, label: str, **options) -> Pipeline:
    return Pipeline(spark, feed_sources(root), new_run_root(spark, label), **options)


def _row_counts(p: Pipeline, names) -> DataFrame:
    """Lazily counted rows of stored datasets, one (dataset, rows) row each."""
    parts = []
    for name in names:
        table = p.customer_history().read() if name == "gold_customer_history_scd2" else p.wh.read(name)
        parts.append(table.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("dataset"), "rows"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def first_load_all_layers(spark: SparkSession, root: str) -> DataFrame:
    """First run of the whole job; rows of each of the 22 datasets it writes."""
    p = pipeline_for(spark, root, "first-load")
    p.run()
    return _row_counts(p, FIRST_LOAD)


def rerun_without_new_files(spark: SparkSession, root: str) -> DataFrame:
    """Run the job twice over the same input; rows each appended table gained on the second run."""
    p = pipeline_for(spark, root, "rerun")
    p.run()
    before = p.counts(APPENDED)
    p.run()
    after = p.counts(APPENDED)
    rows = [(name, after[name] - before[name]) for name in APPENDED]
    return spark.createDataFrame(rows, "dataset string, rows_added bigint")


def refresh_materialized_views(spark: SparkSession, root: str) -> DataFrame:
    """Load, then fully refresh the eleven stored views again; rows of each view."""
    p = pipeline_for(spark, root, "refresh")
    p.run()
    p.refresh_views()
    return _row_counts(p, VIEWS)


def _fact_schema(p: Pipeline) -> StructType:
    fact = p.wh.read("fact_claims")
    return StructType(list(fact.schema.fields) + [StructField(BATCH, IntegerType())])


def streaming_claims_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Claims-by-status KPI maintained by a running aggregate over the fact stream."""
    p = pipeline_for(spark, root, "running-status")
    p.run_cleaned()
    p.run_gold_streams()
    running.run_claims_by_status(p.wh, _fact_schema(p))
    return running.latest(p.wh, "streaming_claims_by_status")


def streaming_settlement_rate(spark: SparkSession, root: str) -> DataFrame:
    """Settlement-rate metrics maintained by a running aggregate over the fact stream."""
    p = pipeline_for(spark, root, "running-rate")
    p.run_cleaned()
    p.run_gold_streams()
    running.run_settlement_rate(p.wh, _fact_schema(p))
    return running.latest(p.wh, "streaming_settlement_rate")


def stored_fact(p: Pipeline) -> DataFrame:
    return p.fact()
