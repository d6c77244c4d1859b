"""KPIs kept current by streaming aggregation over the stored claims fact.

The aggregate state lives in the stream's checkpoint, so each fact row is
counted once across micro-batches and restarts.  Every micro-batch writes the
complete (small) result as a new version; readers take the latest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimsmith.plans.kpis import SETTLED, settlement_metrics
from claimsmith.streaming.store import BATCH, Warehouse


def _fact_stream(wh: Warehouse, fact_schema: StructType) -> DataFrame:
    return wh.spark.readStream.schema(fact_schema).parquet(wh.path("fact_claims")).drop(BATCH)


def _run(wh: Warehouse, name: str, agg: DataFrame, finish) -> None:
    def handle(result: DataFrame, batch_id: int) -> None:
        wh.write_batch(name, batch_id, finish(result).coalesce(1))

    q = (agg.writeStream.outputMode("complete").foreachBatch(handle)
         .option("checkpointLocation", wh.checkpoint(name)).trigger(availableNow=True).start())
    q.awaitTermination()


def latest(wh: Warehouse, name: str) -> DataFrame:
    """The newest version written by a running aggregate."""
    versions = wh.spark.read.parquet(wh.path(name))
    newest = versions.agg(F.max(BATCH).alias("_v"))
    return versions.join(F.broadcast(newest), versions[BATCH] == newest["_v"]).drop(BATCH, "_v")


def run_claims_by_status(wh: Warehouse, fact_schema: StructType, name: str = "streaming_claims_by_status") -> None:
    stream = _fact_stream(wh, fact_schema)
    agg = stream.groupBy("claim_status").agg(
        F.sum("claim_amount").alias("total_claim_amount"),
        F.count("claim_id").alias("total_claims"),
        F.count("claim_amount").alias("_amounts"),
    )

    def finish(result: DataFrame) -> DataFrame:
        # The same exact division Spark's avg performs, rounded half up to 6 places.
        mean = (F.col("total_claim_amount") / F.col("_amounts").cast("decimal(20,0)")).cast("decimal(16,6)")
        return result.select(
            "claim_status", "total_claim_amount", "total_claims",
            mean.alias("avg_claim_amount"), F.round(mean, 2).alias("avg_claim_amount_rounded"),
        )

    _run(wh, name, agg, finish)


def run_settlement_rate(wh: Warehouse, fact_schema: StructType, name: str = "streaming_settlement_rate") -> None:
    stream = _fact_stream(wh, fact_schema)
    agg = stream.agg(
        F.count(F.lit(1)).alias("_total"),
        F.count_if(F.col("claim_status") == F.lit(SETTLED)).alias("_settled"),
    )
    _run(wh, name, agg, settlement_metrics)
