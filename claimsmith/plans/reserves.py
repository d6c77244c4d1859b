"""Claim reserves by chain ladder: what the claims of each loss year are still expected to cost.

The triangle holds, for each loss year, the claimed amounts as they were known 0, 1, 2 ...
years after it.  How the amounts of older years grew from one year to the next gives the
factors by which younger years are projected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimsmith.operators.dedup import require
from claimsmith.plans.cleaning import CONFORM, clean
from claimsmith.sources.feeds import ARRIVAL, FEEDS, read_feed
from claimsmith.streaming.store import Warehouse, new_run_root

TRIANGLE = "claims_development"


def development_triangle(raw_claims: DataFrame) -> DataFrame:
    """``(loss_year, age, claims, known)``: the amounts known ``age`` years after each loss year, up to the latest arrival.

    A claim's loss year is that of its cleaned row; claims without a readable date or with a later
    year than the latest arrival are left out.  The amount known at an instant is that of the last row
    sent by then, 0 before the first.
    """
    landed = raw_claims.withColumn("landed", F.expr("convert_timezone('UTC', file_time)"))
    latest = landed.agg(F.max("landed").alias("latest")).withColumn("now", F.year("latest"))
    years = clean(raw_claims, "claims").where(F.col("claim_date_clean").isNotNull()).select("claim_id", F.year("claim_date_clean").alias("loss_year"))
    rows = require(landed, FEEDS["claims"].required)
    sent = rows.select(*CONFORM["claims"](), *ARRIVAL, "landed").join(F.broadcast(latest)).withColumn("years", F.col("now") - F.year("landed"))
    # A row was already there so many whole years before the latest arrival.
    seen = F.when(F.expr("latest - make_ym_interval(years)") >= F.col("landed"), F.col("years")).otherwise(F.col("years") - 1)
    last = sent.groupBy("claim_id", seen.alias("seen")).agg(F.max_by("claim_amount_clean", F.struct(*ARRIVAL)).alias("amount"))
    earlier = F.lag("amount", 1, 0).over(Window.partitionBy("claim_id").orderBy(F.desc("seen")))
    # A change counts at every later instant, so changes are summed per loss year before they are run up.
    changes = last.withColumn("change", F.col("amount") - earlier).join(years, "claim_id").groupBy("loss_year", "seen").agg(F.sum("change").alias("change"))
    claims = years.groupBy("loss_year").agg(F.count("*").alias("claims")).join(F.broadcast(latest)).where("loss_year <= now")
    cells = claims.withColumn("oldest", F.col("now") - F.col("loss_year")).select("loss_year", "claims", "oldest", F.explode(F.sequence(F.lit(0), "oldest")).alias("age"))
    known = F.sum(F.when(F.col("seen") >= F.col("oldest") - F.col("age"), F.col("change")).otherwise(0))
    return cells.join(changes, "loss_year").groupBy("loss_year", "claims", "age").agg(known.cast("decimal(22,2)").alias("known"))


def reserve_estimate(triangle: DataFrame) -> DataFrame:
    """Incurred amount, development factor, ultimate cost and reserve per loss year."""
    ahead = triangle.select("loss_year", (F.col("age") - 1).alias("age"), F.col("known").alias("later"))
    grown = triangle.join(ahead, ["loss_year", "age"]).groupBy("age").agg(F.sum("known").cast("double").alias("known"), F.sum("later").cast("double").alias("later"))
    factors = grown.select(F.col("age").alias("at"), F.when(F.col("known") > 0, F.col("later") / F.col("known")).otherwise(1.0).alias("factor"))
    newest = triangle.groupBy("loss_year").agg(F.max("age").alias("age"), F.first("claims").alias("claims"), F.max_by("known", "age").alias("incurred"))
    factor = F.coalesce(F.product("factor"), F.lit(1.0))
    projected = newest.join(factors, F.col("at") >= F.col("age"), "left").groupBy("loss_year", "claims", "incurred").agg(factor.alias("development_factor"))
    ultimate = F.col("incurred").cast("double") * F.col("development_factor")
    return projected.select(F.col("loss_year").cast("int").alias("loss_year"), "claims", "incurred", "development_factor",
                            ultimate.alias("ultimate"), (ultimate - F.col("incurred").cast("double")).alias("reserve"))


def claims_reserve_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Reserves by loss year from the raw claims; the triangle is stored on the way."""
    warehouse = Warehouse(spark, new_run_root(spark, "reserves"))
    warehouse.replace(TRIANGLE, development_triangle(read_feed(spark, root, "claims")))
    return reserve_estimate(warehouse.read(TRIANGLE))
