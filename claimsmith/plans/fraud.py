"""Rank claims by how unusual they are, so that investigators see the oddest first.

No claim is labelled as fraud.  The model learns what is normal: the means, spreads and correlations
of several measures over all claims.  A claim's score is its distance from the centre, measured
along the principal components and in units of their spread, so a pair of values that never
occurs together counts even if each alone is common.
"""

from __future__ import annotations

from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.operators.lookup import hot_keys, lookup
from claimsmith.plans.cleaning import clean
from claimsmith.sources.feeds import read_feed

#: What is measured of each claim, as a reader of the result sees it in ``reason``.
MEASURES = {
    "amount": "ln(1 + abs(claim_amount))",
    "amount_to_premium": "CASE WHEN premium_amount >= 1 THEN ln(1 + abs(claim_amount) / premium_amount) END",
    "days_to_report": "signum(report_days) * ln(1 + abs(report_days))",
    "days_since_policy": "signum(policy_days) * ln(1 + abs(policy_days))",
    "claims_on_policy": "ln(1 + policy_claims)",
    "claims_of_customer": "ln(1 + customer_claims)",
    "high_risk_customer": "CAST(risk_category = 'HIGH' AS DOUBLE)",
}
#: Components with a smaller share of the whole spread are rounding noise of measures that depend on each other.
SMALLEST_SHARE = 1e-6


def claim_measures(claims: DataFrame, policies: DataFrame, customers: DataFrame, *, hot_policies: list | None = None) -> DataFrame:
    """``claim_id``, ``policy_id``, ``customer_id``, ``claim_amount`` and the ``MEASURES`` of every claim, from cleaned tables with arrival times.

    Claims are counted per policy, and those counts per customer, before anything is joined to the claims.
    What is unknown, such as the premium of an unknown policy, is NULL.
    """
    per_policy = claims.groupBy("policy_id").agg(F.count(F.lit(1)).alias("policy_claims"))
    held = policies.select("policy_id", "customer_id", F.col("premium_amount_clean").alias("premium_amount"), F.col("file_time").alias("policy_time"))
    known = per_policy.join(held, "policy_id", "left")
    per_customer = known.groupBy("customer_id").agg(F.sum("policy_claims").alias("customer_claims")).join(customers.select("customer_id", "risk_category"), "customer_id", "left")
    around = known.join(per_customer, "customer_id", "left")
    rows = lookup(claims.select("claim_id", "policy_id", F.col("claim_amount_clean").alias("claim_amount"), "claim_date_clean", "file_time"),
                  around, "policy_id", hot=hot_policies or (), spread=["claim_id"])
    rows = rows.withColumns({"report_days": F.datediff("file_time", "claim_date_clean"), "policy_days": F.datediff("file_time", "policy_time")})
    return rows.select("claim_id", "policy_id", "customer_id", "claim_amount", *[F.expr(rule).cast("double").alias(name) for name, rule in MEASURES.items()])


def unusual_claims(measures: DataFrame) -> DataFrame:
    """Every claim with its ``score`` (0 is average, higher is odder) and the measure furthest from normal as ``reason``.

    An unknown measure counts as average.  With fewer than two claims there is no normal: scores are 0 and reasons NULL.
    """
    names, own = list(MEASURES), ["claim_id", "policy_id", "customer_id", "claim_amount"]
    measures = measures.checkpoint()
    if len(measures.head(2)) < 2:
        return measures.select(*own, F.lit(0.0).alias("score"), F.lit(None).cast("string").alias("reason"))
    average = measures.agg(*[F.coalesce(F.avg(name), F.lit(0.0)).alias(name) for name in names]).first().asDict()
    rows = VectorAssembler(inputCols=names, outputCol="raw").transform(measures.fillna(average))
    rows = StandardScaler(inputCol="raw", outputCol="standard", withMean=True).fit(rows).transform(rows)
    components = PCA(k=len(names), inputCol="standard", outputCol="turned").fit(rows)
    shares = [float(s) for s in components.explainedVariance.toArray()]
    turned, standard = vector_to_array("turned"), vector_to_array("standard")
    parts = [turned[k] * turned[k] / (share * len(names)) for k, share in enumerate(shares) if share > SMALLEST_SHARE]
    furthest = F.array_max(F.array(*[F.struct(F.abs(standard[k]).alias("by"), F.lit(name).alias("name")) for k, name in enumerate(names)]))
    return components.transform(rows).select(*own, F.sqrt(sum(parts, F.lit(0.0))).alias("score"), furthest["name"].alias("reason"))


def fraud_claim_scores(spark: SparkSession, root: str) -> DataFrame:
    """All claims, scored by how far they are from what is normal, oddest first."""
    raw = {feed: read_feed(spark, root, feed) for feed in ("claims", "policies", "customers")}
    tables = [clean(rows, feed, keep_arrival=True) for feed, rows in raw.items()]
    return unusual_claims(claim_measures(*tables, hot_policies=hot_keys(raw["claims"], "policy_id"))).orderBy(F.desc("score"), "claim_id")
