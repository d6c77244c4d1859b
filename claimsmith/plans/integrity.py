"""Data-steward reports: where raw rows went, broken links and conflicting resends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.operators.lookup import hot_keys, hot_keys_of, lookup
from claimsmith.plans.cleaning import clean
from claimsmith.sources.feeds import ARRIVAL, FEEDS, Feed, read_feed


def _required_present(spec: Feed) -> Column:
    cond = F.lit(True)
    for c in spec.required:
        cond = cond & F.col(c).isNotNull()
    return cond


def row_accounting(raw: DataFrame, spec: Feed) -> DataFrame:
    """raw_rows = null_key_rows + duplicate_rows + cleaned_rows for one feed table."""
    ok = _required_present(spec)
    totals = raw.agg(F.count(F.lit(1)).alias("raw_rows"), F.count_if(~ok).alias("null_key_rows"))
    kept = raw.filter(ok).select(spec.key).distinct().agg(F.count(F.lit(1)).alias("cleaned_rows"))
    return totals.crossJoin(kept).select(
        F.lit(spec.table).alias("feed"),
        "raw_rows",
        "null_key_rows",
        (F.col("raw_rows") - F.col("null_key_rows") - F.col("cleaned_rows")).alias("duplicate_rows"),
        "cleaned_rows",
    )


def feed_row_accounting(spark: SparkSession, root: str) -> DataFrame:
    """Per raw feed: rows dropped for a missing key, dropped as duplicates, and kept."""
    parts = [row_accounting(read_feed(spark, root, name), spec) for name, spec in FEEDS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def resent_keys(raw: DataFrame, spec: Feed) -> DataFrame:
    """Keys sent with two or more distinct contents (NULL equal to NULL).

    Contents are compared by digest, so long descriptions are not shuffled.  Copies of a
    line count once; lines are counted per content and then per key, so a key resent very
    often is spread over its lines first.
    """
    content = F.sha2(F.to_json(F.struct(*[F.col(c) for c in spec.columns]), {"ignoreNullFields": "false"}), 256)
    sent = raw.filter(F.col(spec.key).isNotNull()).select(F.col(spec.key), content.alias("_content"), *ARRIVAL).distinct()
    per_content = sent.groupBy(spec.key, "_content").agg(
        F.count(F.lit(1)).alias("_rows"), F.min(F.struct(*ARRIVAL)).alias("_first"))
    per_key = per_content.groupBy(spec.key).agg(
        F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("versions"), F.min("_first").alias("_first"))
    return per_key.filter(F.col("versions") >= 2).select(
        F.lit(spec.table).alias("feed"),
        F.col(spec.key).cast("bigint").alias("record_key"),
        "rows",
        "versions",
        F.col("_first.file_name").alias("first_file"),
    )


def conflicting_resends(spark: SparkSession, root: str) -> DataFrame:
    """Keys resent with changed values, which first-arrival dedup discards."""
    parts = [resent_keys(read_feed(spark, root, name), spec) for name, spec in FEEDS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _linked(spark: SparkSession, root: str):
    raw_claims = read_feed(spark, root, "claims")
    raw_policies = read_feed(spark, root, "policies")
    claims = clean(raw_claims, "claims", keep_arrival=True)
    policies = clean(raw_policies, "policies", keep_arrival=True)
    customers = clean(read_feed(spark, root, "customers"), "customers")
    return raw_claims, raw_policies, claims, policies, customers


def orphans(claims: DataFrame, policies: DataFrame, hot: list) -> DataFrame:
    cols = ["claim_id", "policy_id", "claim_amount_clean", "claim_status"]
    unmatched = lookup(claims.select(*cols), policies.select("policy_id"), "policy_id", how="left_anti",
                       hot=hot, spread=["claim_id"])
    return unmatched.select(*cols)


def orphan_claims(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned claims whose policy_id matches no cleaned policy."""
    raw_claims, _, claims, policies, _ = _linked(spark, root)
    return orphans(claims, policies, hot_keys(raw_claims, "policy_id"))


def integrity_counts(claims: DataFrame, policies: DataFrame, customers: DataFrame,
                     hot_policies: list, hot_customers: list) -> DataFrame:
    """The four link metrics from one pass over claims and one over policies."""
    c = claims.select("claim_id", "policy_id", F.col("file_time").alias("_claim_time"))
    p = policies.select("policy_id", "customer_id", F.col("file_time").alias("_policy_time"))
    u = customers.select("customer_id", F.lit(True).alias("_has_customer"))
    policy_level = lookup(p, u, "customer_id", hot=hot_customers, spread=["policy_id"])
    linked = lookup(c, policy_level, "policy_id", hot=hot_policies, spread=["claim_id"])
    has_policy = F.col("_policy_time").isNotNull()
    claim_side = linked.agg(
        F.count_if(~has_policy).alias("claims_without_policy"),
        F.count_if(has_policy & F.col("_has_customer").isNull()).alias("claims_without_customer"),
        F.count_if(has_policy & (F.col("_policy_time") > F.col("_claim_time"))).alias("claims_before_policy"),
    )
    policy_side = policy_level.agg(
        F.count_if(F.col("_has_customer").isNull()).alias("policies_without_customer")
    )
    both = claim_side.crossJoin(policy_side)
    names = ["claims_without_policy", "claims_without_customer", "policies_without_customer", "claims_before_policy"]
    metrics = F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).alias("value")) for n in names])
    return both.select(F.explode(metrics).alias("m")).select("m.metric", "m.value")


def referential_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts of broken and late links between cleaned claims, policies and customers."""
    raw_claims, raw_policies, claims, policies, customers = _linked(spark, root)
    hot_pol, hot_cus = hot_keys_of([(raw_claims, "policy_id"), (raw_policies, "customer_id")])
    return integrity_counts(claims, policies, customers, hot_pol, hot_cus)
