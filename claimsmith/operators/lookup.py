"""Lookup joins that survive hot keys.

A claims fact joins every claim to its policy and customer.  One fleet policy
can hold a large share of all claims, and a sort-merge join would send all of
them to one task.  ``lookup`` spreads the rows of known hot keys (and of NULL
keys, which never match) over ``buckets`` salt values and copies the matching
lookup rows once per salt, so a hot key is joined by many tasks.  When the
lookup side is small, Catalyst still picks a broadcast join from its size
statistics (``spark.sql.autoBroadcastJoinThreshold``) and the salt is harmless.
Adaptive execution's skew-join splitting stays on as a second line of defence
for hot keys that detection missed.

Hot keys are found on a sample, so detection costs a scan of one column.  The
result never depends on detection: salting only changes which task joins a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_MIN_SHARE = 0.01


def hot_keys(
    df: DataFrame,
    key: str,
    *,
    min_share: float = DEFAULT_MIN_SHARE,
    sample_fraction: float = 0.02,
    seed: int = 17,
) -> list:
    """Non-NULL keys holding at least ``min_share`` of the rows, estimated on a sample.

    At most ``1 / min_share`` keys can qualify, so the list brought to the driver
    is bounded whatever the data size.
    """
    max_keys = int(1 / min_share)
    sample = df.select(key).filter(F.col(key).isNotNull()).sample(fraction=sample_fraction, seed=seed)
    counts = sample.groupBy(key).count()
    total = counts.agg(F.sum("count").alias("_sampled"))
    # A key must also be seen a few times: rarer sightings in a small sample are noise.
    floor = F.greatest(F.lit(3.0), F.col("_sampled") * F.lit(min_share))
    top = (
        counts.crossJoin(total)
        .filter(F.col("count") >= floor)
        .orderBy(F.col("count").desc())
        .limit(max_keys)
        .collect()
    )
    return [r[key] for r in top]


def hot_keys_of(
    columns: Sequence[tuple[DataFrame, str]],
    *,
    min_share: float = DEFAULT_MIN_SHARE,
    sample_fraction: float = 0.02,
    seed: int = 17,
) -> list[list]:
    """:func:`hot_keys` for several (DataFrame, key) pairs in a single Spark job.

    Keys are compared as text across the pairs and returned as text; Spark casts
    them back when they are used with ``isin`` on the key column.
    """
    samples = None
    for i, (df, key) in enumerate(columns):
        part = (df.select(F.lit(i).alias("_side"), F.col(key).cast("string").alias("_key"))
                .filter(F.col("_key").isNotNull()).sample(fraction=sample_fraction, seed=seed))
        samples = part if samples is None else samples.unionByName(part)
    counts = samples.groupBy("_side", "_key").count()
    totals = counts.groupBy("_side").agg(F.sum("count").alias("_sampled"))
    floor = F.greatest(F.lit(3.0), F.col("_sampled") * F.lit(min_share))
    ranked = counts.join(totals, "_side").filter(F.col("count") >= floor)
    top = ranked.withColumn("_rank", F.row_number().over(
        Window.partitionBy("_side").orderBy(F.col("count").desc())))
    rows = top.filter(F.col("_rank") <= int(1 / min_share)).select("_side", "_key").collect()
    out: list[list] = [[] for _ in columns]
    for r in rows:
        out[r["_side"]].append(r["_key"])
    return out


def lookup(
    left: DataFrame,
    right: DataFrame,
    key: str,
    *,
    how: str = "left",
    hot: Sequence = (),
    spread: Sequence[str] | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Equi-join ``left`` to ``right`` on ``key`` (``left``, ``left_semi`` or ``left_anti``).

    ``hot`` lists keys to spread over ``buckets`` salts, by default as many as a
    shuffle has partitions; ``spread`` names the left columns hashed to pick a salt
    (all columns by default).  The salt is a hash, not a random number, so a retried
    task salts its rows the same way.
    """
    if how not in ("left", "left_semi", "left_anti", "inner"):
        raise ValueError(f"unsupported join type {how!r}")
    hot = list(hot)
    if not hot:
        return left.join(right, key, how)
    if buckets is None:
        buckets = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    k = F.col(key)
    spread_cols = [F.col(c) for c in (spread or left.columns)]
    salt = F.when(k.isNull() | k.isin(hot), F.pmod(F.xxhash64(*spread_cols), F.lit(buckets))).otherwise(F.lit(0))
    copies = F.when(k.isin(hot), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_left = left.withColumn("_salt", salt.cast("int"))
    salted_right = right.withColumn("_salt", F.explode(copies))
    return salted_left.join(salted_right, [key, "_salt"], how).drop("_salt")
