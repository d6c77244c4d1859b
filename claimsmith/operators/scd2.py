"""Type-2 history: one row per version of a key, with half-open validity intervals.

Changes are taken in ``sequence`` order per key.  Among changes of one key with
equal sequence, only the last by ``tiebreak`` counts.  A change whose tracked
values differ from the previous change (compared NULL-safe) opens a version;
an equal change opens none.  Untracked columns take their value from the
latest change of the version.  ``valid_from`` is the sequence of the change that
opened the version and ``valid_to`` the next version's ``valid_from``, NULL for
the current version.

The first step groups changes by (key, sequence), which also removes exact
repeats.  After it, a key has at most one row per distinct sequence value (for
feed rows, one per landed file), so the per-key windows that follow are bounded
by the number of files a key appears in, not by the number of rows sent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def scd2(
    changes: DataFrame,
    keys: Sequence[str],
    sequence: str,
    tracked: Sequence[str],
    *,
    tiebreak: Sequence[str] = (),
    untracked: Sequence[str] = (),
) -> DataFrame:
    keys, tracked, tiebreak, untracked = list(keys), list(tracked), list(tiebreak), list(untracked)
    values = tracked + untracked
    last = F.max(F.struct(*[F.col(c) for c in tiebreak + values])).alias("_last")
    per_seq = changes.groupBy(*keys, sequence).agg(last).select(
        *keys, sequence, *[F.col(f"_last.{c}").alias(c) for c in values]
    )
    by_key = Window.partitionBy(*keys).orderBy(sequence)
    state = F.struct(*[F.col(c) for c in tracked])
    previous = F.lag(state).over(by_key)
    flagged = per_seq.withColumn("_opens", previous.isNull() | ~state.eqNullSafe(previous))
    if untracked:
        flagged = flagged.withColumn("_version", F.sum(F.col("_opens").cast("int")).over(by_key))
        whole_version = Window.partitionBy(*keys, "_version").orderBy(sequence).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        for c in untracked:
            flagged = flagged.withColumn(c, F.last(c).over(whole_version))
    versions = flagged.filter("_opens")
    return versions.select(
        *keys,
        *values,
        F.col(sequence).alias("valid_from"),
        F.lead(sequence).over(by_key).alias("valid_to"),
    )


def as_of(history: DataFrame, instant) -> DataFrame:
    """The versions valid at ``instant``: valid_from <= instant < valid_to (or still open)."""
    t = F.lit(instant) if not hasattr(instant, "_jc") else instant
    return history.filter((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))


def current(history: DataFrame) -> DataFrame:
    """The open version of every key."""
    return history.filter(F.col("valid_to").isNull())


def transitions(history: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Count changes of ``column`` between consecutive versions, as (from, to, transitions)."""
    by_key = Window.partitionBy(*keys).orderBy("valid_from")
    pairs = history.select(F.lag(column).over(by_key).alias("_from"), F.col(column).alias("_to"),
                           F.row_number().over(by_key).alias("_n"))
    changed = pairs.filter((F.col("_n") > 1) & ~F.col("_from").eqNullSafe(F.col("_to")))
    return changed.groupBy("_from", "_to").agg(F.count(F.lit(1)).alias("transitions"))
