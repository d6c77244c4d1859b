"""As-of join: each moment of a key meets the last version that had begun by then.

Moments and versions are merged by time and the last version is carried forward, so
no moment is ever paired with versions that do not apply.  The merge runs per key and
month; what holds when a month begins is worked out from one row per key and month.  A
key with very many versions and moments is therefore spread over as many tasks as
it has months.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(moments: DataFrame, versions: DataFrame, key: str, at: str, since: str, values: Sequence[str]) -> DataFrame:
    """``moments(key, at)`` with the ``values`` of the key's latest version whose ``since`` is not after ``at``.

    Values are NULL where no version had begun and for NULL keys.  A key must not have two versions with equal
    ``since``.  Every row of ``moments`` gives one row.
    """
    known = F.struct(*[F.col(v) for v in values])
    merged = (
        versions.filter(F.col(key).isNotNull()).select(key, F.col(since).alias("_at"), F.lit(False).alias("_asks"), known.alias("_known"))
        .unionByName(moments.select(key, F.col(at).alias("_at"), F.lit(True).alias("_asks")), allowMissingColumns=True)
        .withColumn("_month", F.date_trunc("month", "_at"))
    )
    # One row per key and month: the version in force when the month ended, carried into the next ones.
    ends = merged.groupBy(key, "_month").agg(F.max_by("_known", F.when(F.col("_known").isNotNull(), F.col("_at"))).alias("_end"))
    so_far = Window.partitionBy(key).orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.select(key, "_month", F.last("_end", ignorenulls=True).over(so_far).alias("_start")).filter(F.col("_start").isNotNull())
    in_month = Window.partitionBy(key, "_month").orderBy("_at", "_asks").rowsBetween(Window.unboundedPreceding, 0)
    asked = merged.withColumn("_known", F.last("_known", ignorenulls=True).over(in_month)).filter("_asks")
    found = asked.join(starts, [key, "_month"], "left").withColumn("_known", F.coalesce("_known", "_start"))
    return found.select(key, F.col("_at").alias(at), *[F.col(f"_known.{v}").alias(v) for v in values])
