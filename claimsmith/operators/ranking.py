"""Number all rows of a table by an order, without sorting them in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered(df: DataFrame, order: Sequence[Column], name: str, *, running: dict[str, str] | None = None) -> DataFrame:
    """``df`` with ``name``, each row's place from 1 in ``order``, which must be a total order.

    ``running`` maps new columns to columns whose sum up to and including the row they hold.
    Rows are dealt into ranges of the order and numbered within each; what the ranges before
    hold is added from a table with one row per range.  The dealt rows are checkpointed,
    since a range's bounds may differ when it is computed again.
    """
    running = running or {}
    dealt = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    sums = {name: F.lit(1), **{new: F.col(old) for new, old in running.items()}}
    up_to_row = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = dealt.groupBy("_range").agg(*[F.sum(value).alias(f"_{new}") for new, value in sums.items()])
    offsets = ranges.select("_range", *[F.coalesce(F.sum(f"_{new}").over(before), F.lit(0)).alias(f"_{new}") for new in sums])
    within = dealt.select("*", *[F.sum(value).over(up_to_row).alias(new) for new, value in sums.items()])
    return within.join(offsets, "_range").select(
        *df.columns, *[(F.col(new) + F.col(f"_{new}")).alias(new) for new in sums])
