"""Keep one row per key by arrival order.

The winner is ``row_number() = 1`` over the key, ordered by the arrival
columns.  Rows are dealt by key before they are ranked.  Spark would otherwise
also sort every input split whole, to drop the few repeats in it; with wide rows
that takes gigabytes of a task's memory, or spills.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def require(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with NULL in any of ``columns``."""
    cond: Column | None = None
    for c in columns:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.filter(cond)


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    ranked = df.repartition(*keys).withColumn("_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return ranked.filter(F.col("_rank") == 1).drop("_rank")


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def first_arrival(df: DataFrame, keys: str | Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the earliest by ``order`` (default: file_time, file_name, line_no)."""
    from claimsmith.sources.feeds import ARRIVAL

    return _pick(df, _keys(keys), [F.col(c).asc() for c in (order or ARRIVAL)])


def last_arrival(df: DataFrame, keys: str | Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the latest by ``order`` (default: file_time, file_name, line_no)."""
    from claimsmith.sources.feeds import ARRIVAL

    return _pick(df, _keys(keys), [F.col(c).desc() for c in (order or ARRIVAL)])
