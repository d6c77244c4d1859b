"""Storage layout: cluster rows by key before writing so Parquet statistics can skip data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clustered(df: DataFrame, keys: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Range-partition and sort by ``keys`` so each output file covers a narrow key range.

    A hash of the whole row is the last range key: a clustering column with
    few values (a status, a year) would otherwise put each value, however
    large, into a single partition.  With the hash, a big value spans several
    consecutive partitions and files stay evenly sized.
    """
    keys = list(keys)
    if not keys:
        return df
    spread = F.xxhash64(*[F.col(c) for c in df.columns])
    range_keys = [F.col(k) for k in keys] + [spread]
    ranged = df.repartitionByRange(partitions, *range_keys) if partitions else df.repartitionByRange(*range_keys)
    return ranged.sortWithinPartitions(*keys)


def clustered_within(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort by ``keys`` within each task, without a shuffle.

    Each file then holds a key's rows side by side, which Parquet's page index can skip.
    Use it for copies of a table that is stored clustered by the same keys, and for keys with a
    few values, where moving every row would bring little.
    """
    return df.sortWithinPartitions(*keys)
