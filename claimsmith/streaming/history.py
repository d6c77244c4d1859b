"""Keyed tables maintained batch by batch from an append-only change log.

Each batch's changes are appended to the log, bucketed by a hash of the key.
The rows of every bucket the batch touches are then recomputed from the log
and written over those buckets only; buckets the batch does not touch are left
as they are.  Because the result is recomputed from the log, a change that
arrives late (with an older sequence value than rows already stored) lands in
the right place.  Re-applying any batch rewrites its own log folder and
recomputes the same buckets from every logged batch, so batches can be applied
in any order and again at any time with the same result.  The job reads the log
and writes the table, never the other way round.

``HistoryTable`` keeps type-2 versions; ``LatestTable`` keeps the last arrival
of each key (an upsert by key).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsmith.operators.dedup import last_arrival
from claimsmith.operators.scd2 import scd2
from claimsmith.streaming.store import BATCH, Warehouse

BUCKET = "key_bucket"


class KeyedLogTable:
    def __init__(self, warehouse: Warehouse, name: str, keys: Sequence[str], columns: Sequence[str],
                 *, buckets: int = 64, sort_by: Sequence[str] = ()):
        self.wh = warehouse
        self.name = name
        self.keys = list(keys)
        self.columns = list(columns)
        self.buckets = buckets
        self.sort_by = list(sort_by)

    @property
    def log_name(self) -> str:
        return f"{self.name}_changes"

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets)).cast("int")

    def compute(self, log: DataFrame) -> DataFrame:
        raise NotImplementedError

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        logged = changes.select(*self.keys, *self.columns).withColumn(BUCKET, self._bucket())
        logged.write.mode("overwrite").partitionBy(BUCKET).parquet(f"{self.wh.path(self.log_name)}/{BATCH}={batch_id}")
        touched = [r[BUCKET] for r in logged.select(BUCKET).distinct().collect()]
        if not touched:
            return
        log = self.wh.spark.read.parquet(self.wh.path(self.log_name))
        relevant = log.filter(F.col(BUCKET).isin(touched)).drop(BATCH)
        (self.compute(relevant).withColumn(BUCKET, self._bucket())
         .sortWithinPartitions(*self.keys, *self.sort_by)
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(BUCKET)
         .parquet(self.wh.path(self.name)))

    def erase(self, keys: DataFrame) -> None:
        """Delete all rows of the given keys from the change log and the table."""
        log = self.wh.spark.read.parquet(self.wh.path(self.log_name))
        self.wh.replace(self.log_name, log.join(keys, self.keys, "left_anti"), [BATCH, BUCKET])
        table = self.wh.spark.read.parquet(self.wh.path(self.name))
        self.wh.replace(self.name, table.join(keys, self.keys, "left_anti"), [BUCKET])

    def read(self) -> DataFrame:
        return self.wh.read(self.name).drop(BUCKET)


class HistoryTable(KeyedLogTable):
    """Type-2 versions of each key (see :func:`claimsmith.operators.scd2.scd2`)."""

    def __init__(self, warehouse: Warehouse, name: str, keys: Sequence[str], sequence: str, tracked: Sequence[str],
                 *, tiebreak: Sequence[str] = (), untracked: Sequence[str] = (), buckets: int = 64):
        super().__init__(warehouse, name, keys, [sequence, *tiebreak, *tracked, *untracked],
                         buckets=buckets, sort_by=["valid_from"])
        self.sequence = sequence
        self.tracked = list(tracked)
        self.tiebreak = list(tiebreak)
        self.untracked = list(untracked)

    def compute(self, log: DataFrame) -> DataFrame:
        return scd2(log, self.keys, self.sequence, self.tracked, tiebreak=self.tiebreak, untracked=self.untracked)


class LatestTable(KeyedLogTable):
    """The last arrival of each key by ``order``: an upsert of every batch into the stored rows."""

    def __init__(self, warehouse: Warehouse, name: str, keys: Sequence[str], columns: Sequence[str],
                 order: Sequence[str], *, buckets: int = 64):
        super().__init__(warehouse, name, keys, columns, buckets=buckets)
        self.order = list(order)

    def compute(self, log: DataFrame) -> DataFrame:
        return last_arrival(log, self.keys, self.order)
