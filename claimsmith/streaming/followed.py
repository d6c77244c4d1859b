"""A table with one row per key, kept current with several raw feeds that stream in together.

The feeds are followed as one stream.  Each micro-batch names the keys that its rows touch, and only
their rows are computed again, from all that has landed; other stored rows stay as they are.  The
result therefore depends on what has landed, not on how it was cut into batches.  A micro-batch writes one
row for each key it touched, and readers take a key's last one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsmith.operators.dedup import last_arrival
from claimsmith.streaming.store import BATCH, Warehouse

#: Reads all landed rows of a raw table by its name.
Landed = Callable[[str], DataFrame]


class FollowedTable:
    """``touched(batch, landed)`` gives the keys a micro-batch touches, ``compute(keys, landed)`` their rows.

    ``batch`` has the arrival time and those of ``ids`` that the feeds carry; ``landed`` reads a raw table.
    """

    def __init__(self, warehouse: Warehouse, name: str, key: str, source: str, tables: Sequence[str], ids: Sequence[str],
                 touched: Callable[[DataFrame, Landed], DataFrame], compute: Callable[[DataFrame, Landed], DataFrame]):
        self.wh, self.name, self.key, self.source = warehouse, name, key, source.rstrip("/")
        self.tables, self.ids, self.touched, self.compute = tables, ids, touched, compute

    def _files(self, table: str) -> str:
        return f"{self.source}/{table}*.parquet"

    def landed(self, table: str) -> DataFrame:
        return self.wh.spark.read.parquet(self._files(table))

    def _arrivals(self, table: str) -> DataFrame:
        rows = self.wh.spark.readStream.schema(self.landed(table).schema).parquet(self._files(table))
        return rows.select("file_time", *[c for c in self.ids if c in rows.columns])

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        keys = f"{self.name}_touched"
        self.wh.replace(keys, self.touched(batch, self.landed).filter(F.col(self.key).isNotNull()).distinct())
        self.wh.write_batch(self.name, batch_id, self.compute(self.wh.read(keys), self.landed))
        self.wh.write_batch(f"{self.name}_clock", batch_id, batch.agg(F.max("file_time").alias("latest")))
        self.wh.remove(keys)

    def run(self) -> None:
        """Take in everything that landed since the last run, then stop."""
        arrivals = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), map(self._arrivals, self.tables))
        (arrivals.writeStream.foreachBatch(self._apply).option("checkpointLocation", self.wh.checkpoint(self.name))
         .trigger(availableNow=True).start().awaitTermination())

    def read(self) -> DataFrame:
        """The current row of every key."""
        return last_arrival(self.wh.spark.read.parquet(self.wh.path(self.name)), self.key, [BATCH]).drop(BATCH)

    def clock(self) -> DataFrame:
        """One row: the latest arrival time taken in so far."""
        return self.wh.read(f"{self.name}_clock").agg(F.max("latest").alias("latest"))
