"""Stored tables and stream checkpoints under one root folder.

Appended tables are written one folder per micro-batch (``batch_id=N``).  A
micro-batch that is retried after a failure overwrites its own folder, so a
retry never duplicates rows, and readers see the batch id as a partition
column they can prune on.  Views are written beside the old version, which stays
readable until the new one is complete and takes its name.

An appended table can be rewritten, for example to erase rows.  What is kept moves to a
folder of its own that readers add, and the table's folder goes on with later micro-batches
only, so streams that follow the table see nothing twice.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

BATCH = "batch_id"
# What Spark reports for a table never written, or whose first write never finished.
_NOTHING_STORED = {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}


def _raise_unless_nothing_stored(error: AnalysisException) -> None:
    if error.getCondition() not in _NOTHING_STORED:
        raise error


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``)."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder")
    return root.rstrip("/")


def new_run_root(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, under the session's checkpoint folder."""
    return f"{work_root(spark)}/claimsmith/{label}-{uuid.uuid4().hex[:12]}"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).schema
            return True
        except AnalysisException as error:
            _raise_unless_nothing_stored(error)
            return False

    def read(self, name: str, schema: StructType | None = None, *, merge: bool = False) -> DataFrame:
        """All stored rows of a table, without the batch column; empty with ``schema`` if never written."""
        try:
            df = self._rows(name, merge)
        except AnalysisException as error:
            if schema is None:
                raise
            _raise_unless_nothing_stored(error)
            return self.spark.createDataFrame([], schema)
        return df.drop(BATCH)

    def read_before(self, name: str, batch_id: int, schema: StructType) -> DataFrame:
        """Rows written by micro-batches before ``batch_id`` (pruned on the batch partition)."""
        try:
            df = self._rows(name)
        except AnalysisException as error:
            _raise_unless_nothing_stored(error)
            return self.spark.createDataFrame([], schema)
        return df.filter(F.col(BATCH) < batch_id).drop(BATCH)

    def _rows(self, name: str, merge: bool = False) -> DataFrame:
        """All stored rows with their batch column; those kept by a rewrite count as its last batch."""
        rows = self.spark.read.option("mergeSchema", str(merge).lower()).parquet(self.path(name))
        kept = self._kept(name)
        if kept:
            generation, last = kept
            earlier = self.spark.read.parquet(self._kept_path(name, generation, last)).withColumn(BATCH, F.lit(last))
            rows = rows.filter(F.col(BATCH) > last).unionByName(earlier, allowMissingColumns=True)
        return rows

    def _kept_path(self, name: str, generation: int, last: int) -> str:
        return f"{self.root}/kept/{name}/generation={generation}/last={last}"

    def _kept(self, name: str) -> tuple[int, int] | None:
        try:
            files = self.spark.read.parquet(f"{self.root}/kept/{name}").inputFiles()
        except AnalysisException as error:
            _raise_unless_nothing_stored(error)
            return None
        return max(tuple(map(int, re.search(r"/generation=(\d+)/last=(\d+)/", file).groups())) for file in files)

    def rewrite(self, name: str, rows: DataFrame) -> None:
        """Put ``rows`` in place of everything stored in an appended table, whose followers must be up to date."""
        batches = {int(n) for file in self.spark.read.parquet(self.path(name)).inputFiles() for n in re.findall(rf"/{BATCH}=(\d+)/", file)}
        before = self._kept(name)
        rows.write.parquet(self._kept_path(name, before[0] + 1 if before else 0, max(batches)))
        # An empty file keeps the table's schema.
        self.write_batch(name, max(batches), self.spark.createDataFrame([], rows.schema).coalesce(1))
        for batch in batches - {max(batches)}:
            self._delete(f"{self.path(name)}/{BATCH}={batch}")
        if before:
            self._delete(self._kept_path(name, *before))

    def write_batch(self, name: str, batch_id: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{self.path(name)}/{BATCH}={batch_id}")

    def replace(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Replace a view or another table without followers; until the new version is complete the old one stays."""
        fresh, old = f"{self.path(name)}__next", f"{self.path(name)}__old"
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(fresh)
        if self.exists(name):
            self._rename(self.path(name), old)
        self._rename(fresh, self.path(name))
        self._delete(old)

    def _files(self, path: str):
        context = self.spark.sparkContext
        location = context._jvm.org.apache.hadoop.fs.Path(path)
        return location, location.getFileSystem(context._jsc.hadoopConfiguration())

    def _rename(self, path: str, target: str) -> None:
        location, files = self._files(path)
        if not files.rename(location, self._files(target)[0]):
            raise OSError(f"could not rename {path} to {target}")

    def _delete(self, path: str) -> None:
        location, files = self._files(path)
        files.delete(location, True)

    def remove(self, name: str) -> None:
        """Delete a table that this run wrote and no other step reads any more."""
        self._delete(self.path(name))

    def count(self, name: str) -> int:
        return self.read(name).count() if self.exists(name) else 0
