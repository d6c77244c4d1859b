"""Tables that several steps of an operator read, kept where every executor sees them."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """A new folder name under the session's checkpoint folder.

    Only a session that runs in one local process may do without one; it gets a temporary folder.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    return f"{context.getCheckpointDir()}/{uuid.uuid4().hex}"


def stored(frame: DataFrame) -> DataFrame:
    """Write the frame once and read it back, so that later steps neither repeat its work nor depend on its lineage."""
    spark = frame.sparkSession
    path = shared_folder(spark)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


#: How much text Spark hands to a Python worker at once: by default up to 10,000 rows or 64 MB, several times over in memory.
_SMALL_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000", "spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs started inside pass texts to Python in small batches; afterwards the session is as before."""
    before = {name: spark.conf.get(name) for name in _SMALL_BATCHES}
    try:
        for name, value in _SMALL_BATCHES.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


class Scratch:
    """Named tables of one run in a folder of their own; each can be dropped once no later step reads it."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = shared_folder(spark)
        self._made: set[str] = set()

    def store(self, name: str, frame: DataFrame, compression: str | None = None) -> DataFrame:
        """Write a table and read it back; ``compression`` is a Parquet codec, by default the session's."""
        frame.write.parquet(f"{self.root}/{name}", compression=compression)
        self._made.add(name)
        return self.spark.read.schema(frame.schema).parquet(f"{self.root}/{name}")

    def drop(self, *names: str) -> None:
        """Delete tables that this run has stored."""
        jvm = self.spark.sparkContext._jvm
        for name in self._made.intersection(names):
            path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            self._made.discard(name)
