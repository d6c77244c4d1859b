"""The whole job from landing files to reports, with every dataset a named table of Spark's catalog.

The landing zone is loaded into the raw feeds, which the other layers read in place of
ready-made feed tables.  After each run the catalog is brought up to date, so that anyone
can query ``<database>.<dataset>`` without knowing folders.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.sources.feeds import FEEDS
from claimsmith.streaming import datasets
from claimsmith.streaming.ingest import LandingIngest
from claimsmith.streaming.pipeline import GOLD_STREAMS, VIEWS, FeedSource, Pipeline
from claimsmith.streaming.store import Warehouse, new_run_root

#: The 28 datasets by layer.
LAYERS = {
    "bronze": tuple(spec.bronze for spec in FEEDS.values()),
    "silver": tuple(spec.silver for spec in FEEDS.values()),
    "gold": (*GOLD_STREAMS, *VIEWS),
}


class NamedTables:
    """Stored tables of a warehouse folder as tables of one database."""

    def __init__(self, warehouse: Warehouse, database: str):
        self.wh = warehouse
        self.database = database

    def name(self, dataset: str) -> str:
        return f"`{self.database}`.`{dataset}`"

    def publish(self, dataset: str, comment: str) -> None:
        """Create the table, or bring its columns and files up to date; its rows stay where they are."""
        spark, name = self.wh.spark, self.name(dataset)
        stored = spark.read.option("mergeSchema", "true").parquet(self.wh.path(dataset)).schema
        if not spark.catalog.tableExists(name):
            spark.catalog.createTable(name, self.wh.path(dataset), "parquet", description=comment)
        known = {column.lower() for column in spark.table(name).columns}
        added = [f"`{field.name}` {field.dataType.simpleString()}" for field in stored if field.name.lower() not in known]
        if added:
            spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(added)})")
        if any(column.isPartition for column in spark.catalog.listColumns(name)):
            spark.sql(f"MSCK REPAIR TABLE {name}")
        spark.catalog.refreshTable(name)

    def read(self, dataset: str) -> DataFrame:
        return self.wh.spark.table(self.name(dataset))


class LandingToGold:
    """Loads a landing zone through all layers into named tables; a rerun takes only files landed since."""

    def __init__(self, spark: SparkSession, landing_dir: str, root: str, database: str, **landing):
        self.ingest = LandingIngest(spark, landing_dir, root, **landing)
        raw = {feed: FeedSource(self.ingest.wh.path(spec.bronze), text_keys=True) for feed, spec in FEEDS.items()}
        self.pipeline = Pipeline(spark, raw, root)
        self.tables = NamedTables(self.pipeline.wh, database)

    def run(self) -> None:
        self.ingest.run()
        self.pipeline.run()
        self.pipeline.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.tables.database}`")
        for dataset in (name for names in LAYERS.values() for name in names):
            self.tables.publish(dataset, getattr(datasets, dataset).__doc__)

    def counts(self) -> DataFrame:
        """Rows of every dataset, read by name: ``(layer, dataset, rows)``."""
        parts = [self.tables.read(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(layer).alias("layer"), F.lit(name).alias("dataset"), "rows")
                 for layer, names in LAYERS.items() for name in names]
        return reduce(DataFrame.unionByName, parts)


def landing_to_gold_run(spark: SparkSession, root: str) -> DataFrame:
    """Load the landing zone under ``root`` into a new database; the rows of its 28 tables."""
    folder = new_run_root(spark, "landing-to-gold")
    job = LandingToGold(spark, root, folder, folder.rpartition("/")[2].replace("-", "_"))
    job.run()
    return job.counts()
