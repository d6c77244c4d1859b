"""The whole job as Structured Streaming layers: cleaned tables, dimensions, fact, history, views.

Layers run in order, each as streams with ``availableNow`` triggers and their
own checkpoints, so a run processes exactly the files that landed since the
previous run and then stops:

1. Cleaned tables: each raw feed is streamed; every micro-batch keeps the first
   arrival of each key, drops keys stored by earlier micro-batches (first
   arrival wins across runs), cleans the rows, records quality-rule counts with
   ``observe`` and appends.
2. Dimensions, fact and history: streams over the cleaned tables.  The fact
   joins each new claim to the policies and customers stored at that moment;
   later lookups never revise it.
3. Views: full refresh of the base view, the nine KPIs and the masked customers.

Every appended table is written one folder per micro-batch, overwritten on a
retry, which makes the ``foreachBatch`` sinks exactly-once.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from claimsmith.operators.layout import clustered, clustered_within
from claimsmith.operators.lookup import hot_keys
from claimsmith.operators.quality import rule_counts
from claimsmith.plans import kpis, masked
from claimsmith.plans.cleaning import conform, rules, winning_rows
from claimsmith.plans.history import CUSTOMER_TRACKED, changes
from claimsmith.plans.model import attach_policies, fact_in_order, policy_lookup
from claimsmith.sources.feeds import FEEDS
from claimsmith.streaming.history import HistoryTable, LatestTable
from claimsmith.streaming.repair import REPAIRS, current_fact
from claimsmith.streaming.store import BATCH, Warehouse

# Files per micro-batch.  By default a run takes everything that landed since the
# previous run as one micro-batch: each cleaned-table micro-batch probes the keys
# stored by earlier ones, so one batch per run means one pass over the stored keys
# per run (the cost of a merge), where many small batches over a large backlog would
# repeat that pass per batch.  Spark runs a large micro-batch as an ordinary batch job.
DEFAULT_FILES_PER_TRIGGER: int | None = None

# Views refreshed side by side.
VIEW_THREADS = 4

#: Ids of customers whose data was erased; their rows stay out of every later load.
ERASED = "erased_customers"
WHOLE_NUMBER = "^-?[0-9]+$"
DIMENSIONS = {"dim_customer": "customers", "dim_policy": "policies", "dim_vehicle": "vehicles"}
#: Tables streamed from the cleaned ones, each with the feed it follows.
GOLD_STREAMS = DIMENSIONS | {"fact_claims": "claims", "gold_customer_history_scd2": "customers"}
VIEWS = (
    "gold_base_mv", "kpi_claims_by_status_mv", "kpi_customers_by_state_mv", "kpi_policy_status_summary_mv",
    "kpi_premium_by_risk_category_mv", "high_claim_outliers_mv", "repeat_claims_mv", "policy_kpi_mv",
    "settlement_rate_kpi_mv", "high_risk_customers_kpi_mv", "gold_customer_masked",
)
#: How each view is computed and clustered.
VIEW_PLANS = {
    "kpi_claims_by_status_mv": (kpis.claims_by_status, "claim_status"),
    "kpi_customers_by_state_mv": (kpis.customers_by_state, "customer_state"),
    "kpi_policy_status_summary_mv": (kpis.policy_status_summary, "policy_status"),
    "kpi_premium_by_risk_category_mv": (kpis.premium_by_risk_category, "risk_category"),
    "high_claim_outliers_mv": (kpis.claim_outliers, "outlier_category"),
    "repeat_claims_mv": (kpis.repeat_claims, "customer_id"),
    "policy_kpi_mv": (kpis.policy_claim_ratio, "policy_id"),
    "settlement_rate_kpi_mv": (kpis.settlement_rate, "metric"),
    "high_risk_customers_kpi_mv": (kpis.high_risk_customers, "customer_id"),
    "gold_customer_masked": (masked.masked_customers, "customer_id"),
}
#: Views that read the stored base view in place of the fact.
BASE_VIEWS = ("high_claim_outliers_mv", "policy_kpi_mv")
#: Views with a row per row of a stored table, which are written without moving rows between tasks.
SORTED_VIEWS = ("high_claim_outliers_mv", "gold_customer_masked")
APPENDED = (
    "silver_claims", "silver_customers", "silver_fnol", "silver_payments", "silver_policies", "silver_vehicles",
    "dim_customer", "dim_policy", "dim_vehicle", "fact_claims", "gold_customer_history_scd2",
)


@dataclass(frozen=True)
class FeedSource:
    """Where a raw feed's Parquet files land: a folder, optionally narrowed by a file-name glob."""

    path: str
    glob: str | None = None
    #: Keys are text, as in the raw tables of the landing zone: whole numbers are read as such, other text as NULL.
    text_keys: bool = False

    @property
    def files(self) -> str:
        """What to read: a glob in the path matches tables stored as one file and as a folder of files."""
        return f"{self.path}/{self.glob}" if self.glob else self.path


def feed_sources(root: str) -> dict[str, FeedSource]:
    """Feeds stored side by side in one folder as ``<table>*.parquet`` files."""
    return {f: FeedSource(root, f"{spec.table}*.parquet") for f, spec in FEEDS.items()}


def _with_batch(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField(BATCH, IntegerType())])


class Pipeline:
    def __init__(self, spark: SparkSession, sources: dict[str, FeedSource], root: str,
                 *, max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER):
        self.spark = spark
        self.sources = sources
        self.wh = Warehouse(spark, root)
        self.max_files = max_files_per_trigger
        self._schemas: dict[str, StructType] = {}
        self._lookup: str | None = None

    # Schemas -------------------------------------------------------------

    def raw_schema(self, feed: str) -> StructType:
        src = self.sources[feed]
        reader = self.spark.read
        if not src.glob:
            reader = reader.option("recursiveFileLookup", "true")
        return reader.parquet(src.files).schema

    def silver_schema(self, feed: str) -> StructType:
        key = f"silver_{feed}"
        if key not in self._schemas:
            empty = self.spark.createDataFrame([], self.raw_schema(feed))
            self._schemas[key] = conform(self._with_keys(empty, feed), feed).schema
        return self._schemas[key]

    # Streams -------------------------------------------------------------

    def _raw_stream(self, feed: str) -> DataFrame:
        src = self.sources[feed]
        reader = self.spark.readStream.schema(self.raw_schema(feed))
        if not src.glob:
            reader = reader.option("recursiveFileLookup", "true")
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        return self._with_keys(reader.parquet(src.files), feed)

    def _with_keys(self, raw: DataFrame, feed: str) -> DataFrame:
        if not self.sources[feed].text_keys:
            return raw
        keys = {FEEDS[feed].key, *FEEDS[feed].required}
        return raw.withColumns({k: F.when(F.col(k).rlike(WHOLE_NUMBER), F.col(k).try_cast("bigint")) for k in keys})

    def _table_stream(self, name: str, schema: StructType) -> DataFrame:
        reader = self.spark.readStream.schema(_with_batch(schema))
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        return reader.parquet(self.wh.path(name)).drop(BATCH)

    def _start(self, df: DataFrame, name: str, handler):
        return (df.writeStream.foreachBatch(handler)
                .option("checkpointLocation", self.wh.checkpoint(name))
                .trigger(availableNow=True)
                .queryName(f"{name}_{abs(hash(self.wh.root)) % 10**8}")
                .start())

    @staticmethod
    def _await(queries) -> None:
        """Wait for every stream to finish its available input; then re-raise the first failure.

        A failed stream does not interrupt the others: they finish and commit,
        and a restart resumes each one from its own checkpoint.
        """
        failure = None
        for q in queries:
            try:
                q.awaitTermination()
            except Exception as exc:  # kept until every stream has stopped
                failure = failure or exc
        if failure is not None:
            raise failure

    # Layer 1: cleaned tables ---------------------------------------------

    def _fresh_keys(self, winners: DataFrame, batch: DataFrame, stored: DataFrame, key: str) -> DataFrame:
        """Winners of a micro-batch whose key no earlier one stored.

        Stored keys are first narrowed to the batch's key range, which is pushed into
        the Parquet scan as min/max pruning.  The winners are already dealt by key, so
        only the stored keys move for the join.
        """
        span = batch.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
        if span["lo"] is None:
            return winners
        return winners.join(stored.filter(F.col(key).between(span["lo"], span["hi"])).select(key), key, "left_anti")

    def _clean_batch(self, feed: str):
        spec = FEEDS[feed]
        table = spec.silver
        schema = self.silver_schema(feed)

        def handle(batch: DataFrame, batch_id: int) -> None:
            if feed == "customers" and self.wh.exists(ERASED):
                batch = batch.join(self.wh.read(ERASED), spec.key, "left_anti")
            fresh = winning_rows(batch, feed)
            # Nothing is stored before the first micro-batch, so all its keys are new.
            if batch_id:
                fresh = self._fresh_keys(fresh, batch, self.wh.read_before(table, batch_id, schema), spec.key)
            rows = conform(fresh, feed)
            obs = Observation(f"{table}_{batch_id}")
            observed = clustered_within(rows, [spec.key]).observe(obs, *rule_counts(rows, rules(feed)))
            self.wh.write_batch(table, batch_id, observed)
            self._record_quality(feed, batch_id, obs.get)

        return handle

    def _record_quality(self, feed: str, batch_id: int, counts: dict) -> None:
        total = int(counts.get("_rows", 0))
        data = [(feed, r, total - int(counts.get(r, 0)), int(counts.get(r, 0))) for r in rules(feed)]
        report = self.spark.createDataFrame(data, "table_name string, rule string, passed bigint, failed bigint")
        report.coalesce(1).write.mode("overwrite").parquet(
            f"{self.wh.path('silver_quality_log')}/feed={feed}/{BATCH}={batch_id}")

    def run_cleaned(self, feeds: Iterable[str] = tuple(FEEDS)) -> None:
        queries = [self._start(self._raw_stream(f), FEEDS[f].silver, self._clean_batch(f)) for f in feeds]
        self._await(queries)

    # Layer 2: dimensions, fact, history ----------------------------------

    def _copy_batch(self, name: str, key: str):
        def handle(batch: DataFrame, batch_id: int) -> None:
            self.wh.write_batch(name, batch_id, clustered(batch, [key]))
        return handle

    def _policy_lookup_now(self) -> DataFrame:
        """The policy-level lookup as the cleaned tables stand now, written once for this run.

        The cleaned layer has finished before the fact stream starts, so every
        micro-batch of this run sees the same lookups; writing them once spares
        each micro-batch the policy-customer join and cuts the lineage.
        """
        policies = self.wh.read("silver_policies", self.silver_schema("policies"))
        customers = self.wh.read("silver_customers", self.silver_schema("customers"))
        snapshot = policy_lookup(policies, customers, hot_customers=hot_keys(policies, "customer_id"))
        self._lookup = f"fact_lookup/run={uuid.uuid4().hex[:12]}"
        self.wh.replace(self._lookup, snapshot)
        return self.wh.read(self._lookup)

    def _fact_batch(self):
        state: dict[str, DataFrame] = {}

        def handle(batch: DataFrame, batch_id: int) -> None:
            if "lookup" not in state:
                state["lookup"] = self._policy_lookup_now()
            fact = attach_policies(batch, state["lookup"], hot_policies=hot_keys(batch, "policy_id"))
            # Few values: sorted files let readers skip as well, and the widest rows of the job stay where they are.
            self.wh.write_batch("fact_claims", batch_id, fact_in_order(fact))
        return handle

    def customer_history(self) -> HistoryTable:
        return HistoryTable(self.wh, "gold_customer_history_scd2", ["customer_id"], "ingestion_timestamp",
                            CUSTOMER_TRACKED)

    def _history_batch(self):
        history = self.customer_history()

        def handle(batch: DataFrame, batch_id: int) -> None:
            history.apply(batch, batch_id)
        return handle

    def policy_snapshot(self) -> LatestTable:
        """Every policy with its latest sent values, upserted from each micro-batch of raw policy rows."""
        return LatestTable(self.wh, "current_policy_snapshot", ["policy_id"],
                           ["customer_id", "premium_amount_clean", "status", "last_updated_clean",
                            "file_time", "file_name", "line_no"],
                           ["file_time", "file_name", "line_no"])

    def _snapshot_batch(self):
        snapshot = self.policy_snapshot()

        def handle(batch: DataFrame, batch_id: int) -> None:
            snapshot.apply(changes(batch, "policies"), batch_id)
        return handle

    def run_snapshots(self) -> None:
        self._await([self._start(self._raw_stream("policies"), "current_policy_snapshot", self._snapshot_batch())])

    def run_gold_streams(self, names: Iterable[str] = GOLD_STREAMS) -> None:
        queries = []
        for name in names:
            feed = GOLD_STREAMS[name]
            if name in DIMENSIONS:
                handler = self._copy_batch(name, FEEDS[feed].key)
            else:
                handler = self._fact_batch() if name == "fact_claims" else self._history_batch()
            queries.append(self._start(self._table_stream(FEEDS[feed].silver, self.silver_schema(feed)), name, handler))
        self._await(queries)
        if self._lookup:
            self.wh.remove(self._lookup)
            self._lookup = None

    # Layer 3: views --------------------------------------------------------

    def fact(self) -> DataFrame:
        return current_fact(self.wh)

    def _base_rows(self) -> DataFrame:
        """The fact, clustered by status: each stored file's rows of a status lie side by side.

        The fact's files already are in that order, so they are copied one after the other.  Sorting these wide
        rows once more takes most of a task's memory, or spills.  Repaired rows are stored in no order and need it.
        """
        fact = self.fact()
        return clustered_within(fact, ["claim_status"]) if self.wh.exists(REPAIRS) else fact

    def refresh_views(self, names: Iterable[str] = VIEWS) -> None:
        """Compute the named views anew from the stored fact and the customer dimension."""
        names = set(names)
        if names & {"gold_base_mv", *BASE_VIEWS}:
            self.wh.replace("gold_base_mv", self._base_rows())
        views = {}
        for name in names - {"gold_base_mv"}:
            build, key = VIEW_PLANS[name]
            source = self.wh.read("dim_customer") if name == "gold_customer_masked" else self.wh.read("gold_base_mv") if name in BASE_VIEWS else self.fact()
            views[name] = (build(source), [key])
        # The views are independent of each other: submit their jobs from a few
        # threads so small KPI jobs run side by side instead of one after another.
        with ThreadPoolExecutor(max_workers=VIEW_THREADS) as pool:
            done = [pool.submit(self.wh.replace, name, (clustered_within if name in SORTED_VIEWS else clustered)(df, keys))
                    for name, (df, keys) in views.items()]
            for future in done:
                future.result()

    # Whole job -------------------------------------------------------------

    def run(self) -> None:
        self.run_cleaned()
        self.run_gold_streams()
        self.refresh_views()

    def run_for(self, name: str) -> DataFrame:
        """Bring one dataset up to date with the layers it needs, and return its stored rows."""
        if name in VIEWS:
            source = "dim_customer" if name == "gold_customer_masked" else "fact_claims"
        else:
            source = name
        if name == "current_policy_snapshot":
            self.run_snapshots()
            return self.policy_snapshot().read().drop("file_name", "line_no")
        cleaned = {FEEDS[f].silver: f for f in FEEDS}
        feeds = [cleaned[name]] if name in cleaned else ["claims", "policies", "customers"] if source == "fact_claims" else [GOLD_STREAMS[source]]
        self.run_cleaned(feeds)
        if source in GOLD_STREAMS:
            self.run_gold_streams([source])
        if name in VIEWS:
            self.refresh_views([name])
        return self.customer_history().read() if name == "gold_customer_history_scd2" else self.wh.read(name)

    def quality_report(self) -> DataFrame:
        log = self.wh.read("silver_quality_log").drop("feed")
        return log.groupBy("table_name", "rule").agg(
            F.sum("passed").cast("bigint").alias("passed"), F.sum("failed").cast("bigint").alias("failed"))

    def counts(self, names) -> dict[str, int]:
        out = {}
        for name in names:
            if name == "gold_customer_history_scd2":
                out[name] = self.customer_history().read().count() if self.wh.exists(name) else 0
            else:
                out[name] = self.wh.count(name)
        return out
