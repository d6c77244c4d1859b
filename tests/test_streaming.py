"""Multi-run behaviour of the streaming job over small made-up feeds written as landed increments."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimsmith.plans import cleaning
from claimsmith.sources.feeds import FEEDS
from claimsmith.streaming import running
from claimsmith.streaming.history import HistoryTable, LatestTable
from claimsmith.streaming.pipeline import FeedSource, Pipeline
from claimsmith.streaming.repair import repair_fact
from claimsmith.streaming.store import Warehouse

from .fixtures import COLUMNS, raw_feed


def _land(spark, stage, feed, rows_df, name):
    rows_df.coalesce(1).write.mode("overwrite").parquet(f"{stage}/{FEEDS[feed].table}/{name}")


def _sources(stage):
    return {f: FeedSource(f"{stage}/{spec.table}") for f, spec in FEEDS.items()}


def _land_all(spark, stage, name, keep=lambda feed, df: df):
    for feed in COLUMNS:
        _land(spark, stage, feed, keep(feed, raw_feed(spark, feed)), name)


@pytest.fixture()
def stage(tmp_path):
    return str(tmp_path / "landing")


@pytest.fixture()
def root(tmp_path):
    return str(tmp_path / "warehouse")


def test_first_load_matches_batch_and_rerun_adds_nothing(spark, stage, root):
    _land_all(spark, stage, "run-1")
    p = Pipeline(spark, _sources(stage), root)
    p.run()
    counts = p.counts(["silver_claims", "silver_customers", "fact_claims", "dim_customer",
                       "gold_customer_history_scd2"])
    assert counts == {"silver_claims": 7, "silver_customers": 4, "fact_claims": 7, "dim_customer": 4,
                      "gold_customer_history_scd2": 4}
    report = {(r.table_name, r.rule): (r.passed, r.failed) for r in p.quality_report().collect()}
    batch = {f: cleaning.clean(raw_feed(spark, f), f) for f in COLUMNS}
    expected = {(r.table_name, r.rule): (r.passed, r.failed) for r in cleaning.quality_report_of(batch).collect()}
    assert report == expected
    p.run()
    assert p.counts(list(counts)) == counts
    views = p.wh.read("settlement_rate_kpi_mv").collect()
    assert {r.metric: r.value for r in views} == {"Total Claims": 7.0, "Settled Claims": 2.0, "Settlement Rate %": 28.57}


def test_claims_move_only_to_their_key_and_their_policy(spark, stage, root, monkeypatch):
    plans, write = {}, Warehouse.write_batch

    def noted(self, name, batch_id, df):
        plans[name, batch_id] = df._jdf.queryExecution().optimizedPlan().toString()
        write(self, name, batch_id, df)

    monkeypatch.setattr(Warehouse, "write_batch", noted)
    p = Pipeline(spark, _sources(stage), root)
    for run in ("run-1", "run-2"):
        _land_all(spark, stage, run)
        p.run_cleaned()
        p.run_gold_streams()
    assert {("silver_claims", 0), ("silver_claims", 1), ("fact_claims", 0)} <= set(plans)
    assert "InMemoryRelation" not in plans["silver_claims", 0] + plans["silver_claims", 1]
    assert plans["silver_claims", 1].count("Join") == 1
    assert "RepartitionByExpression" not in plans["fact_claims", 0]
    assert p.counts(["silver_claims", "fact_claims"]) == {"silver_claims": 7, "fact_claims": 7}


def test_base_view_keeps_the_order_of_the_stored_fact(spark, stage, root, monkeypatch):
    plans, replace = {}, Warehouse.replace

    def noted(self, name, df, *options):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        replace(self, name, df, *options)

    monkeypatch.setattr(Warehouse, "replace", noted)
    _land_all(spark, stage, "run-1", lambda feed, df: df.filter("policy_id <> 'P1'") if feed == "policies" else df)
    p = Pipeline(spark, _sources(stage), root)

    def refreshed():
        p.refresh_views(["gold_base_mv"])
        rows = p.wh.read("gold_base_mv").withColumn("file", F.input_file_name()).collect()
        files = {r.file: [o.claim_status for o in rows if o.file == r.file] for r in rows}
        assert all(statuses == sorted(statuses) for statuses in files.values()) and len(rows) == 7

    p.run_cleaned()
    p.run_gold_streams(["fact_claims"])
    refreshed()
    assert "Sort" not in plans["gold_base_mv"]
    _land(spark, stage, "policies", raw_feed(spark, "policies").filter("policy_id = 'P1'"), "run-2")
    p.run_cleaned(["policies"])
    assert repair_fact(p.wh, p.wh.read("silver_policies"), p.wh.read("silver_customers")) == 2
    refreshed()
    assert "Sort" in plans["gold_base_mv"]


def test_first_arrival_wins_across_runs(spark, stage, root):
    claims = raw_feed(spark, "claims")
    _land(spark, stage, "claims", claims.filter("claim_id = 'CL1' AND claim_amount = '400'"), "run-1")
    for feed in ("customers", "policies", "fnol", "payments", "vehicles"):
        _land(spark, stage, feed, raw_feed(spark, feed), "run-1")
    p = Pipeline(spark, _sources(stage), root)
    p.run_cleaned()
    resent = claims.withColumn("file_time", F.lit(dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)))
    _land(spark, stage, "claims", resent.filter("claim_id = 'CL1' AND claim_amount = '999'")
          .withColumn("claim_amount", F.lit("12345")), "run-2")
    p.run_cleaned()
    rows = p.wh.read("silver_claims").filter("claim_id = 'CL1'").collect()
    assert len(rows) == 1 and rows[0].claim_amount_clean == Decimal("400.00")


def test_late_policy_leaves_fact_row_until_repaired(spark, stage, root):
    for feed in ("claims", "customers", "fnol", "payments", "vehicles"):
        _land(spark, stage, feed, raw_feed(spark, feed), "run-1")
    policies = raw_feed(spark, "policies")
    _land(spark, stage, "policies", policies.filter("policy_id <> 'P1'"), "run-1")
    p = Pipeline(spark, _sources(stage), root)
    p.run_cleaned()
    p.run_gold_streams()
    _land(spark, stage, "policies", policies.filter("policy_id = 'P1'"), "run-2")
    p.run_cleaned()
    p.run_gold_streams()
    cl1 = p.wh.read("fact_claims").filter("claim_id = 'CL1'").first()
    assert cl1.policy_status is None and cl1.customer_id is None
    schema = spark.read.parquet(p.wh.path("fact_claims")).schema
    running.run_settlement_rate(p.wh, schema)
    changed = repair_fact(p.wh, p.wh.read("silver_policies"), p.wh.read("silver_customers"))
    assert changed == 2
    assert spark.read.parquet(p.wh.path("fact_claims_repairs")).count() == 2
    cl1 = p.fact().filter("claim_id = 'CL1'").first()
    assert (cl1.policy_status, cl1.customer_id, cl1.customer_name) == ("ACTIVE", "C1", "Asha Rao")
    assert p.fact().count() == 7
    assert repair_fact(p.wh, p.wh.read("silver_policies"), p.wh.read("silver_customers")) == 0
    running.run_settlement_rate(p.wh, schema)
    rates = {r.metric: r.value for r in running.latest(p.wh, "streaming_settlement_rate").collect()}
    assert rates["Total Claims"] == 7.0


def test_upstream_delete_does_not_stop_the_copy(spark, stage, root, tmp_path):
    _land_all(spark, stage, "run-1")
    p = Pipeline(spark, _sources(stage), root)
    p.run()
    # Remove the consumed cleaned-customers batch this test wrote, then land a new customer.
    consumed = tmp_path / "warehouse" / "tables" / "silver_customers" / "batch_id=0"
    for f in consumed.iterdir():
        f.unlink()
    consumed.rmdir()
    extra = raw_feed(spark, "customers").filter("customer_id = 'C4'").withColumn("customer_id", F.lit("C5"))
    _land(spark, stage, "customers", extra, "run-2")
    p.run()
    assert {r.customer_id for r in p.wh.read("dim_customer").collect()} == {"C1", "C2", "C3", "C4", "C5"}


def test_history_late_change_splits_versions(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    table = HistoryTable(wh, "h", ["k"], "t", ["v"])
    first = spark.createDataFrame([(1, 10, "A"), (1, 30, "A"), (1, 40, "B"), (2, 5, "Z")], "k int, t int, v string")
    table.apply(first, 0)
    assert sorted((r.v, r.valid_from, r.valid_to) for r in table.read().filter("k = 1").collect()) == [
        ("A", 10, 40), ("B", 40, None)]
    late = spark.createDataFrame([(1, 20, "C")], "k int, t int, v string")
    table.apply(late, 1)
    table.apply(late, 1)
    got = sorted(((r.valid_from, r.v, r.valid_to) for r in table.read().filter("k = 1").collect()))
    assert got == [(10, "A", 20), (20, "C", 30), (30, "A", 40), (40, "B", None)]
    assert [(r.v, r.valid_to) for r in table.read().filter("k = 2").collect()] == [("Z", None)]


@pytest.mark.parametrize("order", [(0, 1, 2, 0), (2, 1, 0), (1, 0, 2, 1, 0)])
def test_batches_apply_in_any_order_and_again(spark, tmp_path, order):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    history = HistoryTable(wh, "h", ["k"], "t", ["v"])
    newest = LatestTable(wh, "n", ["k"], ["t", "v"], ["t", "v"])
    batches = [[(1, 10, "A")], [(1, 20, "B"), (2, 7, "Y")], [(1, 30, "C"), (2, 7, "Z")]]
    for b in order:
        rows = spark.createDataFrame(batches[b], "k int, t int, v string")
        history.apply(rows, b)
        newest.apply(rows, b)
    got = sorted((r.valid_from, r.v, r.valid_to) for r in history.read().filter("k = 1").collect())
    assert got == [(10, "A", 20), (20, "B", 30), (30, "C", None)]
    assert sorted((r.k, r.t, r.v) for r in newest.read().collect()) == [(1, 30, "C"), (2, 7, "Z")]


def test_running_aggregate_counts_each_row_once(spark, stage, root):
    claims = raw_feed(spark, "claims")
    _land(spark, stage, "claims", claims.filter("claim_id IN ('CL1', 'CL2', 'CL3')"), "run-1")
    for feed in ("customers", "policies", "fnol", "payments", "vehicles"):
        _land(spark, stage, feed, raw_feed(spark, feed), "run-1")
    p = Pipeline(spark, _sources(stage), root)
    p.run_cleaned()
    p.run_gold_streams()
    schema = spark.read.parquet(p.wh.path("fact_claims")).schema
    running.run_settlement_rate(p.wh, schema)
    running.run_settlement_rate(p.wh, schema)
    _land(spark, stage, "claims", claims.filter("claim_id NOT IN ('CL1', 'CL2', 'CL3')"), "run-2")
    p.run_cleaned()
    p.run_gold_streams()
    running.run_settlement_rate(p.wh, schema)
    got = {r.metric: r.value for r in running.latest(p.wh, "streaming_settlement_rate").collect()}
    assert got == {"Total Claims": 7.0, "Settled Claims": 2.0, "Settlement Rate %": 28.57}


def test_policy_snapshot_upserts_latest_arrival(spark, stage, root, data_dir):
    import os

    from claimsmith.plans import history

    src = os.path.join(data_dir, "odd")
    feed = spark.read.parquet(f"{src}/policy_feed.parquet")
    cut = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    _land(spark, stage, "policies", feed.filter(F.col("file_time") < cut), "run-1")
    p = Pipeline(spark, _sources(stage), root)
    p.run_snapshots()
    _land(spark, stage, "policies", feed.filter(F.col("file_time") >= cut), "run-2")
    p.run_snapshots()
    p.run_snapshots()
    cols = ["policy_id", "customer_id", "premium_amount_clean", "status", "last_updated_clean", "file_time"]
    got = sorted(map(repr, p.policy_snapshot().read().select(*cols).collect()))
    want = sorted(map(repr, history.current_policy_snapshot(spark, src).select(*cols).collect()))
    assert got == want
