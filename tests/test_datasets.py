"""Stored datasets: reruns add nothing, quality counts are stored, header names keep their column."""

from __future__ import annotations

import datetime as dt

import pytest
from claimsmith.streaming.named import LAYERS, LandingToGold
from claimsmith.streaming.pipeline import FeedSource, Pipeline
from tests.fixtures import COLUMNS, raw_feed


@pytest.mark.parametrize("name", ["silver_claims", "fact_claims", "policy_kpi_mv", "current_policy_snapshot", "gold_customer_masked"])
def test_a_rerun_returns_the_same_rows(spark, scratch, name):
    for feed in COLUMNS:
        raw_feed(spark, feed).write.parquet(f"{scratch}/feeds/{feed}")
    load = Pipeline(spark, {feed: FeedSource(f"{scratch}/feeds/{feed}") for feed in COLUMNS}, f"{scratch}/store")
    first = sorted(map(str, load.run_for(name).drop("ingestion_timestamp").collect()))
    assert first and first == sorted(map(str, load.run_for(name).drop("ingestion_timestamp").collect()))


def test_landing_files_become_named_tables_and_a_rerun_adds_nothing(spark, scratch):
    """Made-up files: one with an unreadable key, one malformed line, a claim whose policy is known."""
    files = {
        "claims.csv": ["claim_id,policy_id,claim_amount,claim_status,claim_date", "1,10,5.00,OPEN,2024-01-02", "x,10,6.00,OPEN,2024-01-02", "2,10", "3,99,7.00,SETTLED,2024-01-03"],
        "policies.csv": ["policy_id,customer_id,premium_amount,status,last_updated", "10,7,100,ACTIVE,2024-01-01 00:00:00"],
        "customers.csv": ["customer_id,name,city,state,risk_category", "7,Ann,Ghent,be,HIGH"],
    }
    lines = [(path, i + 1, line, dt.datetime(2024, 1, 1)) for path, own in files.items() for i, line in enumerate(own)]
    spark.createDataFrame(lines, "file_path string, line_no int, line string, file_time timestamp").write.parquet(f"{scratch}/landing")
    job = LandingToGold(spark, f"{scratch}/landing", f"{scratch}/store", "named_tables_test", glob=None)
    try:
        job.run()
        counts = {row["dataset"]: row["rows"] for row in job.counts().collect()}
        assert len(counts) == 28 and set(counts) == {name for names in LAYERS.values() for name in names}
        assert counts["bronze_claims"] == 3 and counts["silver_claims"] == counts["fact_claims"] == counts["gold_base_mv"] == 2
        assert counts["silver_customers"] == counts["dim_customer"] == counts["gold_customer_masked"] == 1 and counts["silver_vehicles"] == 0
        fact = {row["claim_id"]: row["customer_name"] for row in spark.table("named_tables_test.fact_claims").collect()}
        assert fact == {1: "Ann", 3: None}
        assert "policy and customer" in spark.catalog.getTable("named_tables_test.fact_claims").description
        log = {(r["file_path"], r["feed"]): (r["rows"], r["bad_lines"], r["first_bad_line"]) for r in job.ingest.load_log().collect()}
        assert log[("claims.csv", "claims")] == (3, 1, 4)
        job.run()
        assert {row["dataset"]: row["rows"] for row in job.counts().collect()} == counts
    finally:
        spark.sql("DROP DATABASE IF EXISTS named_tables_test CASCADE")
