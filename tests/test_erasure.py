"""Erasing customers: gone from every layer for good, while their claims still count."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from claimsmith.streaming.erasure import BLANKED, DELETED, RAW, departed_customers, erase, loaded_job, run_layers


@pytest.fixture()
def root(data_dir):
    """Claims, policies and customers of a small data set."""
    return os.path.join(data_dir, "sf0.01")


def test_erased_customers_stay_erased(spark, root):
    job = loaded_job(spark, root)
    keys = [r.customer_id for r in departed_customers(job.wh).collect()]
    cancelled = job.wh.read("silver_policies").groupBy("customer_id").agg(F.collect_set("status").alias("all")).collect()
    known = {r.customer_id for r in job.wh.read("silver_customers").collect()}
    assert keys and set(keys) == {r.customer_id for r in cancelled if r["all"] == ["CANCELLED"]} & known
    rows = {name: job.wh.read(name).count() for name in (RAW, "silver_customers", "fact_claims")}
    amounts = job.fact().agg(F.sum("claim_amount")).first()[0]
    resent = spark.createDataFrame(job.wh.read(RAW).where(F.col("customer_id").isin(keys)).collect(), job.wh.read(RAW).schema)

    first = {r.dataset: (r.rows_erased, r.rows_left) for r in erase(job, departed_customers(job.wh)).collect()}
    assert set(first) == {*DELETED, *BLANKED}
    assert first[RAW] == (resent.count(), rows[RAW] - resent.count())
    assert first["silver_customers"] == first["dim_customer"] == first["gold_customer_masked"] == (len(keys), rows["silver_customers"] - len(keys))
    assert first["fact_claims"][1] == first["gold_base_mv"][1] == rows["fact_claims"] and first["fact_claims"][0] > 0
    assert job.fact().where(F.col("customer_id").isin(keys) & (F.col("customer_name").isNotNull() | F.col("city").isNotNull())).count() == 0
    assert job.fact().agg(F.sum("claim_amount")).first()[0] == amounts

    stored = job.wh.read("fact_claims").select("claim_status", "claim_year", F.input_file_name().alias("file")).collect()
    for file in {r.file for r in stored}:
        order = [(r.claim_status, r.claim_year or 0) for r in stored if r.file == file]
        assert order == sorted(order)

    again = {r.dataset: (r.rows_erased, r.rows_left) for r in erase(job, spark.createDataFrame([(k,) for k in keys], "customer_id long")).collect()}
    assert again == {name: (0, left) for name, (_, left) in first.items()}

    job.wh.write_batch(RAW, 5, resent)
    run_layers(job)
    assert {name: (job.customer_history().read() if "history" in name else job.wh.read(name)).count() for name in DELETED[1:]} == {name: first[name][1] for name in DELETED[1:]}
