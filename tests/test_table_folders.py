"""Streams read a table alike whether it is one Parquet file or a folder of them."""

from __future__ import annotations

from pathlib import Path

from claimsmith.streaming.jobs import streaming_claims_by_status


def test_running_kpi_over_tables_stored_as_folders(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    for table in Path(root).glob("*_feed.parquet"):
        spark.read.parquet(str(table)).repartition(2).write.parquet(f"{scratch}/{table.name}")
    assert sorted(streaming_claims_by_status(spark, scratch).collect()) == sorted(streaming_claims_by_status(spark, root).collect())
