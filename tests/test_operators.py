import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from claimsmith.operators import layout
from claimsmith.operators.dedup import first_arrival, last_arrival
from claimsmith.operators.lookup import hot_keys, hot_keys_of, lookup
from claimsmith.operators.scd2 import as_of, scd2
from claimsmith.plans import model


def _ts(day):
    return dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc)


def test_first_and_last_arrival(spark):
    df = spark.createDataFrame(
        [(1, "b", _ts(2), "f1", 2), (1, "a", _ts(1), "f2", 9), (1, "c", _ts(1), "f3", 1), (2, "z", _ts(5), "f1", 3)],
        "k int, v string, file_time timestamp, file_name string, line_no int")
    assert {(r.k, r.v) for r in first_arrival(df, "k").collect()} == {(1, "a"), (2, "z")}
    assert {(r.k, r.v) for r in last_arrival(df, "k").collect()} == {(1, "b"), (2, "z")}


def test_arrival_order_sorts_rows_only_after_they_are_dealt_by_key(spark, scratch):
    spark.range(100).selectExpr("id % 7 AS k", "id AS file_time", "'f' AS file_name", "id AS line_no").write.parquet(f"{scratch}/rows")
    winners = first_arrival(spark.read.parquet(f"{scratch}/rows"), "k")
    plan = winners._jdf.queryExecution().executedPlan().toString()
    before, _, below = plan.partition("Exchange")
    assert "Sort" in before and "Sort" not in below and "Exchange" not in below
    assert {(r.k, r.line_no) for r in winners.collect()} == {(k, k) for k in range(7)}


def test_salted_lookup_equals_plain_join(spark):
    left = spark.range(0, 2000).select(
        F.col("id").alias("row"), F.when(F.col("id") % 3 == 0, F.lit(7)).when(F.col("id") % 11 == 0, F.lit(None))
        .otherwise(F.col("id") % 50).cast("long").alias("k"))
    right = spark.range(0, 40).select(F.col("id").alias("k"), (F.col("id") * 10).alias("v"))
    hot = hot_keys(left, "k", sample_fraction=0.5)
    assert 7 in hot
    as_text, from_right = hot_keys_of([(left, "k"), (right, "k")], sample_fraction=0.5)
    assert "7" in as_text and from_right == []
    for how in ("left", "left_anti", "left_semi", "inner"):
        plain = sorted(map(repr, left.join(right, "k", how).collect()))
        salted = sorted(map(repr, lookup(left, right, "k", how=how, hot=hot, spread=["row"], buckets=8).collect()))
        assert plain == salted, how
        salted_text = sorted(map(repr, lookup(left, right, "k", how=how, hot=as_text, spread=["row"], buckets=8).collect()))
        assert plain == salted_text, how


def _history(spark, changes):
    df = spark.createDataFrame([(1, t, f"f{t}", 2, v) for t, v in changes],
                               "k int, t int, file_name string, line_no int, v string")
    return sorted((r.v, r.valid_from, r.valid_to) for r in
                  scd2(df, ["k"], "t", ["v"], tiebreak=["file_name", "line_no"]).collect())


def test_scd2_versions_and_late_change(spark):
    assert _history(spark, [(10, "A"), (30, "A"), (40, "B")]) == [("A", 10, 40), ("B", 40, None)]
    late = _history(spark, [(10, "A"), (30, "A"), (40, "B"), (20, "C")])
    assert sorted(late, key=lambda x: x[1]) == [("A", 10, 20), ("C", 20, 30), ("A", 30, 40), ("B", 40, None)]


def test_scd2_nulls_compare_equal_and_ties_take_last(spark):
    df = spark.createDataFrame(
        [(1, 1, "f1", 1, None), (1, 2, "f2", 1, None), (1, 3, "f3", 1, "x"), (1, 3, "f3", 2, "y")],
        "k int, t int, file_name string, line_no int, v string")
    got = sorted(((r.valid_from, r.v, r.valid_to) for r in
                  scd2(df, ["k"], "t", ["v"], tiebreak=["file_name", "line_no"]).collect()))
    assert got == [(1, None, 3), (3, "y", None)]


def test_scd2_untracked_takes_latest_value(spark):
    df = spark.createDataFrame([(1, 1, "a", "u1"), (1, 2, "a", "u2"), (1, 3, "b", "u3")],
                               "k int, t int, v string, u string")
    got = sorted(tuple(r) for r in scd2(df, ["k"], "t", ["v"], untracked=["u"]).collect())
    assert got == [(1, "a", "u2", 1, 3), (1, "b", "u3", 3, None)]
    at = as_of(scd2(df, ["k"], "t", ["v"]), 2).collect()
    assert [r.v for r in at] == ["a"]


def test_clustered_within_moves_no_rows(spark):
    rows = spark.range(0, 1000, 1, 4).withColumn("status", F.pmod(F.xxhash64("id"), F.lit(5)))
    out = layout.clustered_within(rows, ["status"])
    assert "Exchange" not in out._jdf.queryExecution().executedPlan().toString()
    parts = out.select(F.spark_partition_id().alias("part"), "status").collect()
    assert all([r.status for r in parts if r.part == k] == sorted(r.status for r in parts if r.part == k) for k in range(4))
    assert len(parts) == 1000


def test_fact_is_sorted_before_its_calendar_parts(spark):
    rows = [(i, "OPEN" if i % 3 else None, None if i % 7 == 0 else dt.date(2020 + i % 4, 1 + i % 12, 1)) for i in range(60)]
    claims = spark.createDataFrame(rows, "claim_id int, claim_status string, claim_date date").coalesce(1)
    fact = claims.withColumns(model.calendar_parts())
    stored = model.fact_in_order(fact)
    assert stored.columns == fact.columns
    plan = stored._jdf.queryExecution().optimizedPlan().toString()
    assert "claim_year" not in plan[plan.index("Sort"):]
    got = stored.collect()
    order = [(r.claim_status or "", r.claim_year or 0) for r in got]
    assert order == sorted(order) and sorted(got, key=lambda r: r.claim_id) == fact.orderBy("claim_id").collect()
