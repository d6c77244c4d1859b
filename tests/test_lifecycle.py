"""Claim lifecycles and unanswered notices on made-up rows that land file by file or all at once."""

import datetime as dt
import itertools
from decimal import Decimal

import pytest

from claimsmith.streaming import lifecycle
from claimsmith.streaming.store import BATCH, Warehouse

UTC = dt.timezone.utc
ARRIVAL = "file_name string, file_time timestamp, line_no int"
SCHEMAS = {
    "claim_feed": "claim_id long, policy_id long, claim_amount string, claim_status string, claim_date string",
    "fnol_feed": "event_id long, event_time string, event_type string, description string",
    "notice_claim_feed": "event_id long, claim_id long",
    "payment_feed": "payment_id long, amount string",
    "payment_claim_feed": "payment_id long, claim_id long",
}


def _day(n):
    return dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(days=n)


#: (landing day, table, rows), in the order in which the files are delivered.
DELIVERIES = [
    (0, "fnol_feed", [(1, "01-01-2024 08:00", "FIRE", None), (2, "02-01-2024 08:00", None, None), (3, None, "HAIL", None), (4, None, "HAIL", None)]),
    (1, "claim_feed", [(10, 5, "100", "OPEN", "2024-01-01"), (None, 5, "1", "OPEN", None), (11, None, "1", "OPEN", None)]),
    (2, "notice_claim_feed", [(1, 10), (2, 20), (None, 10), (4, None)]),
    (3, "payment_feed", [(7, "30"), (8, "x"), (9, "5")]),
    (4, "payment_claim_feed", [(7, 20), (8, 10), (9, 99)]),
    (30, "claim_feed", [(20, 6, "50", "SETTLED", "2024-01-02"), (10, 5, "20", "SETTLED", "2024-02-02")]),
    (3, "payment_claim_feed", [(7, 10)]),  # delivered late, but sent before the other link of payment 7
    (31, "notice_claim_feed", [(3, 10)]),
    (40, "claim_feed", [(10, 5, None, None, None)]),
]


def _deliver(spark, folder, number):
    day, table, rows = DELIVERIES[number]
    data = [(*row, f"file-{number}", _day(day), line) for line, row in enumerate(rows)]
    spark.createDataFrame(data, f"{SCHEMAS[table]}, {ARRIVAL}").coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")


@pytest.fixture()
def landing(spark, scratch):
    for table, schema in SCHEMAS.items():
        spark.createDataFrame([], f"{schema}, {ARRIVAL}").coalesce(1).write.parquet(f"{scratch}/in/{table}.parquet")
    return f"{scratch}/in"


def _times(rows):
    return {r[0]: tuple(v.astimezone(UTC) if isinstance(v, dt.datetime) else v for v in r[1:]) for r in rows}


LIFECYCLES = {
    10: (dt.date(2024, 1, 1), dt.datetime(2024, 1, 1, 8, tzinfo=UTC), _day(1), _day(30), "UNKNOWN", Decimal(0), 2, 2, Decimal(30), _day(3), _day(3), Decimal(-30)),
    20: (dt.date(2024, 1, 2), dt.datetime(2024, 1, 2, 8, tzinfo=UTC), _day(30), _day(30), "SETTLED", Decimal(50), 1, 0, Decimal(0), None, None, Decimal(50)),
}
#: Notice 2 is answered exactly at its deadline, notice 3 a day late, notice 4 never.
UNANSWERED = {3: ("HAIL", _day(0), _day(30), 10, _day(31)), 4: ("HAIL", _day(0), _day(30), None, None)}


@pytest.mark.parametrize("runs", [[9], [5, 4], [6, 1, 1, 1]])
def test_results_do_not_depend_on_the_cut_into_batches(spark, scratch, landing, runs):
    claims, notices = (build(Warehouse(spark, f"{scratch}/out"), landing) for build in (lifecycle.lifecycle_table, lifecycle.notice_table))
    files = itertools.count()
    for size in runs:
        for _ in range(size):
            _deliver(spark, landing, next(files))
        claims.run()
        notices.run()
    assert _times(claims.read().collect()) == LIFECYCLES
    assert _times(lifecycle.unanswered(notices).collect()) == UNANSWERED


def test_a_batch_updates_only_the_claims_it_touches(spark, scratch, landing):
    table = lifecycle.lifecycle_table(Warehouse(spark, f"{scratch}/out"), landing)
    for number in range(6):
        _deliver(spark, landing, number)
    table.run()
    assert table.read().filter("claim_id = 20").first().paid == Decimal(30)
    _deliver(spark, landing, 7)
    table.run()
    table.run()  # nothing new
    stored = spark.read.parquet(table.wh.path(table.name))
    last = stored.agg({BATCH: "max"}).first()[0]
    assert [r.claim_id for r in stored.filter(stored[BATCH] == last).collect()] == [10]


def test_a_notice_is_reported_before_its_answer_and_completed_by_it(spark, scratch, landing):
    table = lifecycle.notice_table(Warehouse(spark, f"{scratch}/out"), landing)
    _deliver(spark, landing, 0)
    table.run()
    assert lifecycle.unanswered(table).count() == 0  # no deadline has passed
    _deliver(spark, landing, 8)
    table.run()
    assert {r.event_id: r.answered_at for r in lifecycle.unanswered(table).collect()} == {1: None, 2: None, 3: None, 4: None}
    _deliver(spark, landing, 7)
    table.run()
    reported = {r.event_id: r.answered_at for r in lifecycle.unanswered(table).collect()}
    assert reported[3].astimezone(UTC) == _day(40)
