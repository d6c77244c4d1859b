"""Link KPIs, landing-time reports and row numbering on small hand-worked tables (all rows are made up)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from claimsmith.operators.ranking import numbered
from claimsmith.plans import at_landing, links


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _claims(spark):
    return spark.createDataFrame([(1, 10, Decimal(5)), (2, 10, Decimal(7)), (3, 11, Decimal(1))],
                                 "claim_id long, policy_id long, claim_amount_clean decimal(12,2)")


def test_first_link_wins_and_incomplete_links_are_dropped(spark):
    day = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
    raw = spark.createDataFrame(
        [(1, 7, day[1], "b", 2), (1, 8, day[0], "a", 2), (1, None, day[0], "a", 1), (None, 7, day[0], "a", 3), (2, 7, day[2], "c", 2)],
        "claim_id long, vehicle_id long, file_time timestamp, file_name string, line_no int")
    assert _rows(links.first_links(raw, "claim_id", "vehicle_id")) == [(1, 8), (2, 7)]


def test_claims_without_a_known_vehicle_form_one_group(spark):
    link = spark.createDataFrame([(1, 7), (2, 99)], "claim_id long, vehicle_id long")
    vehicles = spark.createDataFrame([(7, "CAR")], "vehicle_id long, vehicle_type string")
    assert _rows(links.claims_per_vehicle_type(_claims(spark), link, vehicles)) == [
        ("CAR", 1, Decimal("5.00")), (None, 2, Decimal("8.00"))]


def test_notices_of_unknown_claims_are_not_converted(spark):
    notices = spark.createDataFrame([(n, dt.datetime(2024, 1, n)) for n in (1, 2, 3, 4)], "event_id long, event_time_clean timestamp")
    link = spark.createDataFrame([(1, 1), (2, 1), (3, 50)], "event_id long, claim_id long")
    assert _rows(links.notice_conversion(notices, link, _claims(spark))) == [(4, 2, 0.5)]
    assert _rows(links.notice_conversion(notices.limit(0), link, _claims(spark))) == [(0, 0, None)]
    assert _rows(links.claims_with_several_notices(notices, link, _claims(spark))) == [
        (1, 2, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2))]


def test_waits_count_only_policies_that_land_later(spark):
    landed = dt.datetime(2024, 3, 10)
    claims = spark.createDataFrame([(policy, landed) for policy in (1, 2, 2, 3, 4)] + [(1, dt.datetime(2024, 4, 1))], "policy_id long, file_time timestamp")
    policies = spark.createDataFrame([(1, landed + dt.timedelta(days=4)), (2, landed + dt.timedelta(hours=12)), (3, landed)],
                                     "policy_id long, file_time timestamp")
    assert _rows(at_landing.policy_waits(claims, policies)) == [
        (dt.date(2024, 3, 1), 5, 3, 0.5, 4.0, 4.0), (dt.date(2024, 4, 1), 1, 0, None, None, None)]


def test_numbering_has_no_gaps_across_ranges(spark):
    rows = spark.range(1000).withColumn("size", F.col("id") % 3).repartition(7)
    got = numbered(rows, [F.col("size").desc(), F.col("id").asc()], "place", running={"so_far": "size"}).collect()
    expected = sorted(range(1000), key=lambda n: (-(n % 3), n))
    total = 0
    for place, (row, n) in enumerate(zip(sorted(got, key=lambda r: r["place"]), expected), 1):
        total += n % 3
        assert (row["place"], row["id"], row["so_far"]) == (place, n, total)
