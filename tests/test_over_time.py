"""As-of joins, earned premium, claim rings and anonymous releases on small hand-worked tables (all rows are made up)."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from claimsmith.operators.as_of_join import as_of_join
from claimsmith.plans import earned, release, rings

UTC = dt.timezone.utc


def test_each_moment_meets_the_last_version_begun(spark):
    dice, start = random.Random(3), dt.datetime(2023, 11, 1, tzinfo=UTC)

    def instants(n):
        return [start + dt.timedelta(hours=h) for h in dice.sample(range(5000), n)]

    versions = [(key, t, f"{key}-{k}" if k % 5 else None) for key, n in ((1, 300), (2, 1), (3, 4)) for k, t in enumerate(instants(n))]
    moments = [(key, t) for key, n in ((1, 400), (2, 20), (3, 20), (4, 3), (None, 2)) for t in instants(n)]
    moments += [(1, versions[0][1]), (1, versions[0][1])]
    expected = []
    for key, t in moments:
        begun = [(since, name) for other, since, name in versions if other == key and since <= t]
        expected.append((key, t, max(begun, key=lambda v: v[0])[1] if begun else None))
    got = as_of_join(spark.createDataFrame(moments, "k long, at timestamp"), spark.createDataFrame(versions, "k long, since timestamp, name string"),
                     "k", "at", "since", ["name"]).collect()
    rows = [(r["k"], r["at"].astimezone(UTC), r["name"]) for r in got]
    assert sorted(rows, key=str) == sorted(expected, key=str)


def test_premium_is_earned_by_the_year_and_the_risk_of_the_moment(spark):
    def day(year, month, date=1):
        return dt.datetime(year, month, date, tzinfo=UTC)

    policies = spark.createDataFrame([
        (1, 7, Decimal(730), "ACTIVE", day(2021, 12, 22), day(2022, 1, 11)),  # 10 days in each year
        (2, 7, Decimal(365), "ACTIVE", day(2022, 1, 1), None),  # open until 21 January: 20 days
        (3, 7, Decimal(999), "LAPSED", day(2021, 1, 1), None),
        (4, 8, Decimal(365), "ACTIVE", day(2022, 1, 20), None)],  # 1 day of an unknown customer
        "policy_id long, customer_id long, premium_amount_clean decimal(10,2), status string, valid_from timestamp, valid_to timestamp")
    customers = spark.createDataFrame([(7, "LOW", day(2020, 1, 1)), (7, "HIGH", day(2022, 1, 6))], "customer_id long, risk_category string, valid_from timestamp")
    latest = spark.createDataFrame([(day(2022, 1, 21),)], "latest timestamp")
    in_force = earned.time_in_force(policies, customers, latest)
    claims = spark.createDataFrame([(day(2022, 1, 3), "LOW", Decimal(30)), (day(2023, 1, 3), "LOW", Decimal(5))], "landed_at timestamp, risk_category string, claim_amount decimal(12,2)")
    got = {(r.year, r.risk_category): tuple(float(x) if x is not None else None for x in r[2:]) for r in earned.loss_ratios(in_force, claims).collect()}
    expected = {(2021, "LOW"): (10 / 365, 20.0, 0, 0, 0), (2022, "LOW"): (10 / 365, 15.0, 1, 30, 2), (2022, "HIGH"): (20 / 365, 25.0, 0, 0, 0),
                (2022, None): (1 / 365, 1.0, 0, 0, 0), (2023, "LOW"): (0, 0, 1, 5, None)}
    assert set(got) == set(expected)
    for group, row in expected.items():
        assert got[group] == pytest.approx(row), group


def test_rings_follow_chains_and_count_nobody_twice(spark):
    day, later = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    rows = [(n, n, day, 1) for n in range(20, 1, -1)] + [(n, n + 1, day, 1) for n in range(20, 1, -1)]  # a chain from 2 to 20
    rows += [(31, 50, day, 5), (32, 50, day, 6), (32, 50, day, 6), (31, 51, day, 7), (32, 51, day, 8), (33, 51, day, 9)]  # 31 and 32 meet twice
    rows += [(40, 60, day, 1), (41, 60, later, 1), (40, 60, day, 1), (31, 99, day, 100)]  # another day, the same customer, nobody else
    claims = spark.createDataFrame([(c, v, d, Decimal(a)) for c, v, d, a in rows], "customer_id long, vehicle_id long, claim_date date, claim_amount decimal(12,2)")
    got = {r.customer_id: tuple(r)[1:] for r in rings.customer_rings(claims).collect()}
    chain = {n: (2, 1 if n in (2, 20) else 2, 19, 36, Decimal(36)) for n in range(2, 21)}
    assert got == chain | {n: (31, 2, 3, 6, Decimal(41)) for n in (31, 32, 33)}
    assert rings.customer_rings(claims.limit(0)).count() == 0


def test_traits_are_dropped_until_enough_customers_share_them(spark):
    rows = [(c, "Pune", "MH", "LOW", 2024, 1, 149) for c in (1, 2, 3)]  # released with all traits
    rows += [(1, "Goa", "GA", "LOW", 2024, 1, 150)] * 5  # many claims of one customer are no crowd
    rows += [(c, None, "GA", "LOW", 2024, 1, -150) for c in (4, 5)]  # with Goa's, three customers once the city is dropped
    rows += [(6, "Agra", "UP", "LOW", 2023, 2, 0), (None, "Pune", "MH", "LOW", 2024, 1, 1)]  # never enough; unknown customer
    fact = spark.createDataFrame([(*r[:6], "OPEN", Decimal(r[6])) for r in rows],
                                 "customer_id long, city string, customer_state string, risk_category string, claim_year int, claim_quarter int, claim_status string, claim_amount decimal(12,2)")
    got = sorted(map(tuple, release.anonymous_claims(fact, min_customers=3).collect()), key=str)
    assert got == sorted([(1, "Pune", "MH", "LOW", 2024, 1, "OPEN", 100)] * 3 + [(2, None, "GA", "LOW", 2024, 1, "OPEN", 200)] * 5
                         + [(2, None, "GA", "LOW", 2024, 1, "OPEN", -200)] * 2, key=str)
