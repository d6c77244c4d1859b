"""The development triangle and the reserves, worked by hand on made-up claims."""

from __future__ import annotations

import datetime as dt

import pytest

from claimsmith.plans.reserves import development_triangle, reserve_estimate

UTC = dt.timezone.utc
SCHEMA = "claim_id string, policy_id string, claim_amount string, claim_status string, claim_date string, file_name string, file_time timestamp, line_no int"
# The latest arrival is on a leap day, so the instants before it are 28 February 2023 and 2022.
ROWS = [
    ("A", "P", "100", "2022-01-10", "2022-02-28"),
    ("A", "P", "150", "2022-01-10", "2022-12-01"),
    ("A", "P", "180", "2022-01-10", "2024-01-01"),
    ("B", "P", "50", "2022-02-01", "2023-03-01"),
    ("C", "P", "200", "2023-01-05", "2023-02-01"),
    ("C", "P", "300", "2023-06-05", "2023-12-01"),
    ("D", "P", "n/a", "2023-05-05", "2023-07-01"),
    ("E", "P", "40", "2024-01-20", "2024-02-29"),
    ("F", "P", "999", "unknown", "2024-02-01"),
    ("G", "P", "999", "2025-01-01", "2024-02-01"),
    ("A", None, "777", "2022-01-10", "2024-02-01"),
]


@pytest.fixture()
def triangle(spark):
    rows = [(claim, policy, amount, "OPEN", day, "claims.csv", dt.datetime.fromisoformat(landed).replace(tzinfo=UTC), i) for i, (claim, policy, amount, day, landed) in enumerate(ROWS)]
    return development_triangle(spark.createDataFrame(rows, SCHEMA))


def test_triangle(triangle):
    assert {(r.loss_year, r.age): (r.claims, float(r.known)) for r in triangle.collect()} == {
        (2022, 0): (2, 100), (2022, 1): (2, 150), (2022, 2): (2, 230), (2023, 0): (2, 200), (2023, 1): (2, 300), (2024, 0): (1, 40)}


def test_reserves(triangle):
    got = {r.loss_year: r for r in reserve_estimate(triangle).collect()}
    first, second = (150 + 300) / (100 + 200), 230 / 150
    assert {year: r.development_factor for year, r in got.items()} == pytest.approx({2022: 1, 2023: second, 2024: first * second})
    assert got[2024].ultimate == pytest.approx(40 * first * second) and got[2024].reserve == pytest.approx(40 * first * second - 40)
    assert got[2022].reserve == 0 and float(got[2023].incurred) == 300


def test_no_claims(spark):
    assert reserve_estimate(development_triangle(spark.createDataFrame([], SCHEMA))).count() == 0
