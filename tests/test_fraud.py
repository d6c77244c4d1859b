"""Planted odd claims must come first (all rows are made up)."""

import datetime as dt
import random
from decimal import Decimal

from claimsmith.plans import fraud


def _tables(spark, odd):
    dice, start = random.Random(5), dt.datetime(2024, 1, 1)
    policies = [(p, p // 2, Decimal(dice.randrange(500, 1500)), start + dt.timedelta(days=dice.randrange(30))) for p in range(200)]
    claims = [(c, dice.randrange(200), None, start + dt.timedelta(days=200 + dice.randrange(100))) for c in range(1000)]
    # A normal claim is about twice the premium and reported within three weeks.
    claims = [(c, p, policies[p][2] * 2 + dice.randrange(100), (t - dt.timedelta(days=dice.randrange(1, 20))).date(), t) for c, p, _, t in claims]
    return (spark.createDataFrame(claims + odd, "claim_id long, policy_id long, claim_amount_clean decimal(12,2), claim_date_clean date, file_time timestamp"),
            spark.createDataFrame(policies, "policy_id long, customer_id long, premium_amount_clean decimal(10,2), file_time timestamp"),
            spark.createDataFrame([(c, "HIGH" if c % 3 == 0 else "LOW") for c in range(100)], "customer_id long, risk_category string"))


def test_planted_claims_come_first(spark):
    late = dt.datetime(2024, 9, 1)
    odd = [(5000, 3, Decimal(900000), late.date(), late), (5001, 4, Decimal(2000), dt.date(2015, 1, 1), late), (5002, 5, Decimal(1), dt.date(2024, 8, 30), late)]
    rows = fraud.unusual_claims(fraud.claim_measures(*_tables(spark, odd), hot_policies=[3])).collect()
    assert len(rows) == 1003
    ranked = sorted(rows, key=lambda r: -r.score)
    assert {r.claim_id for r in ranked[:3]} == {5000, 5001, 5002}
    reasons = {r.claim_id: r.reason for r in ranked[:3]}
    assert reasons[5000] in ("amount", "amount_to_premium") and reasons[5001] == "days_to_report"


def test_unknown_values_and_small_tables(spark):
    claims, policies, customers = _tables(spark, [])
    lost = spark.createDataFrame([(1, 999, Decimal(0), None, dt.datetime(2024, 1, 1))], claims.schema)
    assert [(r.score, r.reason) for r in fraud.unusual_claims(fraud.claim_measures(lost, policies, customers)).collect()] == [(0.0, None)]
    assert fraud.unusual_claims(fraud.claim_measures(lost.limit(0), policies, customers)).count() == 0
    twice = fraud.unusual_claims(fraud.claim_measures(lost.union(lost), policies, customers)).collect()
    assert [r.score for r in twice] == [0.0, 0.0]
