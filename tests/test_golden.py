from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimsmith.plans import cleaning, masked, model

from .fixtures import raw_feed

FEEDS = ["claims", "customers", "fnol", "payments", "policies", "vehicles"]


@pytest.fixture(scope="module")
def silver(spark):
    return {f: cleaning.clean(raw_feed(spark, f), f).cache() for f in FEEDS}


@pytest.fixture(scope="module")
def fact(silver):
    return model.build_fact(silver["claims"], silver["policies"], silver["customers"]).cache()


def test_cleaned_counts(silver):
    counts = {f: df.count() for f, df in silver.items()}
    assert counts == {"claims": 7, "customers": 4, "fnol": 2, "payments": 4, "policies": 5, "vehicles": 4}


def test_first_arrival_wins(silver):
    c1 = silver["customers"].filter("customer_id = 'C1'").first()
    assert (c1.name_clean, c1.city_clean, c1.state_clean, c1.risk_category) == ("Asha Rao", "Pune", "MH", "HIGH")
    p1 = silver["policies"].filter("policy_id = 'P1'").first()
    assert p1.premium_amount_clean == Decimal("1000.00") and p1.status == "ACTIVE"


def test_coercions(silver):
    amounts = {r.claim_id: r.claim_amount_clean for r in silver["claims"].collect()}
    assert amounts["CL2"] == Decimal("600.01")
    assert amounts["CL3"] == amounts["CL7"] == Decimal("0.00")
    pays = {r.payment_id: r.amount_clean for r in silver["payments"].collect()}
    assert pays["Y2"] == pays["Y4"] == Decimal("0.00")
    assert silver["claims"].filter("claim_id = 'CL4'").first().claim_date_clean is None
    assert silver["customers"].filter("customer_id = 'C3'").first().name_clean == ""
    assert silver["claims"].schema["claim_amount_clean"].dataType.simpleString() == "decimal(12,2)"
    assert silver["payments"].schema["amount_clean"].dataType.simpleString() == "decimal(10,2)"


def test_quality_report(silver):
    report = cleaning.quality_report_of(silver).collect()
    failed = {(r.table_name, r.rule): r.failed for r in report}
    assert len(report) == 14
    nonzero = {k: v for k, v in failed.items() if v}
    assert nonzero == {("claims", "valid_claim_amount"): 1, ("fnol", "valid_event_time"): 1,
                       ("payments", "valid_amount"): 1, ("vehicles", "valid_year"): 2}
    assert all(r.passed + r.failed == silver[r.table_name].count() for r in report)


def test_fact(fact):
    rows = {r.claim_id: r for r in fact.collect()}
    assert len(rows) == 7
    cl1 = rows["CL1"]
    assert (cl1.claim_year, cl1.claim_month, cl1.claim_quarter, cl1.claim_dayofweek) == (2024, 1, 1, 1)
    cl5 = rows["CL5"]
    assert cl5.customer_id == "C9" and cl5.customer_name is None and cl5.risk_category is None
    for cid in ("CL6", "CL7"):
        assert rows[cid].customer_id is None and rows[cid].policy_status is None and rows[cid].premium_amount is None
    assert fact.columns == list(model.FACT_COLUMNS)


def test_masked_customers(silver):
    got = {r.customer_id: (r.customer_name, r.city) for r in masked.masked_customers(silver["customers"]).collect()}
    assert got == {"C1": ("A*******", "P***"), "C2": ("B*", "U******"), "C3": ("", "G**"), "C4": ("D**", "A***")}


def test_masked_for_user(spark, silver):
    # Made-up user and group rows, with the misspelt group names a real table may hold.
    members = spark.createDataFrame(
        [("ana", "account_users"), ("ana", "account_users"), ("ben", "Account_Users"), ("cy", " account_users")],
        "user_name string, group_name string")
    for user, clear in (("ana", True), ("ben", False), ("cy", False), ("nobody", False)):
        rows = masked.customers_for_user(silver["customers"], members, F.lit(user)).collect()
        names = {r.customer_id: r.customer_name for r in rows}
        assert names["C1"] == ("Asha Rao" if clear else "A*******"), user
