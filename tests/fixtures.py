"""A small hand-made set of raw feed rows with known cleaned results.

All names, places and amounts here are made up for the tests.  Rows arrive top
to bottom, so the last row of each feed repeats an earlier key and loses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

CUSTOMERS = [
    ("C1", " Asha Rao ", "Pune", " mh", "HIGH"),
    ("C2", "Bo", None, "ka", None),
    ("C3", "  ", "Goa", "MH", "high"),
    ("C4", "Dee", "Agra", "up", "LOW"),
    (None, "Nobody", "Pune", "mh", "LOW"),
    ("C1", "Asha Rao", "Delhi", "dl", "LOW"),
]
POLICIES = [
    ("P1", "C1", "1000", "ACTIVE", "2024-01-01 09:00:00"),
    ("P2", "C2", None, None, "2024-01-02 09:00:00"),
    ("P3", "C3", "300", "EXPIRED", "2024-01-03 09:00:00"),
    ("P4", "C9", "500", "ACTIVE", "2024-01-04 09:00:00"),
    ("P5", "C4", "700", "ACTIVE", "bad"),
    ("P6", None, "100", "ACTIVE", "2024-01-06 09:00:00"),
    ("P1", "C1", "9999", "LAPSED", "2024-06-01 09:00:00"),
]
CLAIMS = [
    ("CL1", "P1", "400", "SETTLED", "2024-01-07"),
    ("CL2", "P1", "600.005", "OPEN", "2024-04-01"),
    ("CL3", "P2", None, None, "2024-07-15"),
    ("CL4", "P3", "100", "SETTLED", "31-12-2024"),
    ("CL5", "P4", "-50", "settled", "2024-10-01"),
    ("CL6", "P6", "200", "OPEN", "2024-02-29"),
    ("CL7", "P8", "n/a", "OPEN", "2024-03-01"),
    ("CL8", None, "900", "OPEN", "2024-03-02"),
    ("CL1", "P1", "999", "REJECTED", "2024-01-08"),
]
FNOL = [
    ("E1", "07-01-2024 08:30", "COLLISION", "Rear bumper"),
    ("E2", "2024-01-07 08:30", None, None),
    (None, "08-01-2024 10:00", "THEFT", "No id"),
    ("E1", "09-01-2024 11:00", "FIRE", "Repeat"),
]
PAYMENTS = [("Y1", "120.5"), ("Y2", None), ("Y3", "-3"), ("Y4", "100000000"), ("Y1", "7")]
VEHICLES = [
    ("V1", "CAR", " Acme ", "One", "1900"),
    ("V2", None, None, None, None),
    ("V3", "BIKE", "Acme", "Two", "2030"),
    ("V4", "CAR", "Acme", "Three", "2031"),
    ("V1", "VAN", "Other", "Four", "2020"),
]

COLUMNS = {
    "claims": ("claims.csv", ["claim_id", "policy_id", "claim_amount", "claim_status", "claim_date"], CLAIMS),
    "customers": ("customrs.csv", ["customer_id", "name", "city", "state", "risk_category"], CUSTOMERS),
    "fnol": ("fnol.csv", ["event_id", "event_time", "event_type", "description"], FNOL),
    "payments": ("paymnts.csv", ["payment_id", "amount"], PAYMENTS),
    "policies": ("policies.csv", ["policy_id", "customer_id", "premium_amount", "status", "last_updated"], POLICIES),
    "vehicles": ("vehiclees.csv", ["vehicle_id", "vehicle_type", "brand", "model", "year"], VEHICLES),
}

LANDED = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def raw_feed(spark: SparkSession, feed: str) -> DataFrame:
    name, cols, rows = COLUMNS[feed]
    data = [tuple(r) + (name, LANDED, i + 2) for i, r in enumerate(rows)]
    schema = ", ".join(f"{c} string" for c in cols) + ", file_name string, file_time timestamp, line_no int"
    return spark.createDataFrame(data, schema)
