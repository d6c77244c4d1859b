"""Hand-worked values at the edges of dates and times."""

from __future__ import annotations

import datetime as dt

from claimsmith.functions.parsing import parse_iso_timestamp


def test_a_sixtieth_second_is_not_a_time(spark):
    rows = spark.createDataFrame([("2024-01-01 10:00:60",), ("2024-01-01 10:00:59",), ("2024-01-01",)], "t string")
    assert [r[0] for r in rows.select(parse_iso_timestamp("t").isNotNull()).collect()] == [False, True, True]
