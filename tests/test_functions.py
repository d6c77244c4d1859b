import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from claimsmith.functions import (
    mask_first_char,
    mask_for_member,
    mask_proportional,
    parse_day_first_minute,
    parse_decimal,
    parse_int,
    parse_iso_date,
    parse_iso_timestamp,
    python_round,
)


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_decimal_is_strict_and_rounds_half_up(spark):
    got = _one(spark, ["600.005", " 250.10 ", "1,250.00", "n/a", "1e3", "-5", "+3.1", "12345678901.00", None, "\t7"],
               lambda c: parse_decimal(c, 12, 2))
    assert got == [Decimal("600.01"), Decimal("250.10"), None, None, None, Decimal("-5.00"), Decimal("3.10"),
                   None, None, None]


def test_parse_decimal_overflow_of_narrow_type(spark):
    assert _one(spark, ["100000000", "99999999.99"], lambda c: parse_decimal(c, 10, 2)) == [None, Decimal("99999999.99")]


def test_parse_int(spark):
    got = _one(spark, ["2019", " 2015", "2019.7", "unknown", "-3", "99999999999", None], parse_int)
    assert got == [2019, 2015, None, None, -3, None, None]


def test_parse_iso_date(spark):
    got = _one(spark, ["2024-01-07", "2024-01-07 10:11:12", "31-12-2024", "2024-02-30", "unknown", "2024-1-7"],
               parse_iso_date)
    assert got == [dt.date(2024, 1, 7), dt.date(2024, 1, 7), None, None, None, None]


def test_parse_day_first_minute_is_utc_and_exact(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(v,) for v in ["07-01-2024 08:30", "2024-01-07 08:30", "07-01-2024 08:30:00",
                                                    "7-1-2024 8:30", "N/A", "31-02-2024 10:00", "01-01-2024 24:00"]],
                                   "v string")
        got = [r[0] for r in df.select(F.unix_timestamp(parse_day_first_minute("v"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    expected_first = int(dt.datetime(2024, 1, 7, 8, 30, tzinfo=dt.timezone.utc).timestamp())
    assert got == [expected_first, None, None, None, None, None, None]


def test_parse_iso_timestamp(spark):
    got = _one(spark, ["2024-01-01", "2024-01-01 09:00:00", "2024-01-01T09:00:00", "bad", "2024-01-01 09:00"],
               lambda c: F.unix_timestamp(parse_iso_timestamp(c)))
    base = int(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc).timestamp())
    assert got == [base, base + 9 * 3600, base + 9 * 3600, None, None]


def test_date_parsers_match_a_value_once(spark):
    texts = spark.createDataFrame([("2024-01-01",)], "v string")
    for parse in (parse_iso_date, parse_iso_timestamp, parse_day_first_minute):
        plan = texts.select(parse("v").alias("parsed"))._jdf.queryExecution().optimizedPlan().toString().lower()
        assert plan.count("rlike") + plan.count("regexp") == 1


def test_date_parsers_reject_impossible_fields(spark):
    texts = ["2024-01-01 23:59:60", "2024-01-01 24:00:00", "2024-02-30 10:00:00", "2024-13-01", "2024-01-01\n"]
    got = _one(spark, texts, lambda c: F.unix_timestamp(parse_iso_timestamp(c)))
    assert got == [None, None, None, None, int(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc).timestamp())]
    assert _one(spark, ["31-04-2024 10:00", "01-12-2024 10:60"], parse_day_first_minute) == [None, None]


def test_masks(spark):
    values = [None, "", "X", "Jo Li", "UNKNOWN", "éx"]
    assert _one(spark, values, mask_first_char) == [None, "***", "X***", "J***", "U***", "e***"]
    assert _one(spark, values, mask_proportional) == [None, "", "X", "J****", "U******", "e**"]
    assert _one(spark, values, lambda c: mask_for_member(c, F.lit(True))) == values
    assert _one(spark, values, lambda c: mask_for_member(c, F.lit(None).cast("boolean"))) == \
        [None, "", "X", "J****", "U******", "e**"]


def test_python_round_matches_builtin(spark):
    values = [1 / 32 * 100, 107 / 4000 * 100, 2 / 7 * 100, 0.0, 100.0, 0.125, 0.375]
    got = _one(spark, values, python_round, "double")
    assert got == [round(v, 2) for v in values]
    assert got[0] == 3.12 and got[1] == 2.67
