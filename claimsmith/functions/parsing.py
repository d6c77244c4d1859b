"""Strict text-to-type conversions for raw feed values.

Raw feeds carry every value as text.  Spark's casts are lenient in places the
cleaning rules are not (``'1e3'`` casts to a decimal, a cast trims tabs, a
day-first pattern accepts one-digit fields), so each parser first checks the
exact textual shape with a regular expression and only then converts with a
``try_*`` function.  Anything that does not match becomes NULL, under ANSI mode
or not.  The expression runs once a value: it fixes where each field stands, so
the fields are cut out by position.  Timestamps are built with an explicit
``UTC`` zone so the result does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional fraction; surrounding U+0020 spaces allowed.
DECIMAL_TEXT = r"^ *[+-]?[0-9]+(\.[0-9]+)? *$"
INTEGER_TEXT = r"^ *[+-]?[0-9]+ *$"
# yyyy-MM-dd, optionally followed by a time of day that is discarded.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$"
# yyyy-MM-dd, yyyy-MM-dd HH:mm:ss or yyyy-MM-ddTHH:mm:ss.
ISO_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?$"
# dd-MM-yyyy HH:mm with every field at full width.
DAY_FIRST_MINUTE_TEXT = r"^[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}$"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Decimal of a plain number text, rounded half up; NULL for other text or overflow."""
    c = _as_col(c)
    return F.when(c.rlike(DECIMAL_TEXT), F.trim(c).try_cast(f"decimal({precision},{scale})"))


def parse_int(c: Column | str) -> Column:
    """Integer of an optionally signed digit string; NULL for fractions, words or overflow."""
    c = _as_col(c)
    return F.when(c.rlike(INTEGER_TEXT), F.trim(c).try_cast("int"))


def parse_iso_date(c: Column | str) -> Column:
    """Date of a valid ``yyyy-MM-dd`` text, ignoring a trailing time; NULL otherwise."""
    c = _as_col(c)
    # The pattern fixed the shape, so a plain cast only has to reject impossible days (2024-02-30).
    return F.when(c.rlike(ISO_DATE_TEXT), F.substring(c, 1, 10).try_cast("date"))


def _utc_timestamp(day: Column, time: Column) -> Column:
    return F.concat(day, F.lit("T"), time, F.lit("Z")).try_cast("timestamp")


def parse_iso_timestamp(c: Column | str) -> Column:
    """UTC timestamp of ``yyyy-MM-dd`` (midnight), ``yyyy-MM-dd HH:mm:ss`` or the ``T`` form."""
    c = _as_col(c)
    time = F.substring(c, 12, 8)
    time = F.when(time == "", "00:00:00").otherwise(time)
    return F.when(c.rlike(ISO_TIMESTAMP_TEXT), _utc_timestamp(F.substring(c, 1, 10), time))


def parse_day_first_minute(c: Column | str) -> Column:
    """UTC timestamp of exactly ``dd-MM-yyyy HH:mm``; NULL for any other shape or an invalid time."""
    c = _as_col(c)
    day = F.concat_ws("-", F.substring(c, 7, 4), F.substring(c, 4, 2), F.substring(c, 1, 2))
    return F.when(c.rlike(DAY_FIRST_MINUTE_TEXT), _utc_timestamp(day, F.concat(F.substring(c, 12, 5), F.lit(":00"))))
