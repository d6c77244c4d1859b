"""Rounding that matches Python's built-in ``round``.

Python rounds the exact binary value of a double half to even, so
``round(3.125, 2)`` is 3.12 and ``round(2.675, 2)`` is 2.67.  Spark's
``bround`` rounds the shortest decimal text of the double instead and gives
2.68 for the latter.  Metric rows that must agree with Python therefore go
through this vectorised pandas UDF; it is only ever applied to a handful of
aggregated values, never to fact rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


@F.pandas_udf(DoubleType())
def _round2(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if pd.isna(v) else round(float(v), 2)).astype("float64")


def python_round(c: Column | str, digits: int = 2) -> Column:
    """``round(c, 2)`` with Python semantics (only two digits are supported)."""
    if digits != 2:
        raise ValueError("python_round supports two digits only")
    return _round2(F.col(c) if isinstance(c, str) else c)
