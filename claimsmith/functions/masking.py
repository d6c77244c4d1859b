"""Masks for personal data.

All three keep NULL as NULL and count characters as Unicode code points, with
no normalisation, because Spark's ``substring`` and ``length`` do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mask_first_char(c: Column | str) -> Column:
    """First character plus a fixed ``***``, hiding the length (``'Jo Li'`` -> ``'J***'``)."""
    c = _as_col(c)
    return F.concat(F.substring(c, 1, 1), F.lit("***"))


def mask_proportional(c: Column | str) -> Column:
    """First character plus one ``*`` per remaining character (``'Jo Li'`` -> ``'J****'``).

    The empty string stays empty and a one-character value stays clear.
    """
    c = _as_col(c)
    return F.concat(F.substring(c, 1, 1), F.repeat(F.lit("*"), F.length(c) - 1))


def mask_for_member(c: Column | str, is_member: Column) -> Column:
    """Clear text when ``is_member`` is true, the proportional mask otherwise (NULL counts as false)."""
    c = _as_col(c)
    return F.when(F.coalesce(is_member, F.lit(False)), c).otherwise(mask_proportional(c))
