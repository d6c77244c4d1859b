"""Column builders: text parsing, masking and rounding, all JVM-side expressions."""

from claimsmith.functions.masking import mask_first_char, mask_for_member, mask_proportional
from claimsmith.functions.parsing import (
    parse_day_first_minute,
    parse_decimal,
    parse_int,
    parse_iso_date,
    parse_iso_timestamp,
)
from claimsmith.functions.rounding import python_round

__all__ = [
    "mask_first_char",
    "mask_for_member",
    "mask_proportional",
    "parse_day_first_minute",
    "parse_decimal",
    "parse_int",
    "parse_iso_date",
    "parse_iso_timestamp",
    "python_round",
]
