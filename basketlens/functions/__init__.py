"""Column-level helpers: parsing of raw text, rounding, banding."""

from basketlens.functions.parsing import (
    decimal_text,
    event_timestamp,
    integer_part,
    is_decimal_text,
    month_start,
    round_half_up,
    strict_timestamp,
    strip_blanks,
    week_start,
)
from basketlens.functions.banding import band, band_order, first_match

__all__ = [
    "band",
    "band_order",
    "decimal_text",
    "event_timestamp",
    "first_match",
    "integer_part",
    "is_decimal_text",
    "month_start",
    "round_half_up",
    "strict_timestamp",
    "strip_blanks",
    "week_start",
]
