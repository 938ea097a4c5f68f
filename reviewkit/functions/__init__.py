"""Column-level functions: lenient date and integer parsing, parameter checks."""

from reviewkit.functions.dates import (
    extract_date_prefix,
    parse_iso_date,
    parse_mixed_date,
    parse_us_date,
    review_month,
)
from reviewkit.functions.numbers import lenient_int

__all__ = [
    "extract_date_prefix",
    "lenient_int",
    "parse_iso_date",
    "parse_mixed_date",
    "parse_us_date",
    "review_month",
]
