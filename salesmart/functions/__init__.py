"""Column functions: text standardisation and lenient parsing."""

from salesmart.functions.parse import (
    DATE_FORMATS,
    MISSING_TOKENS,
    month_of,
    null_tokens,
    parse_date,
    parse_decimal,
    parse_quantity,
    parse_whole_number,
)
from salesmart.functions.text import standardise_region, strip_space, title_letter_runs

__all__ = [
    "DATE_FORMATS",
    "MISSING_TOKENS",
    "month_of",
    "null_tokens",
    "parse_date",
    "parse_decimal",
    "parse_quantity",
    "parse_whole_number",
    "standardise_region",
    "strip_space",
    "title_letter_runs",
]
