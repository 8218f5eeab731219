"""Lenient parsers for the raw order fields.

Each one turns bad text into NULL instead of failing, so they stay safe under
ANSI mode (Spark's default): ``try_cast`` and ``try_to_date`` never raise.
Numbers go through DECIMAL, never DOUBLE, because a DOUBLE parse accepts
'NaN', 'Infinity' and Java forms such as '1d', while a DECIMAL parse accepts
exactly plain and scientific decimal notation.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.text import strip_space

# Text that a CSV reader treats as a missing value by default (the pandas
# convention the order feed was exported with). Matching is exact.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Accepted order date layouts: the Spark datetime pattern and a regular
# expression for exactly the text that pattern can read. The expression is
# tested first so that junk never reaches the parser, where a failed parse
# costs a thrown exception. Any time of day is dropped.
DATE_FORMATS = (
    ("yyyy-M-d", r"^\d{4}-\d{1,2}-\d{1,2}$"),
    ("yyyy-M-d HH:mm:ss[.SSSSSSSSS]", r"^\d{4}-\d{1,2}-\d{1,2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$"),
)

# Plain or scientific decimal notation: the text java.math.BigDecimal reads.
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

# Digits alone, few enough for any BIGINT: most ids and quantities. They need no decimal arithmetic.
_PLAIN_WHOLE = r"^\d{1,18}$"

# Wide enough for every BIGINT with 18 fractional digits to spare.
_WIDE_DECIMAL = "decimal(38,18)"


def null_tokens(col: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """NULL when the text equals one of ``tokens`` exactly, else the text unchanged."""
    return F.when(col.isin(*tokens), F.lit(None).cast("string")).otherwise(col)


def parse_decimal(col: Column, type_name: str = "decimal(18,4)") -> Column:
    """Padded plain or scientific decimal text as a DECIMAL; anything else (or overflow) NULL."""
    text = strip_space(col)
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(type_name))


def parse_whole_number(col: Column) -> Column:
    """A BIGINT when the text is a decimal number with a whole value ('7.0' is 7).

    '7.5', 'ORD-7' and values outside the BIGINT range give NULL, so a
    fractional id can never be truncated onto another order's id.
    """
    text, number = strip_space(col), parse_decimal(col, _WIDE_DECIMAL)
    return F.when(text.rlike(_PLAIN_WHOLE), text.try_cast("long")).when(number == F.floor(number), number.try_cast("long"))


def parse_quantity(col: Column, default: int | None = 1) -> Column:
    """A decimal quantity truncated toward zero ('2.9' is 2, '-1.5' is -1, '1e1' is 10).

    Missing or unparseable text gives ``default``.
    """
    text = strip_space(col)
    number = F.when(text.rlike(_PLAIN_WHOLE), text.try_cast("long")).otherwise(parse_decimal(col, _WIDE_DECIMAL).try_cast("long"))
    return F.coalesce(number, F.lit(default).cast("long"))


def parse_date(col: Column, formats: Sequence[tuple[str, str]] = DATE_FORMATS) -> Column:
    """The first of ``formats`` whose layout the text has, read as a real calendar date, else NULL.

    ``formats`` holds (Spark datetime pattern, regular expression of its
    layout) pairs. Impossible dates such as '2024-02-30' give NULL.
    """
    parsed = None
    for pattern, layout in formats:
        value = F.try_to_date(col, pattern)
        parsed = F.when(col.rlike(layout), value) if parsed is None else parsed.when(col.rlike(layout), value)
    return parsed


def month_of(col: Column) -> Column:
    """Year and month of a date as 'yyyy-MM' text; NULL stays NULL."""
    return F.date_format(col, "yyyy-MM")


def utc_date(col: Column) -> Column:
    """The calendar date of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / 86_400).cast("int"))
