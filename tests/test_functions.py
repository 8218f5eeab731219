"""Column functions: standardising text and lenient parsing."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.functions import (
    MISSING_TOKENS,
    null_tokens,
    parse_date,
    parse_decimal,
    parse_quantity,
    parse_whole_number,
    standardise_region,
)


def _apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_region_standard_form(spark):
    values = ["  NORTH-WEST ", "nORTH-wEST", "\tCOASTAL ", "central plains", "o'neil", " metro ",
              "x1y", "", None, "ÉCLAIR-île"]
    assert _apply(spark, standardise_region, values) == [
        "North-West", "North-West", "Coastal", "Central Plains", "O'Neil", "Metro", "X1Y", "", None,
        "Éclair-Île"]


def test_region_standardising_twice_equals_once(spark):
    values = ["  NORTH-WEST ", "sOUTH-eAST", "Lake side", "a--b  c"]
    once = _apply(spark, standardise_region, values)
    assert _apply(spark, standardise_region, once) == once


def test_missing_tokens_match_exactly(spark):
    values = list(MISSING_TOKENS) + [" NA", "na", "NA ", "Null", "x"]
    got = _apply(spark, null_tokens, values)
    assert got[: len(MISSING_TOKENS)] == [None] * len(MISSING_TOKENS)
    assert got[len(MISSING_TOKENS):] == [" NA", "na", "NA ", "Null", "x"]


def test_order_id_must_be_whole(spark):
    values = ["7", "7.0", " 8 ", "7.5", "ORD-7", "1e3", "9223372036854775807", "9223372036854775808", "-3", None]
    assert _apply(spark, parse_whole_number, values) == [
        7, 7, 8, None, None, 1000, 9223372036854775807, None, -3, None]


def test_quantity_truncates_and_defaults(spark):
    values = ["2.9", "-1.5", "1e1", " 2 ", "two", "abc", "0", "-2", None, "NaN", "3.0", "4421"]
    assert _apply(spark, parse_quantity, values) == [2, -1, 10, 2, 1, 1, 0, -2, 1, 1, 3, 4421]


def test_price_is_decimal_or_null(spark):
    values = ["1566", "920.00", "  75 ", "1e2", "oops", "1,299", "Rs. 499", "TBD", "1.2.3", "NaN", "Infinity",
              "0", "-", None]
    assert _apply(spark, parse_decimal, values) == [
        Decimal("1566"), Decimal("920"), Decimal("75"), Decimal("100"), None, None, None, None, None, None,
        None, Decimal("0"), None, None]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-01-05", datetime.date(2024, 1, 5)),
        ("2024-1-5", datetime.date(2024, 1, 5)),
        ("2024-01-05 13:45:00", datetime.date(2024, 1, 5)),
        ("2024-1-5 13:45:00.5", datetime.date(2024, 1, 5)),
        ("2024-03-01 10:11:12.000000", datetime.date(2024, 3, 1)),
        ("2024-03-01 10:11:12.", None),
        ("2024-02-30 10:11:12.000000", None),
        ("2024-02-30", None),
        ("2025-13-01", None),
        ("01/01/2023", None),
        ("not-a-date", None),
        ("yesterday", None),
        (" 2024-01-05", None),
        ("24-1-5", None),
        ("2024-01-05 25:00:00", None),
    ],
)
def test_dates(spark, text, expected):
    assert _apply(spark, parse_date, [text]) == [expected]
