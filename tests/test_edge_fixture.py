"""The eleven-row edge fixture, with every table and report derived by hand."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.plans import cleaning
from tests.fixtures import LANDED_AT, edge_landed

D = datetime.date

CUSTOMERS = [(1, "Ann", "North"), (2, "Bo", "South"), (3, "Cy", "North-East"), (4, "Ann", "West"),
             (5, "Di", None), (6, None, "East")]
PRODUCTS = [(1, "Pen", "Office", Decimal("10")), (2, "Desk", "Home", Decimal("100")),
            (3, "Pen", "Office", Decimal("12")), (4, "Lamp", "Home", Decimal("25"))]
ORDERS = [(1, 1, 1, 2, Decimal("20"), D(2024, 1, 5)), (2, 2, 2, 1, Decimal("100"), D(2024, 1, 20)),
          (3, 3, 3, 2, Decimal("24"), D(2024, 2, 10)), (5, 4, 2, 1, Decimal("100"), D(2024, 4, 1)),
          (6, 5, 1, 0, Decimal("0"), D(2024, 5, 3)), (7, 6, 4, -1, Decimal("-25"), D(2024, 6, 9)),
          (8, 1, 4, 2, Decimal("50"), D(2024, 6, 10))]


def _rows(df, key=0):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: (r[key] is None, r[key]))


def test_rejected_rows_and_reasons(spark):
    landed = edge_landed(spark, partitions=2)
    got = sorted((r["src_line"], r["reason"]) for r in cleaning.rejected_rows(landed).collect())
    assert got == [(4, "duplicate_order"), (5, "missing_order_date"), (7, "missing_unit_price"),
                   (8, "missing_order_id")]


def test_cleaning_twice_equals_cleaning_once(spark):
    landed = edge_landed(spark)
    once = cleaning.clean_orders(landed)
    again_input = once.select(
        *[once[c].cast("string").alias(c) for c in ("order_id", "order_date", "customer_name", "region",
                                                     "product_name", "category", "unit_price", "quantity")],
        "src_file", "src_line",
    ).withColumn("received_at", F.lit(LANDED_AT))
    twice = cleaning.clean_orders(again_input)
    cols = ["order_id", "order_date", "customer_name", "region", "product_name", "category", "unit_price",
            "quantity", "revenue"]
    assert sorted(map(tuple, once.select(cols).collect())) == sorted(map(tuple, twice.select(cols).collect()))
