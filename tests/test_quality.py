"""Key checks, shares, the preview and region noise on small made-up tables, with rows derived by hand."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.operators.quality import duplicate_keys, orphan_keys
from salesmart.plans import jobs, reports, synthetic
from salesmart.schemas import DIM_CUSTOMER, DIM_PRODUCT, FACT_ORDERS


@pytest.fixture(scope="module")
def tables(spark):
    """Orders, customers and products with repeated, missing and dangling keys."""
    orders = [(9, 1, 1, 10), (2, 1, 2, 20), (2, 7, 3, 30), (None, None, 1, None), (None, 2, 8, 5), (4, 7, 8, 40), (1, 2, None, 7)]
    return (
        spark.createDataFrame([(i, c, p, 1, None if r is None else Decimal(r), None) for i, c, p, r in orders], FACT_ORDERS),
        spark.createDataFrame([(1, "Ann", "North"), (2, None, None), (2, "Bo", None), (None, "Cy", None)], DIM_CUSTOMER),
        spark.createDataFrame([(1, "Pen", "Office", Decimal(1)), (2, "Ink", None, Decimal(1)), (3, "Cup", "Home", Decimal(1))], DIM_PRODUCT),
    )


def test_duplicate_keys_are_repeated_or_missing(tables):
    orders, customers, products = tables
    got = duplicate_keys({"o": (orders, "order_id"), "c": (customers, "customer_id"), "p": (products, "product_id")}).collect()
    assert sorted(map(tuple, got), key=str) == sorted([("o", 2, 2), ("o", None, 2), ("c", 2, 2), ("c", None, 1)], key=str)


def test_orphans_are_orders_without_a_member(tables):
    orders, customers, products = tables
    got = orphan_keys(orders, {"customer_id": customers, "product_id": products}).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(2, "customer_id", 7), (4, "customer_id", 7), (None, "product_id", 8), (4, "product_id", 8)], key=str)
    assert jobs.star_figures(orders, customers, products)["orphans"]["rows"] == 4
    assert jobs.star_figures(orders.limit(0), customers, products)["orphans"]["rows"] == 0
    with pytest.raises(jobs.KeyViolation, match="2 order keys"):
        jobs.check_keys(orders.where("order_id = 4"), customers.limit(1), products)


def test_shares_are_of_orders_with_a_product(tables):
    orders, _, products = tables
    got = [tuple(r) for r in reports.category_share(orders, products).collect()]
    assert got == [("Home", 30.0, 0.5), (None, 20.0, 20 / 60), ("Office", 10.0, 10 / 60)]
    assert [r["share"] for r in reports.category_share(orders.withColumn("revenue", F.lit(0).cast("decimal(28,4)")), products).collect()] == [None] * 3


def test_preview_begins_with_the_smallest_ids(tables):
    assert [r["order_id"] for r in reports.orders_preview(tables[0], 4).collect()] == [1, 2, 2, 4]
    assert [r["order_id"] for r in reports.orders_preview(tables[0], 9).collect()] == [1, 2, 2, 4, 9, None, None]


def test_regions_get_their_share_of_noise(spark):
    draws = spark.range(1000).select(synthetic.noisy_region(F.lit("North"), F.col("id") / 1000).alias("region"))
    counts = {r["region"]: r["count"] for r in draws.groupBy("region").count().collect()}
    assert counts == {"north": 150, "  NORTH ": 100, "North": 750}
