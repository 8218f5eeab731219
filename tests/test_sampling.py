"""Repeatable samples, injected duplicates and approximate reports against exact answers."""

import math

from pyspark.sql import functions as F

from salesmart import catalog
from salesmart.operators.sampling import add_exact_duplicates, bernoulli_sample
from salesmart.plans import estimates


def _orders(spark, folder):
    return catalog.star(spark, folder)[0]


def test_bernoulli_sample_is_repeatable_and_bounded(spark, medium_folder):
    orders = _orders(spark, medium_folder)
    a = {r["order_id"] for r in bernoulli_sample(orders.repartition(3), 0.01, 42).collect()}
    b = {r["order_id"] for r in bernoulli_sample(orders.repartition(11), 0.01, 42).collect()}
    assert a == b
    n, f = orders.count(), 0.01
    assert abs(len(a) - f * n) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    c = {r["order_id"] for r in bernoulli_sample(orders, 0.01, 7).collect()}
    assert c != a


def test_exact_duplicates_laws(spark, small_folder):
    orders = _orders(spark, small_folder)
    n = orders.count()
    out = add_exact_duplicates(orders.repartition(4), 15, 3)
    assert out.count() == n + 15
    twice = out.groupBy(*orders.columns).count().filter("count > 1")
    assert twice.count() == 15 and twice.filter("count > 2").count() == 0
    again = add_exact_duplicates(orders.repartition(9), 15, 3)
    assert sorted(map(tuple, out.exceptAll(orders).collect())) == sorted(map(tuple, again.exceptAll(orders).collect()))
    tiny = orders.limit(4)
    assert add_exact_duplicates(tiny, 15, 3).count() == 8


def test_approx_distinct_within_bounds(spark, medium_folder):
    orders = _orders(spark, medium_folder)
    est = {r["month"]: r["customers_estimate"] for r in estimates.approx_distinct_customers_by_month(orders).collect()}
    exact = {
        r["month"]: r["n"]
        for r in orders.filter(F.col("customer_id").isNotNull())
        .groupBy(F.date_format("order_date", "yyyy-MM").alias("month"))
        .agg(F.count_distinct("customer_id").alias("n"))
        .collect()
    }
    assert est.keys() == exact.keys()
    for m, n in exact.items():
        assert est[m] == n if n < 100 else abs(est[m] - n) <= 0.05 * n


def test_quantiles_rank_within_one_percent(spark, medium_folder):
    orders, _, products = catalog.star(spark, medium_folder)
    got = {r["category"]: r for r in estimates.approx_order_value_quantiles(orders, products).collect()}
    joined = orders.join(products, "product_id").filter(F.col("revenue").isNotNull())
    for cat, row in got.items():
        values = sorted(float(r[0]) for r in joined.filter(F.col("category").eqNullSafe(cat)).select("revenue").collect())
        n = len(values)
        assert row["orders"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks and any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_heavy_hitters(spark, medium_folder):
    orders = _orders(spark, medium_folder)
    rows = orders.filter(F.col("product_id").isNotNull() & (F.col("quantity") > 0))
    total = rows.agg(F.sum("quantity")).first()[0]
    exact = {r["product_id"]: r["u"] for r in rows.groupBy("product_id").agg(F.sum("quantity").alias("u")).collect()}
    got = {r["product_id"]: r["units_estimate"] for r in estimates.heavy_hitter_products(orders).collect()}
    assert {p for p, u in exact.items() if u >= 0.01 * total} <= got.keys()
    assert all(exact[p] >= 0.005 * total and abs(got[p] - exact[p]) <= 0.001 * total for p in got)
