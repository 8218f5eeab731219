"""Jobs over order history on small made-up stores, with rows derived by hand."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.plans import history, jobs
from salesmart.schemas import DIM_CUSTOMER, DIM_PRODUCT, FACT_ORDERS, RAW_ORDER_ROWS
from salesmart.sources import store
from tests.fixtures import edge_landed

D = datetime.date


def _orders(spark, rows):
    """(order_id, customer_id, product_id, revenue, date) rows as an order table."""
    full = [(i, c, p, 1, None if r is None else Decimal(r), d) for i, c, p, r, d in rows]
    return spark.createDataFrame(full, FACT_ORDERS)


def test_overdue_customers(spark):
    customers = spark.createDataFrame([(1, "Ann", "North"), (2, None, None)], DIM_CUSTOMER)
    orders = _orders(spark, [
        (1, 1, 1, 5, D(2024, 1, 1)), (2, 1, 1, 7, D(2024, 1, 1)), (3, 1, 1, None, D(2024, 1, 11)),  # gap 10, silent 20
        (4, 2, 1, 1, D(2024, 1, 1)), (5, 2, 1, 1, D(2024, 1, 16)),  # gap 15, silent 15: not longer
        (6, 3, 1, None, D(2024, 1, 1)), (7, 3, 1, None, D(2024, 1, 2)),  # no member, no revenue
        (8, 4, 1, 1, D(2024, 1, 31)), (9, None, 1, 1, D(2024, 6, 1)), (10, 1, 1, 1, None),
    ])
    got = {r["customer_id"]: tuple(r)[1:] for r in history.overdue_customers(orders, customers).collect()}
    assert got == {
        1: ("Ann", "North", D(2024, 1, 11), 10, 20, 3, 12.0), 3: (None, None, D(2024, 1, 2), 1, 29, 2, None),
    }


def test_products_bought_together(spark, monkeypatch):
    monkeypatch.setattr(history, "BLOCK_PRODUCTS", 2)
    # Two prices of one pen, one lamp without a category, and one customer who buys everything.
    products = spark.createDataFrame(
        [(1, "Pen", "Office", Decimal(1)), (2, "Pen", "Office", Decimal(2)), (3, "Lamp", None, Decimal(9)), (4, None, "Home", Decimal(9)),
         *[(i, f"P{i}", "Home", Decimal(1)) for i in range(5, 12)]], DIM_PRODUCT)
    bought = [(1, p) for p in range(1, 12)] + [(2, 1), (2, 2), (2, 3), (3, 2), (4, 3), (None, 1), (3, None), (5, 99)]
    orders = _orders(spark, [(i, c, p, 1, None) for i, (c, p) in enumerate(bought)])
    found = history.products_bought_together(orders, products, min_share=0.5)
    assert sorted(map(tuple, found.collect())) == [("Lamp", None, "Pen", "Office", 3, 2, 2 / 3), ("Pen", "Office", "Lamp", None, 3, 2, 2 / 3)]
    everything = history.products_bought_together(orders, products, min_share=0.0)
    assert everything.count() == 9 * 8


def _landed(spark, rows):
    """(order_id, customer, region, product, category, quantity, file, line) rows as landed at one time."""
    at = datetime.datetime(2024, 1, 1)
    full = [(i, "2024-01-01", c, r, p, g, "10", q, f, n, at) for i, c, r, p, g, q, f, n in rows]
    return spark.createDataFrame(full, RAW_ORDER_ROWS)


def test_late_order_revisions(spark):
    landed = _landed(spark, [
        ("1", "Ann", "north", "Pen", None, "2", "a.csv", 2), ("1", "Ann", "north", "Pen", None, "9", "a.csv", 3),
        ("1", "Ann", " NORTH", "Pen", None, "2.0", "b.csv", 2),  # the same values, written otherwise
        ("1", "Ann", "north", "Pen", "Office", "2", "c.csv", 5), ("1", "Ann", "north", "Pen", None, "2", "c.csv", 6),
        ("1", "Ann", "north", "Pen", "Office", "2", "c.csv", 5),  # delivered twice
        ("2", "Bo", None, "Pen", None, "1", "b.csv", 9), ("x", "Bo", None, "Pen", None, "1", "c.csv", 9),
    ])
    got = history.late_order_revisions(landed).collect()
    assert [tuple(r) for r in got] == [(1, "c.csv", "a.csv", D(2024, 1, 1), D(2024, 1, 1), 2, 2, Decimal(20), Decimal(20))]


def test_missing_attributes_need_a_strict_majority(spark):
    rows = [("Ann", "North", "Pen", None)] * 3 + [("Ann", "West", "Pen", "Home"), ("Ann", None, "Pen", "Office")]
    rows += [("Bo", "North", None, None), ("Bo", "West", "Lamp", "Home"), ("Bo", None, "Lamp", None), (None, None, None, "Home"), (None, "West", "X", "Y")]
    clean = spark.createDataFrame(
        [(i, *r, Decimal(1)) for i, r in enumerate(rows)],
        "order_id long, customer_name string, region string, product_name string, category string, revenue decimal(28,4)",
    )
    got = {r["order_id"]: r for r in history.recover_missing_attributes(clean).collect()}
    assert len(got) == len(rows)
    assert {i: r["region"] for i, r in got.items() if r["region_recovered"]} == {4: "North"}
    assert {i: r["category"] for i, r in got.items() if r["category_recovered"]} == {7: "Home"}
    assert got[7]["region"] is None and got[0]["category"] is None and got[8]["region"] is None


def test_duplicate_members_merge_once(spark, scratch_dir):
    tables = {
        "dim_customer": spark.createDataFrame([(5, "Ann", None), (2, "Ann", None), (3, "Ann", "North"), (9, "ann", None)], DIM_CUSTOMER),
        "dim_product": spark.createDataFrame([(1, "Pen", None, Decimal(1)), (4, "Pen", None, Decimal(1)), (6, "Pen", None, Decimal(2))], DIM_PRODUCT),
        "fact_orders": _orders(spark, [(1, 5, 4, 3, None), (2, 2, 6, 3, None), (3, 77, None, 3, None), (4, None, 1, 3, None)]),
    }
    for name, table in tables.items():
        table.write.parquet(f"{scratch_dir}/{name}.parquet")
    want = [(1, 2, 1), (2, 2, 6), (3, 77, None), (4, None, 1)]
    for _ in range(2):  # a second run changes nothing
        merged = jobs.merge_duplicate_members(spark, scratch_dir)
        assert sorted(tuple(r)[:3] for r in merged.collect()) == want
        _, customers, products = store.read_star(spark, scratch_dir)
        assert sorted(r["customer_id"] for r in customers.collect()) == [2, 3, 9]
        assert sorted(r["product_id"] for r in products.collect()) == [1, 6]


def test_a_later_session_finds_store_and_reports(spark, scratch_dir):
    spark.conf.set("salesmart.stores", f"{scratch_dir}/stores")
    first = jobs.refresh_dashboard(spark, edge_landed(spark), "sales", f"{scratch_dir}/reports").collect()
    later = spark.newSession()
    later.conf.set("salesmart.stores", f"{scratch_dir}/stores")
    assert sorted(map(str, jobs.dashboard_figures(later, f"{scratch_dir}/reports").collect())) == sorted(map(str, first))
    assert store.read_star(later, store.named_location(later, "sales"))[0].count() == 7
    figures = {(r["report"], r["label"], r["detail"], r["measure"]): r["value"] for r in first}
    assert len(figures) == len(first)
    assert figures["overview_metrics", None, None, "total_revenue"] == 269.0
    assert figures["top_customers", "Ann", "North", "total_spend"] == 70.0
    assert figures["revenue_growth", "2024-01", None, "growth_pct"] is None
    with pytest.raises(ValueError):
        store.named_location(spark, "../elsewhere")


def test_a_refresh_that_fails_keeps_the_store(spark, scratch_dir, monkeypatch):
    jobs.full_refresh(spark, edge_landed(spark), scratch_dir)
    before = [sorted(map(str, t.collect())) for t in store.read_star(spark, scratch_dir)]
    write = store.write_table

    def fail_at_orders(df, path):
        if path.endswith("fact_orders"):
            raise OSError("made-up failure")
        write(df, path)

    monkeypatch.setattr(store, "write_table", fail_at_orders)
    with pytest.raises(OSError):
        jobs.full_refresh(spark, edge_landed(spark).withColumn("quantity", F.lit("50")), scratch_dir)
    assert [sorted(map(str, t.collect())) for t in store.read_star(spark, scratch_dir)] == before
