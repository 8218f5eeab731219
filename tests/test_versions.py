"""Order versions, completeness and growth on small made-up inputs, with rows derived by hand."""

import datetime
from decimal import Decimal

from salesmart.plans import analytics, versions
from salesmart.schemas import DIM_PRODUCT, FACT_ORDERS, RAW_ORDER_ROWS

D = datetime.date


def _at(month, day=1):
    return datetime.datetime(2024, month, day)


def _landed(spark, rows):
    """(order_id, date, region, price, quantity, file, line, arrival) rows as landed."""
    full = [(i, d, "Ann", r, "Pen", None, p, q, f, n, at) for i, d, r, p, q, f, n, at in rows]
    return spark.createDataFrame(full, RAW_ORDER_ROWS)


def test_history_keeps_changes_and_returns_to_earlier_values(spark):
    landed = _landed(spark, [
        ("1", "2024-01-01", "north", "10", "2", "a", 2, _at(1)), ("1", "2024-01-01", "north", "10", "9", "a", 3, _at(1)),  # the later line doesn't count
        ("1", "2024-01-01", " NORTH", "10.0", "2.7", "b", 2, _at(2)),  # the same values, written otherwise
        ("1", "2024-01-01", None, "10", "2", "c", 2, _at(3)), ("1", "2024-01-01", None, "10", "2", "c", 2, _at(3)),  # delivered twice
        ("1", "2024-01-01", None, "10", "2", "d", 2, _at(4)), ("1", "2024-01-01", "North", "10", "2", "e", 2, _at(5)),
        ("1", "2024-01-01", "North", "no price", "7", "f", 2, _at(6)), ("x", "2024-01-01", "North", "1", "1", "f", 3, _at(6)),
        ("2", "2024-05-01", None, "3", None, "f", 4, _at(6)),
    ])
    history = versions.order_history(landed)
    got = sorted((r["order_id"], r["valid_from"], r["valid_to"], r["region"], r["revenue"]) for r in history.collect())
    assert got == [
        (1, _at(1), _at(3), "North", Decimal(20)), (1, _at(3), _at(5), None, Decimal(20)), (1, _at(5), None, "North", Decimal(20)),
        (2, _at(6), None, None, Decimal(3)),
    ]
    as_of = {m: sorted((r["order_id"], r["region"]) for r in versions.orders_as_of(history, _at(m, 15)).collect()) for m in (2, 3, 7)}
    assert as_of == {2: [(1, "North")], 3: [(1, None)], 7: [(1, "North"), (2, None)]}
    assert versions.orders_as_of(history, _at(3)).first()["region"] is None  # a version begins at its very moment
    assert versions.order_history(landed.limit(0)).count() == 0


def test_completeness_has_months_without_arrivals(spark):
    landed = _landed(spark, [
        ("1", "2024-01-05", None, "10", "1", "a", 2, _at(1, 31)), ("2", "2024-01-06", None, "30", "1", "b", 2, _at(4)),
        ("1", "2024-01-05", None, "99", "1", "b", 3, _at(4)),  # known already
        ("3", "2024-06-01", None, "5", "0", "b", 4, _at(4)), ("4", "2023-01-01", None, "1", "1", "c", 2, _at(5, 31)),
    ])
    got = sorted(map(tuple, versions.revenue_completeness(landed).collect()))
    assert got == [
        ("2023-01", "2024-05", 1, 1.0, 1.0),
        ("2024-01", "2024-01", 1, 10.0, 0.25), ("2024-01", "2024-02", 1, 10.0, 0.25), ("2024-01", "2024-03", 1, 10.0, 0.25),
        ("2024-01", "2024-04", 2, 40.0, 1.0), ("2024-01", "2024-05", 2, 40.0, 1.0),
        ("2024-06", "2024-04", 1, 0.0, None), ("2024-06", "2024-05", 1, 0.0, None),
    ]
    assert versions.revenue_completeness(landed.limit(0)).count() == 0


def test_growth_splits_into_three_effects(spark):
    # Two prices of one pen, a lamp without a category, and an order of an unknown product in a month of its own.
    products = spark.createDataFrame(
        [(1, "Pen", "Office", Decimal(2)), (2, "Pen", "Office", Decimal(3)), (3, "Lamp", None, Decimal(9)), (4, "Ink", "Office", Decimal(5))],
        DIM_PRODUCT)
    rows = [
        (1, 10, 20, D(2024, 1, 3)), (3, 1, 9, D(2024, 1, 4)), (99, 1, 50, D(2024, 2, 1)),
        (1, 2, 4, D(2024, 3, 1)), (2, 10, 30, D(2024, 3, 2)), (4, 1, 5, D(2024, 3, 3)), (3, -1, -9, D(2024, 3, 4)), (1, None, None, D(2024, 3, 5)),
        (1, 5, 10, None), (3, 2, 18, D(2024, 4, 1)),
    ]
    orders = spark.createDataFrame([(i, 1, p, q, None if r is None else Decimal(r), d) for i, (p, q, r, d) in enumerate(rows)], FACT_ORDERS)
    got = {(r["month"], r["category"]): tuple(round(x, 6) for x in r[2:]) for r in analytics.explain_revenue_growth(orders, products).collect()}
    assert got == {
        # 12 pens at 34/12 after 10 at 2: price 34 - 24, volume 24 - 20; ink is new.
        ("2024-03", "Office"): (39.0, 20.0, 19.0, 10.0, 4.0, 5.0), ("2024-03", None): (-9.0, 9.0, -18.0, 0.0, 0.0, -18.0),
        ("2024-04", "Office"): (0.0, 39.0, -39.0, 0.0, 0.0, -39.0), ("2024-04", None): (18.0, -9.0, 27.0, 0.0, 0.0, 27.0),
    }
    assert analytics.explain_revenue_growth(orders.limit(0), products).count() == 0
