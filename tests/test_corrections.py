"""Withdrawing landed files and erasing expired names, on small made-up inputs."""

import datetime
from decimal import Decimal

from salesmart.plans import corrections, jobs
from salesmart.schemas import RAW_ORDER_ROWS
from salesmart.sources import store
from salesmart.sources.raw import landed_rows

AT = datetime.datetime(2024, 1, 1)


def _landed(spark, rows):
    """(order_id, customer, product, price, file, line) rows as landed."""
    return spark.createDataFrame([(i, "2024-01-01", c, "West", p, None, price, "1", f, n, AT) for i, c, p, price, f, n in rows], RAW_ORDER_ROWS)


def _named(spark, location):
    """The stored orders with their members' names instead of ids, and the number of members."""
    orders, customers, products = store.read_star(spark, location)
    whole = orders.join(customers, "customer_id").join(products, "product_id")
    return sorted(map(tuple, whole.select("order_id", "customer_name", "product_name", "revenue").collect())), customers.count(), products.count()


def test_a_withdrawn_file_leaves_the_store_as_if_it_never_landed(spark, scratch_dir):
    landed = _landed(spark, [
        ("1", "Ann", "Pen", "1", "a", 2), ("2", "Bo", "Pen", "1", "a", 3), ("3", "Cy", "Ink", "7", "a", 4), ("4", "Di", "Ink", "7", "b", 2),
        ("1", "Ann", "Pen", "1", "b", 3), ("2", "Eve", "Cup", "4", "b", 4), ("2", "Eve", "Cup", "5", "c", 2), ("2", "Eve", "Cup", "4", "b", 4),
        ("4", "Di", "Ink", "9", "a", 5), ("5", None, None, "2", "c", 3), ("1", "Ann", "Pen", "3", "c", 4),
    ])
    location = f"{scratch_dir}/store"
    jobs.full_refresh(spark, landed, location)  # order 4 came from file a as well: that file lands first
    before = {r["customer_name"]: r["customer_id"] for r in store.read_star(spark, location)[1].collect()}
    got = sorted(map(tuple, corrections.withdraw_landed_file(spark, landed, location, "a").collect()))
    assert got == [
        (1, "replaced", "b", Decimal(1), Decimal(1)), (2, "replaced", "b", Decimal(1), Decimal(4)),
        (3, "removed", None, Decimal(7), None), (4, "replaced", "b", Decimal(9), Decimal(7)),
    ]
    after = {r["customer_name"]: r["customer_id"] for r in store.read_star(spark, location)[1].collect()}
    assert set(after) == {"Ann", "Di", "Eve", None} and after["Eve"] not in before.values()
    assert all(after[name] == before[name] for name in ("Ann", "Di", None))
    jobs.full_refresh(spark, landed.where("src_file != 'a'"), f"{scratch_dir}/other")
    assert _named(spark, location) == _named(spark, f"{scratch_dir}/other")

    # Again it changes nothing, and neither an append nor a second withdrawal brings its rows back.
    kept = _named(spark, location)
    assert corrections.withdraw_landed_file(spark, landed, location, "a").count() == 0
    assert jobs.incremental_append(spark, landed, location).count() == 0
    assert _named(spark, location) == kept
    again = sorted(map(tuple, corrections.withdraw_landed_file(spark, landed, location, "b").collect()))
    assert again == [(1, "replaced", "c", Decimal(1), Decimal(3)), (2, "replaced", "c", Decimal(4), Decimal(5)), (4, "removed", None, Decimal(7), None)]


def test_names_expire_in_every_spelling_of_their_padding(spark, scratch_dir):
    def day(n):
        return datetime.datetime(2024, 6, 1) - datetime.timedelta(days=n)

    rows = [
        ("1", " Ann", day(900)), ("2", "Ann ", day(731)), ("bad", "Bo", day(0)), ("3", "Bo", day(900)), ("4", "Cy", day(730)),
        ("5", "ann", day(800)), ("6", None, day(900)), ("7", "NA", day(900)), ("8", " NA ", day(900)), ("8", " NA ", day(900)),
    ]
    raw = spark.createDataFrame([(i, "2024-01-01", c, "West", "Pen", None, "2", "1", "a", n, at) for n, (i, c, at) in enumerate(rows)], RAW_ORDER_ROWS)
    written = corrections.expire_customer_names(spark, raw, f"{scratch_dir}/landed", f"{scratch_dir}/store")
    names = [r["customer_name"] for r in written.orderBy("src_line").collect()]
    assert names == [None, None, "Bo", "Bo", "Cy", None, None, "NA", None, None]
    assert written.drop("customer_name").exceptAll(raw.drop("customer_name")).count() == 0
    assert corrections.without_expired_names(written).exceptAll(written).count() == 0  # a second run changes nothing
    jobs.full_refresh(spark, landed_rows(raw), f"{scratch_dir}/before")
    totals = [store.read_star(spark, f"{scratch_dir}/{s}")[0].groupBy("order_date").sum("revenue").collect() for s in ("before", "store")]
    assert totals[0] == totals[1]


def test_superseded_folders_are_those_no_reader_of_the_newest_snapshot_needs(spark, scratch_dir):
    landed = _landed(spark, [("1", "Ann", "Pen", "1", "a", 2)])
    jobs.full_refresh(spark, landed, scratch_dir)
    assert store.superseded_folders(spark, scratch_dir) == []
    old = {path for paths in store.latest_snapshot(spark, scratch_dir).values() for path in paths}
    jobs.full_refresh(spark, landed, scratch_dir)
    assert set(store.superseded_folders(spark, scratch_dir)) == old
