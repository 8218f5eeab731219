"""The star store: publishing, readiness, failed loads, resuming and appending."""

import os

import pytest
from pyspark.sql import functions as F

from salesmart.plans import jobs
from salesmart.sources import store
from tests.fixtures import edge_landed


def _counts(spark, location):
    return tuple(t.count() for t in store.read_star(spark, location))


def test_missing_or_empty_store_is_not_ready(spark, scratch_dir):
    assert not store.is_ready(spark, os.path.join(scratch_dir, "nowhere"))
    assert jobs.store_readiness(spark, os.path.join(scratch_dir, "nowhere")).first()["ready"] is False


def test_refresh_publishes_and_is_repeatable(spark, scratch_dir):
    landed = edge_landed(spark)
    first = jobs.full_refresh(spark, landed, scratch_dir).first()
    assert tuple(first) == (6, 4, 7, 269.0, 6, pytest.approx(269 / 7))
    assert store.is_ready(spark, scratch_dir)
    before = [sorted(map(tuple, t.collect())) for t in store.read_star(spark, scratch_dir)]
    second = jobs.full_refresh(spark, landed, scratch_dir).first()
    assert tuple(second) == tuple(first)
    after = [sorted(map(tuple, t.collect())) for t in store.read_star(spark, scratch_dir)]
    assert before == after
    assert len(store.published_ids(spark, scratch_dir)) == 2


def test_build_if_not_ready_builds_once(spark, scratch_dir):
    landed = edge_landed(spark)
    assert tuple(jobs.build_if_not_ready(spark, landed, scratch_dir).first()) == (False, 7)
    published = store.published_ids(spark, scratch_dir)
    assert tuple(jobs.build_if_not_ready(spark, landed, scratch_dir).first()) == (True, 7)
    assert store.published_ids(spark, scratch_dir) == published


def test_unpublished_snapshot_is_invisible_and_resumes(spark, scratch_dir):
    landed = edge_landed(spark)
    assert jobs.full_refresh(spark, landed, scratch_dir, until="dim_product") is None
    assert not store.is_ready(spark, scratch_dir)
    assert len(store.pending_runs(spark, scratch_dir)) == 1
    summary = jobs.resume_refresh(spark, landed, scratch_dir).first()
    assert summary["orders"] == 7
    assert store.is_ready(spark, scratch_dir)
    assert store.pending_runs(spark, scratch_dir) == []


def test_failed_load_keeps_previous_snapshot(spark, scratch_dir):
    landed = edge_landed(spark)
    jobs.full_refresh(spark, landed, scratch_dir)
    # A landed row whose order id collides after parsing would still be one
    # clean order; to force a failure, check a star with a dangling key.
    orders, customers, products = store.read_star(spark, scratch_dir)
    broken = orders.withColumn("customer_id", F.lit(999))
    with pytest.raises(jobs.KeyViolation):
        jobs.check_keys(broken, customers, products)
    duplicated = customers.unionByName(customers)
    with pytest.raises(jobs.KeyViolation):
        jobs.check_keys(orders, duplicated, products)
    assert _counts(spark, scratch_dir) == (7, 6, 4)


def test_incremental_append_keeps_ids(spark, scratch_dir):
    landed = edge_landed(spark)
    base = os.path.join(scratch_dir, "base")
    jobs.full_refresh(spark, landed.filter(F.col("src_line") <= 6), base)
    old = [sorted(map(tuple, t.collect())) for t in store.read_star(spark, base)]
    appended = jobs.incremental_append(spark, landed, base)
    new_ids = sorted(r["order_id"] for r in appended.collect())
    assert new_ids == [5, 6, 7, 8]
    orders, customers, products = store.read_star(spark, base)
    assert orders.count() == 7
    got_customers = sorted(map(tuple, customers.collect()), key=lambda r: r[0])
    assert got_customers[: len(old[1])] == old[1]
    assert [r[0] for r in got_customers] == list(range(1, len(got_customers) + 1))
    assert sorted(map(tuple, orders.filter(F.col("order_id") <= 3).collect())) == old[0]


def test_empty_order_table_is_not_ready_and_gets_rebuilt(spark, scratch_dir):
    landed = edge_landed(spark)
    nothing_valid = landed.filter(F.col("src_line") == 8)  # the row without an order id
    summary = jobs.full_refresh(spark, nothing_valid, scratch_dir).first()
    assert (summary["orders"], summary["total_revenue"], summary["avg_order_value"]) == (0, None, None)
    assert not store.is_ready(spark, scratch_dir)
    assert tuple(jobs.build_if_not_ready(spark, landed, scratch_dir).first()) == (False, 7)


def test_unreadable_order_table_is_not_ready(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "fact_orders.parquet"), "w") as f:
        f.write("this is not parquet")  # deliberately corrupted file, made up for the test
    for name in ("dim_customer", "dim_product"):
        with open(os.path.join(scratch_dir, f"{name}.parquet"), "w") as f:
            f.write("x")
    assert not store.is_ready(spark, scratch_dir)


def test_overview_of_no_orders(spark):
    from salesmart.plans import reports
    from salesmart.schemas import FACT_ORDERS

    row = reports.overview_metrics(spark.createDataFrame([], FACT_ORDERS)).first()
    assert tuple(row) == (None, 0, 0, None)


def test_refresh_from_csv_generates_sample_when_landing_is_empty(spark, scratch_dir, small_folder):
    from salesmart import catalog

    _, customers, products = catalog.star(spark, small_folder)
    landing = os.path.join(scratch_dir, "landing")
    summary = jobs.refresh_from_csv(spark, landing, os.path.join(scratch_dir, "star"), (customers, products, 300))
    assert summary.first()["orders"] == 300
    again = jobs.refresh_from_csv(spark, landing, os.path.join(scratch_dir, "star2"))
    assert again.first()["orders"] == 300


def test_resume_leaves_an_interrupted_append_alone(spark, scratch_dir, monkeypatch):
    landed = edge_landed(spark)
    jobs.full_refresh(spark, landed, scratch_dir)
    before = store.read_star(spark, scratch_dir)[0].count()
    write = store.write_table

    def fail_at_orders(df, path):
        if path.endswith("fact_orders"):
            raise OSError("made-up failure")
        write(df, path)

    with monkeypatch.context() as broken:
        broken.setattr(store, "write_table", fail_at_orders)
        with pytest.raises(OSError):
            jobs.incremental_append(spark, landed, scratch_dir)
    jobs.resume_refresh(spark, landed, scratch_dir)
    assert store.read_star(spark, scratch_dir)[0].count() == before
