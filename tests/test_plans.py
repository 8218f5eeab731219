"""Plan shapes that matter at scale: no Python in the hot path, map-side reduction before shuffles."""

from salesmart import catalog
from salesmart.plans import cleaning
from salesmart.sources.raw import landed_rows
from salesmart.schemas import RAW_ORDER_ROWS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_report_plans(spark, small_folder):
    for name in ("clean_orders", "monthly_revenue", "top_customers", "revenue_by_region", "rejected_raw_rows"):
        plan = _plan(getattr(catalog, name)(spark, small_folder))
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_keep_first_limits_rows_before_the_shuffle(spark, medium_folder):
    # Read the landed rows in many splits, as a large input would be.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        raw = spark.read.schema(RAW_ORDER_ROWS).parquet(f"{medium_folder}/raw_order_rows.parquet")
        df = cleaning.clean_orders(landed_rows(raw))
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_top_k_is_planned_as_distributed_top_k(spark, small_folder):
    plan = _plan(catalog.top_products(spark, small_folder))
    assert "TakeOrderedAndProject" in plan


def test_orders_roll_up_per_key_before_the_dimension_join(spark, small_folder):
    plan = _plan(catalog.revenue_by_region(spark, small_folder))
    join_at = plan.find("Join")
    assert join_at >= 0
    below_join = plan[join_at:]
    # The fact side of the join is a final aggregate over customer_id fed by a partial one.
    assert "HashAggregate(keys=[customer_id" in below_join
    assert "partial_sum(revenue" in below_join


def test_scans_read_only_needed_columns(spark, small_folder):
    plan = _plan(catalog.monthly_revenue(spark, small_folder))
    assert "ReadSchema: struct<revenue:decimal(28,4),order_date:date>" in plan
