"""Runnable jobs over a folder of input tables, each a function of (session, folder).

The folder holds ``raw_order_rows.parquet`` (landed order rows) and a star
store loaded by an earlier build: ``fact_orders.parquet``,
``dim_customer.parquet`` and ``dim_product.parquet``. Every job reads those
tables and returns a DataFrame. Jobs that write (refreshes, appends, report
bundles, exports) write under the session's checkpoint folder and never into
the input folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.plans import analytics, cleaning, corrections, estimates, history, jobs, modelling, reports, synthetic, versions
from salesmart.operators import quality, sampling
from salesmart.operators.ordering import with_position_code
from salesmart.schemas import ORDER_HISTORY, RAW_ORDER_ROWS, REJECTED_ROWS, STAR_TABLES
from salesmart.sources import raw, scratch, store


def _path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def landed(spark: SparkSession, folder: str) -> DataFrame:
    """Landed order rows of ``folder``, missing-value tokens nulled."""
    return raw.read_raw_orders(spark, _path(folder, "raw_order_rows"))


def star(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(fact_orders, dim_customer, dim_product) of ``folder`` with their fixed schemas."""
    return tuple(
        spark.read.schema(STAR_TABLES[name]).parquet(_path(folder, name))
        for name in ("fact_orders", "dim_customer", "dim_product")
    )


def _written(table: DataFrame, schema: StructType, name: str) -> DataFrame:
    """Write a table with a fixed schema into a new folder and read back what was written."""
    path = scratch.work_folder(table.sparkSession, name)
    store.write_table(table.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema]), path)
    return table.sparkSession.read.schema(schema).parquet(path)


# Landed rows and cleaning.


def read_raw_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Landed order rows with the all-text schema and missing-value tokens nulled."""
    return landed(spark, folder)


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """One clean, typed row per order id: the first complete landed row, with revenue."""
    return cleaning.clean_orders(landed(spark, folder))


def parse_order_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed row's id, date, price and quantity as parsed, before any filtering."""
    return cleaning.parsed_fields(landed(spark, folder))


def standardise_region(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw region spelling, its standard form and how many rows use it."""
    return cleaning.region_spellings(landed(spark, folder))


def rejected_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write every landed row that cleaning leaves out to a quarantine table, with the first reason that applies."""
    return _written(cleaning.rejected_rows(landed(spark, folder)), REJECTED_ROWS, "rejected-rows")


def conflicting_order_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids whose complete rows disagree, with their version count and the kept row."""
    return cleaning.conflicting_versions(landed(spark, folder))


def raw_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per order field: missing, unparseable and distinct values."""
    return cleaning.field_profile(landed(spark, folder))


def late_arriving_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Clean orders that landed more than 30 days after their order date."""
    return cleaning.late_orders(landed(spark, folder))


def file_ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: arrival, rows, rows kept, and rows rejected as incomplete or repeated."""
    return cleaning.file_summary(landed(spark, folder))


# Building the star from landed rows.


def _clean_staged(spark: SparkSession, folder: str) -> DataFrame:
    """Clean orders computed once and stored by column, for jobs that read some columns several times."""
    coded = with_position_code(landed(spark, folder))
    return _written(cleaning.clean_orders(coded, extra_columns=("_position",)), jobs.STAGED_CLEAN_ORDERS, "clean-orders")


def build_dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Write the customer dimension built from the landed rows."""
    customers = modelling.build_customers(_clean_staged(spark, folder))
    return _written(customers, STAR_TABLES["dim_customer"], "dim-customer")


def build_dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Write the product dimension built from the landed rows."""
    products = modelling.build_products(_clean_staged(spark, folder))
    return _written(products, STAR_TABLES["dim_product"], "dim-product")


def build_fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Write the order fact built from the landed rows, with surrogate keys."""
    clean = _clean_staged(spark, folder)
    orders = modelling.build_fact(clean, modelling.build_customers(clean), modelling.build_products(clean))
    return _written(orders, STAR_TABLES["fact_orders"], "fact-orders")


def refresh_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts at every stage from landed rows to the three star tables."""
    return analytics.refresh_row_counts(landed(spark, folder))


# Store jobs.


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the star from the landed rows into a new store and return its headline counts."""
    location = scratch.work_folder(spark, "star-store")
    return jobs.full_refresh(spark, landed(spark, folder), location)


def store_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the store in the folder is published and holds orders."""
    return jobs.store_readiness(spark, folder)


def build_if_not_ready(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the store in the folder only if it is not ready; report whether it was."""
    return jobs.build_if_not_ready(spark, landed(spark, folder), folder)


def report_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """Compute and persist the seven dashboard reports; return each one's row count."""
    return jobs.report_bundle_from_store(spark, folder, scratch.work_folder(spark, "report-bundle"))


def refresh_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the store named ``dashboard``, save its seven reports, and return their figures as saved."""
    return jobs.refresh_dashboard(spark, landed(spark, folder), "dashboard", scratch.work_folder(spark, "dashboard-reports"))


def incremental_append(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the landed rows into a copy of the store, keeping all stored ids; return the new orders."""
    target = scratch.work_folder(spark, "star-store")
    return jobs.incremental_append(spark, landed(spark, folder), folder, target=target)


def merge_duplicate_members(spark: SparkSession, folder: str) -> DataFrame:
    """Leave one member per customer and product in a copy of the store; return its re-pointed orders."""
    return jobs.merge_duplicate_members(spark, folder, target=scratch.work_folder(spark, "star-store"))


def export_raw_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the landed rows as CSV and read them back as text."""
    out = scratch.work_folder(spark, "raw-csv")
    raw.write_raw_csv(spark.read.schema(raw.RAW_ORDER_ROWS).parquet(_path(folder, "raw_order_rows")), out)
    return raw.read_back_csv(spark, out)


# The seven dashboard reports and their companions.


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per month with its running total."""
    return reports.monthly_revenue(star(spark, folder)[0])


def revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month revenue growth in percent."""
    return reports.revenue_growth(star(spark, folder)[0])


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-selling products by revenue, price variants merged."""
    orders, _, products = star(spark, folder)
    return reports.top_products(orders, products)


def revenue_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per customer region."""
    orders, customers, _ = star(spark, folder)
    return reports.revenue_by_region(orders, customers)


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per product category."""
    orders, _, products = star(spark, folder)
    return reports.revenue_by_category(orders, products)


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest-spending customers with their spend rank."""
    orders, customers, _ = star(spark, folder)
    return reports.top_customers(orders, customers)


def overview_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Total revenue, orders, ordering customers and mean order value."""
    return reports.overview_metrics(star(spark, folder)[0])


def category_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's share of total revenue."""
    orders, _, products = star(spark, folder)
    return reports.category_share(orders, products)


def orders_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The five stored orders with the smallest ids."""
    return reports.orders_preview(star(spark, folder)[0])


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Primary-key values that are NULL or repeated in the stored star."""
    orders, customers, products = star(spark, folder)
    return quality.duplicate_keys(
        {
            "dim_customer": (customers, "customer_id"),
            "dim_product": (products, "product_id"),
            "fact_orders": (orders, "order_id"),
        }
    )


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Stored orders whose customer or product key has no dimension member."""
    orders, customers, products = star(spark, folder)
    return quality.orphan_keys(orders, {"customer_id": customers, "product_id": products})


def refreshed_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue straight from landed rows: clean, then report (no store needed)."""
    return reports.monthly_revenue(cleaning.clean_orders(landed(spark, folder)))


# Further reports over the store.


def revenue_by_region_month(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per region and month."""
    orders, customers, _ = star(spark, folder)
    return analytics.revenue_by_region_month(orders, customers)


def region_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each region's share of every month's revenue."""
    orders, customers, _ = star(spark, folder)
    return analytics.region_share_by_month(orders, customers)


def category_running_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue per category with a running total inside the category."""
    orders, _, products = star(spark, folder)
    return analytics.category_running_revenue(orders, products)


def customer_lifetime_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer id: first and last order, orders, spend and mean order value."""
    return analytics.customer_lifetime_summary(star(spark, folder)[0])


def new_vs_returning_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: first-time and returning customers and their revenue."""
    return analytics.new_vs_returning_by_month(star(spark, folder)[0])


def monthly_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per first-order cohort and months since: active customers and retention."""
    return analytics.monthly_cohort_retention(star(spark, folder)[0])


def product_price_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Products stored at more than one unit price, with the price range."""
    return analytics.product_price_variants(star(spark, folder)[2])


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """The three best products by revenue inside each category."""
    orders, _, products = star(spark, folder)
    return analytics.top_products_per_category(orders, products)


def top_customers_per_region(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest-spending customers inside each region."""
    orders, customers, _ = star(spark, folder)
    return analytics.top_customers_per_region(orders, customers)


def year_over_year_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's revenue against the same month a year earlier."""
    return analytics.year_over_year_growth(star(spark, folder)[0])


def rolling_three_month_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Every calendar month's revenue with the sum of it and the two before."""
    return analytics.rolling_three_month_revenue(star(spark, folder)[0])


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, revenue and units per order date."""
    return analytics.daily_revenue(star(spark, folder)[0])


def weekday_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, revenue and mean order value per weekday."""
    return analytics.weekday_revenue(star(spark, folder)[0])


def quantity_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per ordered quantity, with each quantity's share of orders."""
    return analytics.quantity_histogram(star(spark, folder)[0])


def average_order_value_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: orders, mean and exact median order value."""
    return analytics.average_order_value_by_month(star(spark, folder)[0])


def customer_revenue_pareto(spark: SparkSession, folder: str) -> DataFrame:
    """Customers ranked by spend with the cumulative share of revenue."""
    return analytics.customer_revenue_pareto(star(spark, folder)[0])


def names_in_several_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Customer names the dimension holds in more than one region."""
    return analytics.names_in_several_regions(star(spark, folder)[1])


def nonpositive_quantity_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Stored orders with zero or negative quantity, with names."""
    return analytics.nonpositive_quantity_orders(*star(spark, folder))


def region_category_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per region and category."""
    return analytics.region_category_matrix(*star(spark, folder))


def order_value_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Orders more than three standard deviations from their category's mean revenue."""
    orders, _, products = star(spark, folder)
    return analytics.order_value_outliers(orders, products)


def order_detail_view(spark: SparkSession, folder: str) -> DataFrame:
    """The wide order view, written as a Parquet table and read back."""
    out = scratch.work_folder(spark, "order-detail-view")
    analytics.order_detail_view(*star(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def store_vs_raw_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Stored orders whose newly landed clean version has other values."""
    orders = star(spark, folder)[0]
    return analytics.store_vs_raw_differences(orders, cleaning.clean_orders(landed(spark, folder)))


# Estimates and samples.


def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct ordering customers per month (exact below 100)."""
    return estimates.approx_distinct_customers_by_month(star(spark, folder)[0])


def approx_distinct_products_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct products ordered per region."""
    orders, customers, _ = star(spark, folder)
    return estimates.approx_distinct_products_by_region(orders, customers)


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile order revenue per category."""
    orders, _, products = star(spark, folder)
    return estimates.approx_order_value_quantiles(orders, products)


def approx_top_products_by_units(spark: SparkSession, folder: str) -> DataFrame:
    """Products holding at least 1% of all units sold."""
    return estimates.heavy_hitter_products(star(spark, folder)[0])


def sample_orders(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable 1% Bernoulli sample of the stored orders."""
    return estimates.sample_orders(star(spark, folder)[0], fraction=0.01, seed=42)


def sampled_monthly_revenue_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue estimated from a 1% sample, with its standard error."""
    return estimates.sampled_monthly_revenue_estimate(star(spark, folder)[0], fraction=0.01, seed=42)


def sample_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The stored orders plus one exact copy of 15 seeded picks."""
    return sampling.add_exact_duplicates(star(spark, folder)[0], k=15, seed=42)


# Sample data.


def synthetic_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Dirty order rows shaped like the feed, as many as the stored orders, drawn from the stored dimensions."""
    orders, customers, products = star(spark, folder)
    return synthetic.generate_sales(spark, orders.count(), customers, products, seed=7)


# What orders tell beyond single reports.


def overdue_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers who have been silent for longer than ever before between two orders."""
    orders, customers, _ = star(spark, folder)
    return history.overdue_customers(orders, customers)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Products that the same customers buy, and how many of one's buyers bought the other."""
    orders, _, products = star(spark, folder)
    return history.products_bought_together(orders, products)


def late_order_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Stored orders that a later landed file would have changed had it arrived first."""
    return history.late_order_revisions(landed(spark, folder))


def recover_missing_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Clean orders with missing regions and categories filled from other orders of the customer or product."""
    return history.recover_missing_attributes(_clean_staged(spark, folder))


def build_order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write every version of each order with the time it was current."""
    return _written(versions.order_history(landed(spark, folder)), ORDER_HISTORY, "order-history")


def revenue_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each month's revenue was known at the end of each later month."""
    return versions.revenue_completeness(landed(spark, folder))


def explain_revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's change in revenue per category, split into effects of prices, units sold and assortment."""
    orders, _, products = star(spark, folder)
    return analytics.explain_revenue_growth(orders, products)


# Repairs.


def withdraw_landed_file(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh a new store, then take the first landed file back out of it; return the orders that this changed."""
    location, rows = scratch.work_folder(spark, "star-store"), landed(spark, folder)
    jobs.full_refresh(spark, rows, location)
    return corrections.withdraw_landed_file(spark, rows, location, rows.agg(F.min("src_file")).first()[0])


def expire_customer_names(spark: SparkSession, folder: str) -> DataFrame:
    """Write the landed rows without names unseen for two years and build a store from them; return the rows."""
    raw_rows = spark.read.schema(RAW_ORDER_ROWS).parquet(_path(folder, "raw_order_rows"))
    target = scratch.work_folder(spark, "expired-names")
    return corrections.expire_customer_names(spark, raw_rows, f"{target}/landed", f"{target}/store")
