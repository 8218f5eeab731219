"""Further reports over the star tables: time series, cohorts, rankings, shares and checks.

Rows are aggregated before any window, and windows are partitioned by keys
whose groups stay small after aggregation (a customer's months, a
category's months). Where a per-group ranking keeps only the top rows, the
filter on the rank lets Spark keep the top rows per group inside every map
task before the shuffle, so a group with millions of members sends only a
few rows to its reducer.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W

from salesmart.functions.parse import month_of
from salesmart.operators.joins import broadcast_if_small
from salesmart.operators.ordering import running_sum_in_order
from salesmart.plans import cleaning, modelling
from salesmart.plans.reports import growth_pct, mean_revenue, rolled_up
from salesmart.sources.scratch import materialize

_UNBOUNDED_TO_HERE = (W.unboundedPreceding, W.currentRow)


def _double(col: Column | str) -> Column:
    return (F.col(col) if isinstance(col, str) else col).cast("double")


def _month() -> Column:
    return month_of(F.col("order_date")).alias("month")


def _month_index(date: Column) -> Column:
    """Months since year 0 of a date, so calendar months can be subtracted."""
    return F.year(date) * 12 + F.month(date) - 1


def _index_to_month(index: Column) -> Column:
    return F.format_string("%04d-%02d", F.floor(index / 12).cast("int"), (index % 12 + 1).cast("int"))


def with_customers(orders: DataFrame, customers: DataFrame, how: str = "inner") -> DataFrame:
    return orders.join(customers.select("customer_id", "customer_name", "region"), "customer_id", how)


def with_products(orders: DataFrame, products: DataFrame, how: str = "inner") -> DataFrame:
    return orders.join(products.select("product_id", "product_name", "category", "unit_price"), "product_id", how)


def _customer_months(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders and revenue per (customer, month), rolled up before the join, with the customer's region."""
    per = rolled_up(orders, ["customer_id", _month()], with_orders=True)
    return per.join(customers.select("customer_id", "region"), "customer_id")


def revenue_by_region_month(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders and revenue per (region, month); orphans left out, NULL region or month a value of its own."""
    joined = _customer_months(orders, customers)
    return joined.groupBy("region", "month").agg(
        F.sum("_orders").alias("orders"), _double(F.sum("_revenue")).alias("revenue")
    )


def region_share_by_month(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each region's share of each month's revenue (NULL when the month's sum is zero or NULL)."""
    joined = _customer_months(orders, customers)
    per = joined.groupBy("month", "region").agg(F.sum("_revenue").alias("_revenue"))
    month_total = F.sum("_revenue").over(W.partitionBy("month"))
    return per.select(
        "month", "region", _double("_revenue").alias("revenue"),
        F.try_divide(F.col("_revenue").cast("double"), month_total.cast("double")).alias("share"),
    )


def category_running_revenue(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly revenue per category with a running total inside each category."""
    per_product = rolled_up(orders, ["product_id", _month()])
    joined = per_product.join(products.select("product_id", "category"), "product_id")
    per = joined.groupBy("category", "month").agg(F.sum("_revenue").alias("_revenue"))
    running = W.partitionBy("category").orderBy(F.col("month").asc_nulls_first()).rowsBetween(*_UNBOUNDED_TO_HERE)
    return per.select(
        "category", "month", _double("_revenue").alias("revenue"),
        _double(F.sum("_revenue").over(running)).alias("cumulative_revenue"),
    )


def customer_lifetime_summary(orders: DataFrame) -> DataFrame:
    """Per ordering customer id: first and last order date, orders, total spend, mean order value."""
    return (
        orders.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
            F.count(F.lit(1)).alias("orders"),
            _double(F.sum("revenue")).alias("total_spend"),
            mean_revenue().alias("avg_order_value"),
        )
    )


def _active_months(orders: DataFrame) -> DataFrame:
    """One row per (customer, month with orders) with that month's revenue and the customer's first month.

    Orders collapse to customer-months map-side, so the window that finds a
    customer's first month sees at most one row per month, however many
    orders the customer placed.
    """
    rows = orders.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    per = rows.groupBy("customer_id", _month_index(F.col("order_date")).alias("month_index")).agg(
        F.sum("revenue").alias("_revenue")
    )
    first = F.min("month_index").over(W.partitionBy("customer_id"))
    return per.select("customer_id", "month_index", "_revenue", first.alias("first_index"))


def new_vs_returning_by_month(orders: DataFrame) -> DataFrame:
    """Per month: first-time and returning customers and their revenue."""
    cm = _active_months(orders)
    is_new = F.col("month_index") == F.col("first_index")
    per = cm.groupBy("month_index").agg(
        F.count(F.when(is_new, 1)).alias("new_customers"),
        F.count(F.when(~is_new, 1)).alias("returning_customers"),
        _double(F.sum(F.when(is_new, F.col("_revenue")))).alias("new_revenue"),
        _double(F.sum(F.when(~is_new, F.col("_revenue")))).alias("returning_revenue"),
    )
    return per.select(
        _index_to_month(F.col("month_index")).alias("month"),
        "new_customers", "returning_customers",
        "new_revenue",
        "returning_revenue",
    )


def monthly_cohort_retention(orders: DataFrame) -> DataFrame:
    """Per first-order cohort and months since it: active customers, cohort size and retention."""
    cm = _active_months(orders)
    per = cm.groupBy("first_index", (F.col("month_index") - F.col("first_index")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    size = F.sum(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(W.partitionBy("first_index"))
    return per.select(
        _index_to_month(F.col("first_index")).alias("cohort_month"),
        F.col("months_since").cast("int"),
        "active_customers",
        size.alias("cohort_size"),
    ).withColumn("retention", F.col("active_customers") / F.col("cohort_size"))


def product_price_variants(products: DataFrame) -> DataFrame:
    """(product_name, category) pairs with at least two distinct non-NULL unit prices."""
    per = products.groupBy("product_name", "category").agg(
        F.count_distinct("unit_price").alias("variants"),
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
        F.count(F.lit(1)).alias("members"),
    )
    return per.filter(F.col("variants") >= 2)


def top_products_per_category(orders: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """Products ranked by revenue inside each category; ranks up to ``k`` (ties may add rows)."""
    per_product = rolled_up(orders, ["product_id"], with_units=True)
    joined = per_product.join(products.select("product_id", "product_name", "category"), "product_id")
    per = joined.groupBy("category", "product_name").agg(
        F.sum("_units").alias("units_sold"), F.sum("_revenue").alias("_revenue")
    )
    rank = F.rank().over(W.partitionBy("category").orderBy(F.col("_revenue").desc_nulls_last()))
    ranked = per.withColumn("product_rank", rank).filter(F.col("product_rank") <= k)
    return ranked.select(
        "category", "product_name", F.col("units_sold").cast("long"), _double("_revenue").alias("revenue"),
        F.col("product_rank").cast("long"),
    )


def top_customers_per_region(orders: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """Customer groups (region, name) ranked by spend inside each region; ranks up to ``k``."""
    per_customer = rolled_up(orders, ["customer_id"])
    joined = per_customer.join(customers.select("customer_id", "customer_name", "region"), "customer_id")
    per = joined.groupBy("region", "customer_name").agg(F.sum("_revenue").alias("_spend"))
    rank = F.rank().over(W.partitionBy("region").orderBy(F.col("_spend").desc_nulls_last()))
    ranked = per.withColumn("spend_rank", rank).filter(F.col("spend_rank") <= k)
    return ranked.select(
        "region", "customer_name", _double("_spend").alias("total_spend"), F.col("spend_rank").cast("long")
    )


def _dated_months(orders: DataFrame) -> DataFrame:
    dated = orders.filter(F.col("order_date").isNotNull())
    return dated.groupBy(_month_index(F.col("order_date")).alias("month_index")).agg(
        F.sum("revenue").alias("_revenue")
    )


def year_over_year_growth(orders: DataFrame) -> DataFrame:
    """Each month's revenue against the same calendar month a year earlier."""
    months = _dated_months(orders).select("month_index", _double("_revenue").alias("revenue"))
    year_ago = W.orderBy("month_index").rangeBetween(-12, -12)
    prior = F.when(F.count(F.lit(1)).over(year_ago) > 0, F.sum("revenue").over(year_ago))
    with_prior = months.select("month_index", "revenue", prior.alias("prior_year_revenue"))
    return with_prior.select(
        _index_to_month(F.col("month_index")).alias("month"),
        "revenue",
        "prior_year_revenue",
        growth_pct(F.col("revenue"), F.col("prior_year_revenue")).alias("yoy_pct"),
    )


def rolling_three_month_revenue(orders: DataFrame) -> DataFrame:
    """Every calendar month from the first to the last order month, with the three-month rolling sum."""
    months = _dated_months(orders)
    bounds = months.agg(F.min("month_index").alias("lo"), F.max("month_index").alias("hi"))
    calendar = bounds.filter(F.col("lo").isNotNull()).select(
        "lo", F.explode(F.sequence("lo", "hi")).alias("month_index")
    )
    filled = calendar.join(months, "month_index", "left").select(
        "month_index", "lo", F.coalesce("_revenue", F.lit(0).cast("decimal(38,4)")).alias("_revenue")
    )
    window = W.orderBy("month_index").rangeBetween(-2, 0)
    return filled.select(
        _index_to_month(F.col("month_index")).alias("month"),
        _double("_revenue").alias("revenue"),
        _double(F.sum("_revenue").over(window)).alias("rolling_revenue"),
        F.least(F.lit(3), F.col("month_index") - F.col("lo") + 1).cast("int").alias("months_in_window"),
    )


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Orders, revenue and units per order date."""
    return (
        orders.filter(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            _double(F.sum("revenue")).alias("revenue"),
            F.sum("quantity").cast("long").alias("units"),
        )
    )


def weekday_revenue(orders: DataFrame) -> DataFrame:
    """Orders, revenue and mean order value per weekday, 1 = Monday to 7 = Sunday."""
    dated = orders.filter(F.col("order_date").isNotNull())
    return dated.groupBy((F.weekday("order_date") + 1).cast("int").alias("weekday")).agg(
        F.count(F.lit(1)).alias("orders"),
        _double(F.sum("revenue")).alias("revenue"),
        mean_revenue().alias("avg_order_value"),
    )


def quantity_histogram(orders: DataFrame) -> DataFrame:
    """Orders and revenue per ordered quantity (NULL a value), with each quantity's share of all orders."""
    per = orders.groupBy("quantity").agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("_revenue"))
    return per.select(
        "quantity", "orders", _double("_revenue").alias("revenue"),
        (F.col("orders") / F.sum("orders").over(W.partitionBy())).alias("share_of_orders"),
    )


def average_order_value_by_month(orders: DataFrame) -> DataFrame:
    """Per month: orders, mean and exact median order value."""
    return orders.groupBy(_month()).agg(
        F.count(F.lit(1)).alias("orders"),
        mean_revenue().alias("avg_order_value"),
        _double(F.median("revenue")).alias("median_order_value"),
    )


def customer_revenue_pareto(orders: DataFrame) -> DataFrame:
    """Customers by spend, with their position and the cumulative share of all revenue down the ranking."""
    spend = (
        orders.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(_double(F.sum("revenue")).alias("total_spend"))
    )
    spend = materialize(spend)
    total = spend.agg(F.sum("total_spend")).first()[0]
    ranked = running_sum_in_order(
        spend,
        [F.col("total_spend").desc_nulls_last(), F.col("customer_id").asc()],
        "total_spend",
        "_running",
        "spend_position",
    )
    share = F.try_divide(F.col("_running"), F.lit(total).cast("double")) if total else F.lit(None).cast("double")
    return ranked.select("customer_id", "total_spend", "spend_position", share.alias("cumulative_share"))


def names_in_several_regions(customers: DataFrame) -> DataFrame:
    """Customer names held in at least two distinct non-NULL regions."""
    per = customers.filter(F.col("customer_name").isNotNull()).groupBy("customer_name").agg(
        F.count_distinct("region").alias("regions"), F.count(F.lit(1)).alias("members")
    )
    return per.filter(F.col("regions") >= 2)


def nonpositive_quantity_orders(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Orders with zero or negative quantity, with customer and product names (NULL for orphans)."""
    picked = orders.filter(F.col("quantity") <= 0)
    joined = with_products(with_customers(picked, customers, "left"), products, "left")
    return joined.select("order_id", "order_date", "quantity", "revenue", "customer_name", "product_name")


def explain_revenue_growth(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Each month's change in revenue per category, split into what prices, units and the assortment contributed.

    A month is compared with the last earlier one that has orders. Over
    products sold in positive numbers in both, dearer or cheaper units make
    the price effect and more or fewer units, at the earlier price, the
    volume effect; all other products make the assortment effect. Price
    variants of a product merge. The first month gives no rows.

    Every month's sales are handed to the next month as its earlier sales, so
    one aggregate compares them without joining months to each other.
    """
    dated = rolled_up(orders.where("order_date is not null"), [_month(), "product_id"], with_units=True)
    named = dated.join(products.select("product_id", "product_name", "category"), "product_id")
    sales = materialize(named.groupBy("month", "product_name", "category").agg(
        _double(F.coalesce(F.sum("_units"), F.lit(0))).alias("units"), _double(F.coalesce(F.sum("_revenue"), F.lit(0))).alias("revenue")
    ))
    months = sales.select("month").distinct()
    following = months.select("month", F.lead("month").over(W.orderBy("month")).alias("next"), F.lag("month").over(W.orderBy("month")).alias("before"))
    sides = F.array(
        F.struct(F.when(F.col("before").isNotNull(), F.col("month")).alias("month"), F.lit(1).alias("now")),
        F.struct(F.col("next").alias("month"), F.lit(0).alias("now")),
    )
    told = sales.join(F.broadcast(following), "month").select("product_name", "category", "units", "revenue", F.explode(sides).alias("side"))
    now = F.col("side.now") == 1

    def total(column: str, when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, F.col(column))), F.lit(0.0))

    pairs = told.where("side.month is not null").groupBy(F.col("side.month").alias("month"), "product_name", "category").agg(
        total("units", now).alias("units"), total("revenue", now).alias("revenue"),
        total("units", ~now).alias("prev_units"), total("revenue", ~now).alias("prev_revenue"),
    )
    both = (F.col("units") > 0) & (F.col("prev_units") > 0)
    at_old_price = F.try_divide("prev_revenue", "prev_units") * F.col("units")
    change = F.col("revenue") - F.col("prev_revenue")

    def effect(of: Column, when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, of)), F.lit(0.0))

    return pairs.groupBy("month", "category").agg(
        F.sum("revenue").alias("revenue"), F.sum("prev_revenue").alias("prev_revenue"), F.sum(change).alias("revenue_change"),
        effect(F.col("revenue") - at_old_price, both).alias("price_effect"),
        effect(at_old_price - F.col("prev_revenue"), both).alias("volume_effect"),
        effect(change, ~both).alias("assortment_effect"),
    )


def region_category_matrix(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Orders and revenue per (region, category); orders missing either member are left out."""
    pairs = rolled_up(orders, ["customer_id", "product_id"], with_orders=True)
    joined = pairs.join(customers.select("customer_id", "region"), "customer_id").join(
        products.select("product_id", "category"), "product_id"
    )
    return joined.groupBy("region", "category").agg(
        F.sum("_orders").alias("orders"), _double(F.sum("_revenue")).alias("revenue")
    )


def order_value_outliers(orders: DataFrame, products: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Orders whose revenue lies more than ``sigmas`` population standard deviations from their category mean.

    Category statistics are one row per category; they are joined back by
    broadcast after a size check, because a few categories hold most orders
    and a shuffle join on category would pile them onto a few tasks.
    """
    joined = with_products(orders, products).filter(F.col("revenue").isNotNull())
    valued = joined.select("order_id", "category", _double("revenue").alias("revenue"))
    stats = valued.groupBy(F.col("category").alias("_stat_category")).agg(
        F.avg("revenue").alias("category_mean"), F.stddev_pop("revenue").alias("_std")
    )
    stats = broadcast_if_small(stats)
    scored = valued.join(stats, valued["category"].eqNullSafe(stats["_stat_category"])).select(
        "order_id", "category", "revenue", "category_mean", "_std"
    )
    flagged = scored.filter((F.col("_std") > 0) & (F.abs(F.col("revenue") - F.col("category_mean")) > sigmas * F.col("_std")))
    return flagged.select(
        "order_id", "category", "revenue", "category_mean",
        ((F.col("revenue") - F.col("category_mean")) / F.col("_std")).alias("z_score"),
    )


def order_detail_view(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One wide row per stored order with customer and product attributes (NULL for orphans)."""
    joined = with_products(with_customers(orders, customers, "left"), products, "left")
    return joined.select(
        "order_id", "order_date", _month(), "customer_id", "customer_name", "region", "product_id",
        "product_name", "category", "unit_price", "quantity", "revenue",
    )


def store_vs_raw_differences(orders: DataFrame, clean: DataFrame) -> DataFrame:
    """Stored orders whose quantity, revenue or date differ from the newly landed clean order of the same id."""
    new = clean.select(
        "order_id", F.col("quantity").alias("new_quantity"), F.col("revenue").alias("new_revenue"),
        F.col("order_date").alias("new_date"),
    )
    stored = orders.select(
        "order_id", F.col("quantity").alias("stored_quantity"), F.col("revenue").alias("stored_revenue"),
        F.col("order_date").alias("stored_date"),
    )
    both = stored.join(new, "order_id")
    same = (
        F.col("stored_quantity").eqNullSafe(F.col("new_quantity"))
        & F.col("stored_revenue").eqNullSafe(F.col("new_revenue"))
        & F.col("stored_date").eqNullSafe(F.col("new_date"))
    )
    return both.filter(~same).select(
        "order_id", "stored_quantity", "new_quantity", "stored_revenue", "new_revenue", "stored_date", "new_date"
    )


def refresh_row_counts(landed: DataFrame) -> DataFrame:
    """Row counts at each stage of a refresh, from landed rows to the three star tables."""
    spark: SparkSession = landed.sparkSession
    fates = cleaning.row_fates(landed).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count(F.when(~F.coalesce(F.col("reason").startswith("missing_"), F.lit(False)), 1)).alias("complete"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("clean"),
    ).first()
    clean = materialize(cleaning.clean_orders(landed))
    customers = materialize(modelling.build_customers(clean))
    products = materialize(modelling.build_products(clean))
    fact_rows = modelling.build_fact(clean, customers, products).count()
    schema = T.StructType(
        [T.StructField(name, T.LongType()) for name in
         ("raw_rows", "complete_rows", "clean_orders", "customers", "products", "fact_rows")]
    )
    row = (fates["raw_rows"], fates["complete"], fates["clean"], customers.count(), products.count(), fact_rows)
    return spark.createDataFrame([row], schema)


# Reference SQL (DuckDB dialect) for these reports, over the store tables
# registered as ``fact_orders``, ``dim_customer`` and ``dim_product``.

REVENUE_BY_REGION_MONTH_SQL = """SELECT c.region, strftime(o.order_date, '%Y-%m') AS month,
       count(DISTINCT o.order_id) AS orders, CAST(sum(o.revenue) AS DOUBLE) AS revenue
FROM fact_orders o JOIN dim_customer c ON o.customer_id = c.customer_id GROUP BY 1, 2"""

REGION_SHARE_BY_MONTH_SQL = """WITH r AS (
    SELECT strftime(o.order_date, '%Y-%m') AS month, c.region, sum(o.revenue) AS revenue
    FROM fact_orders o JOIN dim_customer c ON o.customer_id = c.customer_id GROUP BY 1, 2)
SELECT month, region, CAST(revenue AS DOUBLE) AS revenue,
       CAST(revenue / nullif(sum(revenue) OVER (PARTITION BY month), 0) AS DOUBLE) AS share
FROM r"""

CATEGORY_RUNNING_REVENUE_SQL = """WITH r AS (
    SELECT p.category, strftime(o.order_date, '%Y-%m') AS month, sum(o.revenue) AS revenue
    FROM fact_orders o JOIN dim_product p ON o.product_id = p.product_id GROUP BY 1, 2)
SELECT category, month, CAST(revenue AS DOUBLE) AS revenue,
       CAST(sum(revenue) OVER (PARTITION BY category ORDER BY month NULLS FIRST
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS cumulative_revenue
FROM r"""

CUSTOMER_LIFETIME_SUMMARY_SQL = """SELECT customer_id, min(order_date) AS first_order, max(order_date) AS last_order,
       count(*) AS orders, CAST(sum(revenue) AS DOUBLE) AS total_spend, CAST(sum(revenue) AS DOUBLE) / count(revenue) AS avg_order_value
FROM fact_orders WHERE customer_id IS NOT NULL GROUP BY customer_id"""

_FIRST_MONTH_CTE = """WITH o AS (
    SELECT customer_id, strftime(order_date, '%Y-%m') AS month, order_date, revenue
    FROM fact_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
  f AS (SELECT customer_id, strftime(min(order_date), '%Y-%m') AS first_month FROM o GROUP BY customer_id)
"""

NEW_VS_RETURNING_BY_MONTH_SQL = _FIRST_MONTH_CTE + """SELECT o.month,
       count(DISTINCT o.customer_id) FILTER (WHERE o.month = f.first_month) AS new_customers,
       count(DISTINCT o.customer_id) FILTER (WHERE o.month <> f.first_month) AS returning_customers,
       CAST(sum(o.revenue) FILTER (WHERE o.month = f.first_month) AS DOUBLE) AS new_revenue,
       CAST(sum(o.revenue) FILTER (WHERE o.month <> f.first_month) AS DOUBLE) AS returning_revenue
FROM o JOIN f USING (customer_id) GROUP BY o.month"""

MONTHLY_COHORT_RETENTION_SQL = _FIRST_MONTH_CTE + """, a AS (
    SELECT f.first_month AS cohort_month,
           CAST(date_diff('month', strptime(f.first_month || '-01', '%Y-%m-%d'),
                          strptime(o.month || '-01', '%Y-%m-%d')) AS INTEGER) AS months_since,
           count(DISTINCT o.customer_id) AS active_customers
    FROM o JOIN f USING (customer_id) GROUP BY 1, 2),
  s AS (SELECT first_month AS cohort_month, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT cohort_month, months_since, active_customers, cohort_size,
       active_customers / cohort_size AS retention
FROM a JOIN s USING (cohort_month)"""

PRODUCT_PRICE_VARIANTS_SQL = """SELECT product_name, category, count(DISTINCT unit_price) AS variants,
       min(unit_price) AS min_price, max(unit_price) AS max_price, count(*) AS members
FROM dim_product GROUP BY product_name, category HAVING count(DISTINCT unit_price) >= 2"""

TOP_PRODUCTS_PER_CATEGORY_SQL = """WITH s AS (
    SELECT p.category, p.product_name, sum(o.quantity) AS units_sold, sum(o.revenue) AS revenue
    FROM fact_orders o JOIN dim_product p ON o.product_id = p.product_id GROUP BY 1, 2),
  r AS (SELECT *, rank() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST) AS product_rank FROM s)
SELECT category, product_name, CAST(units_sold AS BIGINT) AS units_sold, CAST(revenue AS DOUBLE) AS revenue,
       CAST(product_rank AS BIGINT) AS product_rank
FROM r WHERE product_rank <= 3"""

TOP_CUSTOMERS_PER_REGION_SQL = """WITH s AS (
    SELECT c.region, c.customer_name, sum(o.revenue) AS spend
    FROM fact_orders o JOIN dim_customer c ON o.customer_id = c.customer_id GROUP BY 1, 2),
  r AS (SELECT *, rank() OVER (PARTITION BY region ORDER BY spend DESC NULLS LAST) AS spend_rank FROM s)
SELECT region, customer_name, CAST(spend AS DOUBLE) AS total_spend, CAST(spend_rank AS BIGINT) AS spend_rank
FROM r WHERE spend_rank <= 10"""

YEAR_OVER_YEAR_GROWTH_SQL = """WITH m AS (
    SELECT strftime(order_date, '%Y-%m') AS month, date_trunc('month', order_date) AS first_day,
           CAST(sum(revenue) AS DOUBLE) AS revenue
    FROM fact_orders WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT m.month, m.revenue, p.revenue AS prior_year_revenue,
       round(100.0 * (m.revenue - p.revenue) / nullif(p.revenue, 0), 1) + 0.0 AS yoy_pct
FROM m LEFT JOIN m p ON p.first_day = m.first_day - INTERVAL 12 MONTH"""

ROLLING_THREE_MONTH_REVENUE_SQL = """WITH m AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS first_day, sum(revenue) AS revenue
    FROM fact_orders WHERE order_date IS NOT NULL GROUP BY 1),
  cal AS (
    SELECT CAST(unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH)) AS DATE) AS first_day,
           min(first_day) AS lo
    FROM m HAVING count(*) > 0),
  filled AS (
    SELECT cal.first_day, cal.lo, coalesce(m.revenue, 0) AS revenue FROM cal LEFT JOIN m USING (first_day))
SELECT strftime(first_day, '%Y-%m') AS month, CAST(revenue AS DOUBLE) AS revenue,
       CAST(sum(revenue) OVER (ORDER BY first_day ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DOUBLE)
           AS rolling_revenue,
       CAST(least(3, date_diff('month', lo, first_day) + 1) AS INTEGER) AS months_in_window
FROM filled"""

DAILY_REVENUE_SQL = """SELECT order_date, count(*) AS orders, CAST(sum(revenue) AS DOUBLE) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units
FROM fact_orders WHERE order_date IS NOT NULL GROUP BY order_date"""

WEEKDAY_REVENUE_SQL = """SELECT CAST(isodow(order_date) AS INTEGER) AS weekday, count(*) AS orders,
       CAST(sum(revenue) AS DOUBLE) AS revenue, CAST(sum(revenue) AS DOUBLE) / count(revenue) AS avg_order_value
FROM fact_orders WHERE order_date IS NOT NULL GROUP BY 1"""

QUANTITY_HISTOGRAM_SQL = """SELECT quantity, count(*) AS orders, CAST(sum(revenue) AS DOUBLE) AS revenue,
       count(*) / sum(count(*)) OVER () AS share_of_orders
FROM fact_orders GROUP BY quantity"""

AVERAGE_ORDER_VALUE_BY_MONTH_SQL = """SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS orders,
       CAST(sum(revenue) AS DOUBLE) / count(revenue) AS avg_order_value,
       CAST(quantile_cont(CAST(revenue AS DOUBLE), 0.5) AS DOUBLE) AS median_order_value
FROM fact_orders GROUP BY 1"""

CUSTOMER_REVENUE_PARETO_SQL = """WITH s AS (
    SELECT customer_id, CAST(sum(revenue) AS DOUBLE) AS total_spend
    FROM fact_orders WHERE customer_id IS NOT NULL GROUP BY customer_id),
  r AS (SELECT *, row_number() OVER (ORDER BY total_spend DESC NULLS LAST, customer_id) AS spend_position FROM s)
SELECT customer_id, total_spend, spend_position,
       sum(coalesce(total_spend, 0)) OVER (ORDER BY spend_position ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           / nullif(sum(total_spend) OVER (), 0) AS cumulative_share
FROM r"""

NAMES_IN_SEVERAL_REGIONS_SQL = """SELECT customer_name, count(DISTINCT region) AS regions, count(*) AS members
FROM dim_customer WHERE customer_name IS NOT NULL GROUP BY customer_name HAVING count(DISTINCT region) >= 2"""

NONPOSITIVE_QUANTITY_ORDERS_SQL = """SELECT o.order_id, o.order_date, o.quantity, o.revenue, c.customer_name, p.product_name
FROM fact_orders o LEFT JOIN dim_customer c ON o.customer_id = c.customer_id
LEFT JOIN dim_product p ON o.product_id = p.product_id WHERE o.quantity <= 0"""

REGION_CATEGORY_MATRIX_SQL = """SELECT c.region, p.category, count(DISTINCT o.order_id) AS orders,
       CAST(sum(o.revenue) AS DOUBLE) AS revenue
FROM fact_orders o JOIN dim_customer c ON o.customer_id = c.customer_id
JOIN dim_product p ON o.product_id = p.product_id GROUP BY 1, 2"""

ORDER_VALUE_OUTLIERS_SQL = """WITH v AS (
    SELECT o.order_id, p.category, CAST(o.revenue AS DOUBLE) AS revenue
    FROM fact_orders o JOIN dim_product p ON o.product_id = p.product_id WHERE o.revenue IS NOT NULL),
  s AS (SELECT category, avg(revenue) AS category_mean, stddev_pop(revenue) AS sd FROM v GROUP BY category)
SELECT v.order_id, v.category, v.revenue, s.category_mean, (v.revenue - s.category_mean) / s.sd AS z_score
FROM v JOIN s ON v.category IS NOT DISTINCT FROM s.category
WHERE s.sd > 0 AND abs(v.revenue - s.category_mean) > 3 * s.sd"""

ORDER_DETAIL_VIEW_SQL = """SELECT o.order_id, o.order_date, strftime(o.order_date, '%Y-%m') AS month, o.customer_id,
       c.customer_name, c.region, o.product_id, p.product_name, p.category, p.unit_price, o.quantity, o.revenue
FROM fact_orders o LEFT JOIN dim_customer c ON o.customer_id = c.customer_id
LEFT JOIN dim_product p ON o.product_id = p.product_id"""

STORE_VS_RAW_DIFFERENCES_SQL = cleaning.CLEANING_CTES + """
SELECT f.order_id, f.quantity AS stored_quantity, c.quantity AS new_quantity, f.revenue AS stored_revenue,
       c.revenue AS new_revenue, f.order_date AS stored_date, c.order_date AS new_date
FROM fact_orders f JOIN clean c ON f.order_id = c.order_id
WHERE f.quantity IS DISTINCT FROM c.quantity OR f.revenue IS DISTINCT FROM c.revenue
   OR f.order_date IS DISTINCT FROM c.order_date"""

EXPLAIN_REVENUE_GROWTH_SQL = """WITH s AS (
    SELECT strftime(order_date, '%Y-%m') AS month, product_name, category,
           coalesce(sum(quantity), 0) AS u, coalesce(CAST(sum(revenue) AS DOUBLE), 0) AS r
    FROM fact_orders JOIN dim_product USING (product_id) WHERE order_date IS NOT NULL GROUP BY ALL),
  m AS (SELECT month, lag(month) OVER (ORDER BY month) AS before FROM (SELECT DISTINCT month FROM s)),
  p AS (SELECT m.month, m.before, k.product_name, k.category FROM m JOIN (SELECT DISTINCT * FROM s) k ON k.month IN (m.month, m.before)
        WHERE m.before IS NOT NULL GROUP BY ALL),
  c AS (SELECT p.month, p.category, coalesce(a.u, 0) AS u1, coalesce(a.r, 0) AS r1, coalesce(b.u, 0) AS u0, coalesce(b.r, 0) AS r0
        FROM p
        LEFT JOIN s a ON a.month = p.month AND a.product_name IS NOT DISTINCT FROM p.product_name AND a.category IS NOT DISTINCT FROM p.category
        LEFT JOIN s b ON b.month = p.before AND b.product_name IS NOT DISTINCT FROM p.product_name AND b.category IS NOT DISTINCT FROM p.category)
SELECT month, category, sum(r1) AS revenue, sum(r0) AS prev_revenue, sum(r1 - r0) AS revenue_change,
       coalesce(sum((r1 / u1 - r0 / u0) * u1) FILTER (WHERE u1 > 0 AND u0 > 0), 0) AS price_effect,
       coalesce(sum((u1 - u0) * (r0 / u0)) FILTER (WHERE u1 > 0 AND u0 > 0), 0) AS volume_effect,
       coalesce(sum(r1 - r0) FILTER (WHERE NOT (u1 > 0 AND u0 > 0)), 0) AS assortment_effect
FROM c GROUP BY month, category"""
