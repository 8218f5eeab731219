"""The dashboard reports over the star tables.

Money is summed exactly as DECIMAL and turned into DOUBLE only at the end,
so totals do not depend on how rows are split across tasks. Windows without
a partition clause run only over small aggregates (months, categories, or at
most k rows), never over order or customer rows. Ties in sorted reports are
broken on the group keys, ascending with NULL first, so output is
repeatable.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from salesmart.functions.parse import month_of
from salesmart.operators.ordering import number_rows
from salesmart.sources.scratch import materialize

_UNBOUNDED_TO_HERE = (W.unboundedPreceding, W.currentRow)


def _double(col: Column | str) -> Column:
    return (F.col(col) if isinstance(col, str) else col).cast("double")


def mean_revenue() -> Column:
    """Mean of non-NULL revenue: the exact DECIMAL sum as DOUBLE over the count (NULL when none)."""
    return F.try_divide(F.sum("revenue").cast("double"), F.count("revenue").cast("double"))


def _order_count(unique_ids: bool) -> Column:
    """Number of distinct order ids in a group.

    The stored fact's ``order_id`` is its primary key (checked before a
    snapshot is published), so a plain count is exact and avoids the extra
    full shuffle a distinct count needs. Pass ``unique_ids=False`` for a fact
    whose key is not known to be unique.
    """
    return F.count("order_id") if unique_ids else F.count_distinct("order_id")


def _limit(df: DataFrame, k: int | None) -> DataFrame:
    """First ``k`` rows; ``None`` or a negative ``k`` means all rows."""
    return df if k is None or k < 0 else df.limit(k)


def monthly_totals(orders: DataFrame) -> DataFrame:
    """Exact revenue per 'yyyy-MM' month of the order date; NULL dates form one NULL month."""
    month = F.col("month") if "month" in orders.columns else month_of(F.col("order_date"))
    return orders.groupBy(month.alias("month")).agg(F.sum("revenue").alias("_revenue"))


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Revenue per month with a running cumulative total, by month (NULL month first)."""
    months = monthly_totals(orders)
    running = W.orderBy(F.col("month").asc_nulls_first()).rowsBetween(*_UNBOUNDED_TO_HERE)
    return months.select(
        "month",
        _double("_revenue").alias("revenue"),
        _double(F.sum("_revenue").over(running)).alias("cumulative_revenue"),
    ).orderBy(F.col("month").asc_nulls_first())


def growth_pct(current: Column, base: Column) -> Column:
    """100 x (current - base) / base rounded to one decimal, halves away from zero; NULL for a NULL or zero base."""
    return F.round(F.try_divide(F.lit(100.0) * (current - base), base), 1)


def revenue_growth(orders: DataFrame) -> DataFrame:
    """Month-over-month growth against the previous month that had orders."""
    months = monthly_totals(orders).select("month", _double("_revenue").alias("revenue"))
    prev = F.lag("revenue").over(W.orderBy(F.col("month").asc_nulls_first()))
    with_prev = months.select("month", "revenue", prev.alias("prev_revenue"))
    return with_prev.select(
        "month", "revenue", "prev_revenue", growth_pct(F.col("revenue"), F.col("prev_revenue")).alias("growth_pct")
    ).orderBy(F.col("month").asc_nulls_first())


def rolled_up(orders: DataFrame, keys: list, with_units: bool = False, with_orders: bool = False) -> DataFrame:
    """Orders summed per ``keys`` before any join: exact ``_revenue``, optional ``_units`` and ``_orders``.

    Joining a dimension to these sums instead of to every order shrinks the
    join from one row per order to one row per key, and a customer or
    product holding a large share of all orders arrives as a single row
    (the aggregate is combined map-side), so it cannot skew the join.
    ``orders`` may hold sums already, with their order counts in ``orders``.
    """
    aggs = [F.sum("revenue").alias("_revenue")]
    if with_units:
        aggs.append(F.sum("quantity").alias("_units"))
    if with_orders:
        aggs.append((F.sum("orders") if "orders" in orders.columns else F.count("order_id")).alias("_orders"))
    return orders.groupBy(*keys).agg(*aggs)


def product_sales(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Units and exact revenue per (product_name, category); price variants merge. Orphans are left out."""
    per_product = rolled_up(orders, ["product_id"], with_units=True)
    joined = per_product.join(products.select("product_id", "product_name", "category"), "product_id")
    return joined.groupBy("product_name", "category").agg(
        F.sum("_units").alias("units_sold"), F.sum("_revenue").alias("_revenue")
    )


def top_products(orders: DataFrame, products: DataFrame, k: int | None = 10) -> DataFrame:
    """The ``k`` best-selling (product_name, category) groups by revenue."""
    ranked = product_sales(orders, products).orderBy(
        F.col("_revenue").desc_nulls_last(),
        F.col("product_name").asc_nulls_first(),
        F.col("category").asc_nulls_first(),
    )
    return _limit(ranked, k).select(
        "product_name", "category", F.col("units_sold").cast("long"), _double("_revenue").alias("revenue")
    )


def revenue_by_region(orders: DataFrame, customers: DataFrame, unique_ids: bool = True) -> DataFrame:
    """Orders and revenue per customer region, by revenue descending. Orphans are left out."""
    if unique_ids:
        per_customer = rolled_up(orders, ["customer_id"], with_orders=True)
        joined = per_customer.join(customers.select("customer_id", "region"), "customer_id")
        per_region = joined.groupBy("region").agg(
            F.sum("_orders").alias("orders"), F.sum("_revenue").alias("_revenue")
        )
    else:
        joined = orders.join(customers.select("customer_id", "region"), "customer_id")
        per_region = joined.groupBy("region").agg(
            _order_count(unique_ids).alias("orders"), F.sum("revenue").alias("_revenue")
        )
    return per_region.orderBy(F.col("_revenue").desc_nulls_last(), F.col("region").asc_nulls_first()).select(
        "region", F.col("orders").cast("long"), _double("_revenue").alias("revenue")
    )


def category_totals(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Exact revenue per product category. Orphans are left out."""
    joined = rolled_up(orders, ["product_id"]).join(products.select("product_id", "category"), "product_id")
    return joined.groupBy("category").agg(F.sum("_revenue").alias("_revenue"))


def revenue_by_category(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per product category, by revenue descending."""
    return (
        category_totals(orders, products)
        .orderBy(F.col("_revenue").desc_nulls_last(), F.col("category").asc_nulls_first())
        .select("category", _double("_revenue").alias("revenue"))
    )


def customer_spend(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Exact spend per (customer_name, region); several ids with one pair merge. Orphans are left out."""
    per_customer = rolled_up(orders, ["customer_id"])
    joined = per_customer.join(customers.select("customer_id", "customer_name", "region"), "customer_id")
    return joined.groupBy("customer_name", "region").agg(F.sum("_revenue").alias("_spend"))


def _rank_all(spend: DataFrame, value: str, keys: list[str], rank_col: str) -> DataFrame:
    """Competition rank (ties share, next rank skips) of every row by ``value`` descending, distributed."""
    order = [F.col(value).desc_nulls_last(), *[F.col(k).asc_nulls_first() for k in keys]]
    numbered = number_rows(spend, order, "_position")
    first_of_value = numbered.groupBy(F.col(value).alias("_rank_value")).agg(F.min("_position").alias(rank_col))
    return numbered.join(first_of_value, F.col(value).eqNullSafe(F.col("_rank_value"))).select(
        *spend.columns, "_position", rank_col
    )


def top_customers(orders: DataFrame, customers: DataFrame, k: int | None = 10) -> DataFrame:
    """The ``k`` highest-spending customers with their rank among all customers.

    The limit applies to rows, not ranks. Ranking after the limit gives the
    same ranks, because every customer who spent more is inside the first
    ``k`` rows; so only ``k`` rows are ever ranked in one task.
    """
    spend = customer_spend(orders, customers)
    keys = ["customer_name", "region"]
    if k is None or k < 0:
        ranked = _rank_all(spend, "_spend", keys, "spend_rank").orderBy("_position")
    else:
        order = [F.col("_spend").desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in keys]]
        top = spend.orderBy(*order).limit(k)
        ranked = top.withColumn("spend_rank", F.rank().over(W.orderBy(F.col("_spend").desc_nulls_last()))).orderBy(
            *order
        )
    return ranked.select(
        "customer_name", "region", _double("_spend").alias("total_spend"), F.col("spend_rank").cast("long")
    )


def overview_metrics(orders: DataFrame) -> DataFrame:
    """One row: total revenue, order count, distinct ordering customers and mean order value.

    On an empty table the counts are 0 and the amounts NULL.
    """
    return orders.agg(
        _double(F.sum("revenue")).alias("total_revenue"),
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("customer_id").alias("customers"),
        mean_revenue().alias("avg_order_value"),
    )


def category_share(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's revenue and its share of all categories' revenue (NULL when that sum is zero)."""
    totals = category_totals(orders, products)
    everything = F.sum("_revenue").over(W.partitionBy())
    return totals.select(
        "category",
        _double("_revenue").alias("revenue"),
        F.try_divide(F.col("_revenue").cast("double"), everything.cast("double")).alias("share"),
    ).orderBy(F.col("revenue").desc_nulls_last(), F.col("category").asc_nulls_first())


def orders_preview(orders: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` stored orders with the smallest order ids, in ascending order."""
    return orders.orderBy(F.col("order_id").asc_nulls_last()).limit(n)


REPORTS = (
    "monthly_revenue",
    "revenue_growth",
    "top_products",
    "revenue_by_region",
    "revenue_by_category",
    "top_customers",
    "overview_metrics",
)


def order_totals(orders: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Orders summed per month, per customer and per product, in one pass over them.

    Each of the three holds its key, ``revenue``, ``quantity``, ``orders``
    and ``priced`` (orders with a revenue). Sums are combined in the map
    tasks, and the stored result has a row per month, customer and product.
    """
    keys = ["month", "customer_id", "product_id"]
    rows = orders.select(month_of(F.col("order_date")).alias("month"), *keys[1:], "revenue", "quantity")
    sums = rows.groupingSets([[F.col(k)] for k in keys], *keys).agg(
        F.grouping_id().alias("_missing"), F.sum("revenue").alias("revenue"), F.sum("quantity").alias("quantity"),
        F.count("*").alias("orders"), F.count("revenue").alias("priced"),
    )
    sums = materialize(sums)
    # The bits of a grouping id name the keys that a sum is not grouped by.
    return tuple(
        sums.where(F.col("_missing") == 7 - (4 >> i)).select(key, "revenue", "quantity", "orders", "priced")
        for i, key in enumerate(keys)
    )


def all_reports(orders: DataFrame, customers: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    """The seven dashboard reports over one set of star tables, by name, from one pass over the orders."""
    by_month, by_customer, by_product = order_totals(orders)
    overview = by_customer.agg(
        _double(F.sum("revenue")).alias("total_revenue"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("total_orders"),
        F.count("customer_id").alias("customers"),
        F.try_divide(_double(F.sum("revenue")), _double(F.sum("priced"))).alias("avg_order_value"),
    )
    return {
        "monthly_revenue": monthly_revenue(by_month),
        "revenue_growth": revenue_growth(by_month),
        "top_products": top_products(by_product, products),
        "revenue_by_region": revenue_by_region(by_customer, customers),
        "revenue_by_category": revenue_by_category(by_product, products),
        "top_customers": top_customers(by_customer, customers),
        "overview_metrics": overview,
    }


# Reference SQL (DuckDB dialect) for the reports, over the store tables
# registered as ``fact_orders``, ``dim_customer`` and ``dim_product``.

_MONTHLY_CTE = """WITH monthly AS (
    SELECT strftime(order_date, '%Y-%m') AS month, sum(revenue) AS revenue FROM fact_orders GROUP BY 1)
"""

MONTHLY_REVENUE_SQL = _MONTHLY_CTE + """SELECT month, CAST(revenue AS DOUBLE) AS revenue,
       CAST(sum(revenue) OVER (ORDER BY month NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DOUBLE) AS cumulative_revenue
FROM monthly ORDER BY month NULLS FIRST"""

REVENUE_GROWTH_SQL = _MONTHLY_CTE + """, g AS (
    SELECT month, CAST(revenue AS DOUBLE) AS revenue,
           lag(CAST(revenue AS DOUBLE)) OVER (ORDER BY month NULLS FIRST) AS prev_revenue FROM monthly)
SELECT month, revenue, prev_revenue,
       round(100.0 * (revenue - prev_revenue) / nullif(prev_revenue, 0), 1) + 0.0 AS growth_pct
FROM g ORDER BY month NULLS FIRST"""

TOP_PRODUCTS_SQL = """SELECT p.product_name, p.category, CAST(sum(o.quantity) AS BIGINT) AS units_sold,
       CAST(sum(o.revenue) AS DOUBLE) AS revenue
FROM fact_orders o JOIN dim_product p ON o.product_id = p.product_id
GROUP BY p.product_name, p.category
ORDER BY sum(o.revenue) DESC NULLS LAST, p.product_name NULLS FIRST, p.category NULLS FIRST
LIMIT 10"""

REVENUE_BY_REGION_SQL = """SELECT c.region, count(DISTINCT o.order_id) AS orders, CAST(sum(o.revenue) AS DOUBLE) AS revenue
FROM fact_orders o JOIN dim_customer c ON o.customer_id = c.customer_id
GROUP BY c.region ORDER BY sum(o.revenue) DESC NULLS LAST, c.region NULLS FIRST"""

REVENUE_BY_CATEGORY_SQL = """SELECT p.category, CAST(sum(o.revenue) AS DOUBLE) AS revenue
FROM fact_orders o JOIN dim_product p ON o.product_id = p.product_id
GROUP BY p.category ORDER BY sum(o.revenue) DESC NULLS LAST, p.category NULLS FIRST"""

TOP_CUSTOMERS_SQL = """WITH spend AS (
    SELECT c.customer_name, c.region, sum(o.revenue) AS spend
    FROM fact_orders o JOIN dim_customer c ON o.customer_id = c.customer_id
    GROUP BY c.customer_name, c.region)
SELECT customer_name, region, CAST(spend AS DOUBLE) AS total_spend,
       CAST(rank() OVER (ORDER BY spend DESC NULLS LAST) AS BIGINT) AS spend_rank
FROM spend ORDER BY spend DESC NULLS LAST, customer_name NULLS FIRST, region NULLS FIRST LIMIT 10"""

OVERVIEW_METRICS_SQL = """SELECT CAST(sum(revenue) AS DOUBLE) AS total_revenue, count(*) AS total_orders,
       count(DISTINCT customer_id) AS customers, CAST(sum(revenue) AS DOUBLE) / count(revenue) AS avg_order_value
FROM fact_orders"""

CATEGORY_SHARE_SQL = """WITH c AS (
    SELECT p.category, sum(o.revenue) AS revenue
    FROM fact_orders o JOIN dim_product p ON o.product_id = p.product_id GROUP BY p.category)
SELECT category, CAST(revenue AS DOUBLE) AS revenue,
       CAST(revenue / nullif(sum(revenue) OVER (), 0) AS DOUBLE) AS share
FROM c"""

ORDERS_PREVIEW_SQL = "SELECT * FROM fact_orders ORDER BY order_id LIMIT 5"

DUPLICATE_KEYS_SQL = """SELECT 'dim_customer' AS table_name, customer_id AS key_value, count(*) AS copies
FROM dim_customer GROUP BY customer_id HAVING customer_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'dim_product', product_id, count(*) FROM dim_product GROUP BY product_id
HAVING product_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'fact_orders', order_id, count(*) FROM fact_orders GROUP BY order_id
HAVING order_id IS NULL OR count(*) > 1"""

ORPHAN_KEYS_SQL = """SELECT order_id, 'customer_id' AS key_column, customer_id AS key_value FROM fact_orders
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL)
UNION ALL
SELECT order_id, 'product_id', product_id FROM fact_orders
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_product WHERE product_id IS NOT NULL)"""
