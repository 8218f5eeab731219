"""Dirty sample order rows, generated as a distributed job.

Each row is drawn from hashes of its row number and a seed, never from a
random stream, so the same seed gives the same rows at any partition count.
Customers and products are drawn uniformly from pools given as DataFrames
(for instance the stored dimensions). The dirt imitates the feed: regions
lower-cased (15%) or upper-cased and padded (10%), a blank quantity one time
in eight, and a few exact duplicate rows appended at the end.
"""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.joins import broadcast_if_small
from salesmart.operators.ordering import number_rows
from salesmart.operators.sampling import add_exact_duplicates
from salesmart.schemas import ORDER_FIELDS

# Quantities drawn uniformly from this list, so 1, 2, 3, 4 and blank come
# with weights 3:2:1:1:1.
QUANTITY_CHOICES = ("1", "1", "1", "2", "2", "3", "4", "")


def _draw(seed: int, salt: str) -> Column:
    """A non-negative 63-bit integer fixed by the seed, a salt and the row number."""
    return F.xxhash64(F.lit(seed), F.lit(salt), F.col("id")).bitwiseAND(F.lit((1 << 63) - 1))


def _uniform(seed: int, salt: str) -> Column:
    return F.pmod(_draw(seed, salt), F.lit(1 << 30)).cast("double") / F.lit(float(1 << 30))


def _indexed_pool(pool: DataFrame, order_col: str) -> tuple[DataFrame, int]:
    numbered = number_rows(pool, [F.col(order_col).asc()], "_pool_index", start=0)
    return numbered.drop(order_col), numbered.count()


def noisy_region(region: Column, u: Column) -> Column:
    """Lower-case 15% of regions, upper-case and pad 10%, keep the rest."""
    return (
        F.when(u < 0.15, F.lower(region))
        .when(u < 0.25, F.concat(F.lit("  "), F.upper(region), F.lit(" ")))
        .otherwise(region)
    )


def generate_sales(
    spark: SparkSession,
    n: int,
    customers: DataFrame,
    products: DataFrame,
    seed: int = 7,
    end_date: datetime.date = datetime.date(2025, 12, 31),
    days: int = 365,
    duplicates: int = 15,
    first_order_id: int = 100001,
) -> DataFrame:
    """``n`` orders plus ``min(duplicates, n)`` exact repeats, as eight text fields.

    ``customers`` must have ``customer_id, customer_name, region`` and
    ``products`` ``product_id, product_name, category, unit_price``; the ids
    only fix the order in which the pools are indexed. Order ids run from
    ``first_order_id``; dates fall in the ``days + 1`` days ending on
    ``end_date``.
    """
    cust_pool, n_cust = _indexed_pool(customers.select("customer_id", "customer_name", "region"), "customer_id")
    prod_pool, n_prod = _indexed_pool(
        products.select("product_id", "product_name", "category", "unit_price"), "product_id"
    )
    if n_cust == 0 or n_prod == 0:
        raise ValueError("customer and product pools must not be empty")
    start = end_date - datetime.timedelta(days=days)
    base = spark.range(n).select(
        "id",
        F.pmod(_draw(seed, "customer"), F.lit(n_cust)).alias("_cust"),
        F.pmod(_draw(seed, "product"), F.lit(n_prod)).alias("_prod"),
        F.date_add(F.lit(start), F.pmod(_draw(seed, "day"), F.lit(days + 1)).cast("int")).alias("_date"),
        F.element_at(
            F.array(*[F.lit(q) for q in QUANTITY_CHOICES]),
            (F.pmod(_draw(seed, "quantity"), F.lit(len(QUANTITY_CHOICES))) + 1).cast("int"),
        ).alias("quantity"),
        _uniform(seed, "region").alias("_u"),
    )
    cust = broadcast_if_small(cust_pool.withColumnRenamed("_pool_index", "_cust"))
    prod = broadcast_if_small(prod_pool.withColumnRenamed("_pool_index", "_prod"))
    rows = base.join(cust, "_cust").join(prod, "_prod").select(
        (F.col("id") + F.lit(first_order_id)).cast("string").alias("order_id"),
        F.date_format("_date", "yyyy-MM-dd").alias("order_date"),
        "customer_name",
        noisy_region(F.col("region"), F.col("_u")).alias("region"),
        "product_name",
        "category",
        F.regexp_replace(F.col("unit_price").cast("string"), r"\.?0+$", "").alias("unit_price"),
        "quantity",
    )
    return add_exact_duplicates(rows, duplicates, seed).select(*ORDER_FIELDS)
