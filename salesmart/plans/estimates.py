"""Approximate and sample-based reports over the order fact.

Distinct counts use Spark's HyperLogLog++ aggregate, whose sketches merge
map-side, so a month or region holding most orders costs one sketch per
task. Groups whose estimate is small are recounted exactly, since an exact
count is cheap there and small counts are where a relative error shows.
Quantiles use Spark's Greenwald-Khanna summaries, which also merge map-side.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.parse import month_of
from salesmart.operators.joins import broadcast_if_small
from salesmart.operators.sampling import bernoulli_sample
from salesmart.sources.scratch import materialize


def _month() -> Column:
    return month_of(F.col("order_date")).alias("month")


def approx_distinct(
    df: DataFrame,
    groups: list[Column | str],
    value: str,
    estimate_col: str,
    rsd: float = 0.01,
    exact_below: int = 100,
) -> DataFrame:
    """Estimated distinct non-NULL ``value`` per group, exact for groups with few values.

    Groups whose estimate is under ``exact_below`` widened by ten standard
    errors are recounted exactly; that set is one row per small group and is
    broadcast only after a size check.
    """
    keyed = df.select(*groups, value)
    names = [c for c in keyed.columns if c != value]
    estimates = keyed.groupBy(*names).agg(F.approx_count_distinct(value, rsd).cast("double").alias(estimate_col))
    if exact_below <= 0:
        return estimates
    # One row per group: computed once, then read by the size check, the
    # recount and the final join.
    estimates = materialize(estimates)
    limit = exact_below * (1 + 10 * rsd)
    small = estimates.filter(F.col(estimate_col) < limit).select(*[F.col(n).alias(f"_small_{n}") for n in names])
    small = broadcast_if_small(small)
    cond = None
    for n in names:
        part = keyed[n].eqNullSafe(small[f"_small_{n}"])
        cond = part if cond is None else cond & part
    exact = (
        keyed.join(small, cond, "left_semi")
        .groupBy(*names)
        .agg(F.count_distinct(value).cast("double").alias("_exact"))
    )
    exact = exact.select(*[F.col(n).alias(f"_exact_{n}") for n in names], "_exact")
    cond = None
    for n in names:
        part = estimates[n].eqNullSafe(exact[f"_exact_{n}"])
        cond = part if cond is None else cond & part
    joined = estimates.join(exact, cond, "left")
    return joined.select(*[estimates[n] for n in names], F.coalesce("_exact", estimate_col).alias(estimate_col))


def approx_distinct_customers_by_month(orders: DataFrame) -> DataFrame:
    """Estimated distinct ordering customers per month (NULL month a value), exact below 100."""
    rows = orders.filter(F.col("customer_id").isNotNull())
    return approx_distinct(rows, [_month()], "customer_id", "customers_estimate")


def approx_distinct_products_by_region(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimated distinct products ordered per customer region; orphans left out."""
    joined = orders.join(customers.select("customer_id", "region"), "customer_id")
    return approx_distinct(joined, ["region"], "product_id", "products_estimate")


def approx_order_value_quantiles(orders: DataFrame, products: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile order revenue per category, with exact order counts.

    With ``accuracy`` 10,000 the rank of each returned value is within
    0.01% of the group size of the requested rank.
    """
    joined = orders.join(products.select("product_id", "category"), "product_id").filter(
        F.col("revenue").isNotNull()
    )
    q = F.percentile_approx(F.col("revenue").cast("double"), [0.5, 0.9, 0.99], accuracy)
    per = joined.groupBy("category").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return per.select("category", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def heavy_hitter_products(orders: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all units sold (positive quantities), with their units.

    Units per product are summed with a map-side combined aggregate, which
    already costs no more than one row per product per task, so the counts
    here are exact rather than sketched.
    """
    rows = orders.filter(F.col("product_id").isNotNull() & (F.col("quantity") > 0))
    per = rows.groupBy("product_id").agg(F.sum("quantity").alias("_units"))
    total = rows.agg(F.sum("quantity")).first()[0] or 0
    return per.filter(F.col("_units") >= F.lit(share * total)).select(
        "product_id", F.col("_units").cast("double").alias("units_estimate")
    )


def sample_orders(orders: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli sample of stored orders."""
    return bernoulli_sample(orders, fraction, seed)


def sampled_monthly_revenue_estimate(orders: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Monthly revenue estimated from a Bernoulli sample, scaled up, with its standard error.

    For inclusion probability ``f`` the Horvitz-Thompson estimate is the
    sampled sum over ``f`` and its variance estimate is
    ``(1 - f) / f^2`` times the sum of squared sampled revenues.
    """
    sample = sample_orders(orders, fraction, seed)
    rev = F.col("revenue").cast("double")
    per = sample.groupBy(_month()).agg(
        F.count(F.lit(1)).alias("sampled_orders"),
        F.sum(rev).alias("_sum"),
        F.sum(rev * rev).alias("_sq"),
    )
    f = float(fraction)
    return per.select(
        "month",
        "sampled_orders",
        (F.col("_sum") / F.lit(f)).alias("revenue_estimate"),
        F.sqrt(F.lit((1 - f) / (f * f)) * F.col("_sq")).alias("std_error"),
    )
