"""Orders over time: every version of each order, and how complete recent months are.

Orders are followed by arrival (``received_at``, then ``src_file``, then
``src_line``), the order in which the outside world got to know them. Rows
are cut to one per order and arrival inside each map task, so replays and
repeats of one order never travel.
"""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from salesmart.functions.parse import month_of, utc_date
from salesmart.operators.dedup import keep_first
from salesmart.plans.cleaning import LANDED_SQL, PARSED_SQL, complete_orders, first_complete, parse_orders, revenue_of
from salesmart.schemas import ORDER_HISTORY
from salesmart.sources.raw import LANDING_ORDER

#: Fields in which a version differs from the one before it.
VERSION_FIELDS = ("order_date", "customer_name", "region", "product_name", "category", "unit_price", "quantity")


def order_history(landed: DataFrame) -> DataFrame:
    """Every version of each order with the time it was current.

    Of the complete rows of an order that arrive at one time, the first in
    landing order counts. An arrival that repeats the values of the one before
    it (NULL equal to NULL) begins no version; a return to earlier values
    does. ``valid_to`` is NULL for the current version.
    """
    arrivals = keep_first(complete_orders(parse_orders(landed)), ["order_id", "received_at"], LANDING_ORDER)
    in_time = W.partitionBy("order_id").orderBy("received_at")
    values = F.struct(*VERSION_FIELDS)
    versions = arrivals.withColumn("_same", values.eqNullSafe(F.lag(values).over(in_time))).where("not _same")
    return versions.select(
        "order_id", F.col("received_at").alias("valid_from"), F.lead("received_at").over(in_time).alias("valid_to"),
        *VERSION_FIELDS, revenue_of(F.col("unit_price"), F.col("quantity")).alias("revenue"),
    ).select(*ORDER_HISTORY.fieldNames())


def orders_as_of(history: DataFrame, when: datetime.datetime) -> DataFrame:
    """The orders of :func:`order_history` as they stood at ``when``, one row per order known by then."""
    at = F.lit(when)
    current = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(current).drop("valid_from", "valid_to")


def revenue_completeness(landed: DataFrame) -> DataFrame:
    """How many of each month's orders, and how much of its revenue, were known at the end of each later month.

    An order counts from its first complete arrival, with the values it had
    then. Months run from the first arrival of an order of the month to the
    last arrival of all, in UTC, with or without arrivals of their own.
    Orders are summed per month of order and of arrival before anything
    else, so the windows see a few rows per month.
    """
    first = first_complete(parse_orders(landed), ("received_at", *LANDING_ORDER))
    arrived = F.trunc(utc_date(F.col("received_at")), "month").alias("arrived")
    sums = first.groupBy(month_of(F.col("order_date")).alias("order_month"), arrived).agg(
        F.count("*").alias("orders"), F.sum(revenue_of(F.col("unit_price"), F.col("quantity"))).alias("revenue")
    )
    # Each sum counts until the next month with arrivals, or to the end of the whole input.
    whole, here = W.orderBy(F.lit(1)).rowsBetween(W.unboundedPreceding, W.unboundedFollowing), W.partitionBy("order_month")
    so_far = here.orderBy("arrived").rowsBetween(W.unboundedPreceding, W.currentRow)
    known = sums.select(
        "order_month", "arrived", F.sum("orders").over(so_far).alias("orders_known"),
        F.coalesce(F.sum("revenue").over(so_far), F.lit(0)).cast("double").alias("revenue_known"),
        F.coalesce(F.sum("revenue").over(here), F.lit(0)).cast("double").alias("_all"),
        F.lead("arrived").over(here.orderBy("arrived")).alias("_next"), F.max("arrived").over(whole).alias("_end"),
    )
    last = F.coalesce(F.add_months("_next", -1), "_end")
    months = F.explode(F.sequence("arrived", last, F.expr("interval 1 month"))).alias("_month")
    return known.select("*", months).select(
        "order_month", month_of(F.col("_month")).alias("as_of_month"), "orders_known", "revenue_known",
        F.when(F.col("_all") != 0, F.col("revenue_known") / F.col("_all")).alias("revenue_share"),
    )


# Reference SQL (DuckDB dialect) over the landed rows.

_COMPLETE_CTES = f"""WITH {LANDED_SQL},
  {PARSED_SQL},
  complete AS (SELECT *, CAST(unit_price * quantity AS DECIMAL(28,4)) AS revenue FROM parsed
               WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND unit_price IS NOT NULL)"""

BUILD_ORDER_HISTORY_SQL = _COMPLETE_CTES + """,
  arrivals AS (SELECT *, (order_date, customer_name, region, product_name, category, unit_price, quantity) AS v FROM complete
               QUALIFY row_number() OVER (PARTITION BY order_id, received_at ORDER BY src_file, src_line) = 1),
  changes AS (SELECT *, lag(order_id) OVER w IS NULL OR v IS DISTINCT FROM lag(v) OVER w AS new FROM arrivals
              WINDOW w AS (PARTITION BY order_id ORDER BY received_at))
SELECT order_id, received_at AS valid_from, lead(received_at) OVER (PARTITION BY order_id ORDER BY received_at) AS valid_to,
       order_date, customer_name, region, product_name, category, unit_price, quantity, revenue
FROM changes WHERE new"""

REVENUE_COMPLETENESS_SQL = _COMPLETE_CTES + """,
  f AS (SELECT strftime(order_date, '%Y-%m') AS order_month, date_trunc('month', received_at)::DATE AS arrived, revenue FROM complete
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at, src_file, src_line) = 1),
  m AS (SELECT order_month, unnest(generate_series(min(arrived), (SELECT max(arrived) FROM f), INTERVAL 1 MONTH)) AS as_of
        FROM f GROUP BY order_month)
SELECT m.order_month, strftime(m.as_of, '%Y-%m') AS as_of_month, count(*) AS orders_known,
       CAST(sum(f.revenue) AS DOUBLE) AS revenue_known,
       CAST(sum(f.revenue) AS DOUBLE) / nullif((SELECT CAST(sum(revenue) AS DOUBLE) FROM f g WHERE g.order_month = m.order_month), 0)
         AS revenue_share
FROM m JOIN f ON f.order_month = m.order_month AND f.arrived <= m.as_of GROUP BY m.order_month, m.as_of"""
