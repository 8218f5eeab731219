"""What orders as a whole tell beyond single reports: lost customers, joint purchases, corrections, missing attributes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from salesmart.operators.dedup import keep_first
from salesmart.operators.joins import broadcast_if_small
from salesmart.operators.ordering import with_position_code
from salesmart.plans.cleaning import CLEANING_CTES, complete_orders, parse_orders, revenue_of
from salesmart.sources.scratch import materialize

#: Products of one customer that are paired in one task at a time, at most.
BLOCK_PRODUCTS = 500


def overdue_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers silent for longer than between any two of their order days, as of the last day with orders.

    Orders are first summed per customer and day, so a customer with any
    number of orders brings at most one row per calendar day to the window.
    """
    dated = orders.where("customer_id is not null and order_date is not null")
    days = dated.groupBy("customer_id", "order_date").agg(F.count("*").alias("orders"), F.sum("revenue").alias("spend"))
    before = F.lag("order_date").over(W.partitionBy("customer_id").orderBy("order_date"))
    per_customer = days.withColumn("gap", F.datediff("order_date", before)).groupBy("customer_id").agg(
        F.max("order_date").alias("last_order"), F.max("gap").alias("longest_gap_days"),
        F.sum("orders").alias("orders"), F.sum("spend").cast("double").alias("total_spend"),
    )
    as_of = dated.agg(F.max("order_date").alias("as_of"))
    silent = F.datediff("as_of", "last_order").alias("silent_days")
    overdue = per_customer.crossJoin(F.broadcast(as_of)).select("*", silent).where("silent_days > longest_gap_days")
    return overdue.join(customers, "customer_id", "left").select(
        "customer_id", "customer_name", "region", "last_order", "longest_gap_days", "silent_days", "orders", "total_spend"
    )


def products_bought_together(orders: DataFrame, products: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Pairs of products that at least ``min_share`` of all customers bought both of, in both directions.

    A product is a (product_name, category) pair, whatever its price. A pair
    can't be more frequent than either product, so rare products go before
    any pairs are made. A customer's products are cut into blocks and each
    pair of blocks is paired by itself, so one who bought everything is spread
    over many tasks. Pairs are counted in each task before they are shuffled,
    and there are at most as many different ones as frequent products squared.
    """
    named = products.where("product_name is not null")
    item = named.groupBy("product_name", "category").agg(F.min("product_id").alias("item"))
    match = (named["product_name"] == item["product_name"]) & named["category"].eqNullSafe(item["category"])
    ids = broadcast_if_small(named.join(item, match).select("product_id", "item"))
    bought = orders.where("customer_id is not null").select("customer_id", "product_id").distinct().join(ids, "product_id")
    bought = materialize(bought.select("customer_id", "item").distinct())

    least = F.lit(min_share) * F.col("customers")
    everyone = F.broadcast(bought.agg(F.count_distinct("customer_id").alias("customers")))
    buyers = bought.groupBy("item").agg(F.count("*").alias("buyers")).crossJoin(everyone).where(F.col("buyers") >= least)
    buyers = materialize(buyers)
    frequent = bought.join(broadcast_if_small(buyers.select("item")), "item")
    parts = F.ceil(F.count("*") / BLOCK_PRODUCTS).cast("int").alias("parts")
    baskets = frequent.join(frequent.groupBy("customer_id").agg(parts), "customer_id")
    mine = F.pmod(F.xxhash64("item"), F.col("parts")).cast("int").alias("mine")
    blocks = baskets.select("customer_id", "item", mine, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    blocks = blocks.select("*", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"))
    again = blocks.select("customer_id", "low", "high", F.col("item").alias("other_item"), F.col("mine").alias("other_mine"))
    # Products of one block meet where it is paired with itself, others where their two blocks are.
    pairs = blocks.join(again, ["customer_id", "low", "high"]).where("item < other_item and other = other_mine")
    both = pairs.groupBy("item", "other_item").agg(F.count("*").alias("buyers_of_both"))
    turned = F.explode(F.array(F.struct("item", "other_item"), F.struct(F.col("other_item").alias("item"), F.col("item").alias("other_item"))))
    both = both.select(turned.alias("pair"), "buyers_of_both").select("pair.*", "buyers_of_both")

    found = both.join(buyers, "item").where(F.col("buyers_of_both") >= least)
    other = item.select(F.col("item").alias("other_item"), F.col("product_name").alias("other_product_name"), F.col("category").alias("other_category"))
    return found.join(item, "item").join(other, "other_item").select(
        "product_name", "category", "other_product_name", "other_category", "buyers", "buyers_of_both",
        (F.col("buyers_of_both") / F.col("buyers")).alias("share"),
    )


#: Fields in which two versions of an order may differ.
_VERSION = ("order_date", "customer_name", "region", "product_name", "category", "unit_price", "quantity")


def late_order_revisions(landed: DataFrame) -> DataFrame:
    """What each later file would have stored for an order, where that differs from what was stored.

    Only the first complete row of each order and file counts, so further
    rows of a file and replays make no difference.
    """
    complete = complete_orders(parse_orders(with_position_code(landed)))
    firsts = keep_first(complete, ["order_id", "src_file"], ["_position"])
    firsts = firsts.select(
        "order_id", "src_file", "_position", F.struct(*_VERSION).alias("version"), revenue_of(F.col("unit_price"), F.col("quantity")).alias("revenue")
    )
    firsts = materialize(firsts)
    kept = keep_first(firsts, ["order_id"], ["_position"]).select(
        "order_id", F.col("src_file").alias("kept_file"), F.col("version").alias("kept"), F.col("revenue").alias("kept_revenue")
    )
    later = firsts.join(kept, "order_id").where(~F.col("version").eqNullSafe(F.col("kept")))
    return later.select(
        "order_id", F.col("src_file").alias("later_file"), "kept_file",
        F.col("kept.order_date").alias("kept_date"), F.col("version.order_date").alias("later_date"),
        F.col("kept.quantity").alias("kept_quantity"), F.col("version.quantity").alias("later_quantity"),
        "kept_revenue", F.col("revenue").alias("later_revenue"),
    )


def _majority(clean: DataFrame, name: str, attribute: str) -> DataFrame:
    """The value that more than half of a name's orders with a value hold, for names that lack one somewhere."""
    counts = clean.where(F.col(name).isNotNull()).groupBy(name, attribute).agg(F.count("*").alias("n"))
    value = F.col(attribute)
    votes = counts.groupBy(name).agg(
        F.sum(F.when(value.isNotNull(), F.col("n"))).alias("all"),
        F.max(F.when(value.isNotNull(), F.struct("n", value.alias("value")))).alias("top"),
        F.max(value.isNull()).alias("lacking"),
    )
    won = votes.where((2 * F.col("top.n") > F.col("all")) & F.col("lacking"))
    return won.select(F.col(name).alias(f"{name}_won"), F.col("top.value").alias(f"{attribute}_won"))


def recover_missing_attributes(clean: DataFrame) -> DataFrame:
    """Clean orders with missing regions and categories taken from other orders of the same customer or product.

    A value needs a strict majority among the name's orders that have one.
    Names are counted before anything is joined, so frequent ones cost one
    row per value and task, and only names that lack a value are looked up.
    """
    def missing(attribute: str) -> Column:
        return F.col(attribute).isNull() & F.col(f"{attribute}_won").isNotNull()

    rows = clean
    for name, attribute in (("customer_name", "region"), ("product_name", "category")):
        won = broadcast_if_small(materialize(_majority(clean, name, attribute)))
        rows = rows.join(won, F.col(name) == F.col(f"{name}_won"), "left")
    return rows.select(
        "order_id", "customer_name", F.coalesce("region", "region_won").alias("region"), missing("region").alias("region_recovered"),
        "product_name", F.coalesce("category", "category_won").alias("category"), missing("category").alias("category_recovered"), "revenue",
    )


# Reference SQL (DuckDB dialect) over the landed rows and the store tables registered under their own names.

OVERDUE_CUSTOMERS_SQL = """WITH o AS (SELECT * FROM fact_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
  days AS (SELECT DISTINCT customer_id, order_date FROM o),
  gaps AS (SELECT customer_id, order_date,
                  order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap FROM days),
  c AS (SELECT customer_id, max(order_date) AS last_order, CAST(max(gap) AS INTEGER) AS longest_gap_days,
               CAST((SELECT max(order_date) FROM o) - max(order_date) AS INTEGER) AS silent_days
        FROM gaps GROUP BY customer_id)
SELECT c.customer_id, d.customer_name, d.region, c.last_order, c.longest_gap_days, c.silent_days,
       (SELECT count(*) FROM o WHERE o.customer_id = c.customer_id) AS orders,
       (SELECT CAST(sum(revenue) AS DOUBLE) FROM o WHERE o.customer_id = c.customer_id) AS total_spend
FROM c LEFT JOIN dim_customer d ON c.customer_id = d.customer_id WHERE c.silent_days > c.longest_gap_days"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """WITH b AS (
    SELECT DISTINCT o.customer_id, p.product_name, p.category FROM fact_orders o JOIN dim_product p USING (product_id)
    WHERE o.customer_id IS NOT NULL AND p.product_name IS NOT NULL),
  n AS (SELECT product_name, category, count(*) AS buyers FROM b GROUP BY ALL),
  pairs AS (
    SELECT x.product_name, x.category, y.product_name AS other_product_name, y.category AS other_category, count(*) AS buyers_of_both
    FROM b x JOIN b y USING (customer_id)
    WHERE (x.product_name, x.category) IS DISTINCT FROM (y.product_name, y.category) GROUP BY ALL)
SELECT pairs.product_name, pairs.category, other_product_name, other_category, buyers, buyers_of_both,
       buyers_of_both / buyers AS share
FROM pairs JOIN n ON n.product_name = pairs.product_name AND n.category IS NOT DISTINCT FROM pairs.category
WHERE buyers_of_both >= 0.001 * (SELECT count(DISTINCT customer_id) FROM b)"""

LATE_ORDER_REVISIONS_SQL = CLEANING_CTES + """, firsts AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY src_file) AS file_number FROM (
      SELECT *, row_number() OVER (PARTITION BY order_id, src_file ORDER BY src_line) AS k FROM complete) WHERE k = 1)
SELECT l.order_id, l.src_file AS later_file, s.src_file AS kept_file, s.order_date AS kept_date, l.order_date AS later_date,
       s.quantity AS kept_quantity, l.quantity AS later_quantity,
       CAST(s.unit_price * s.quantity AS DECIMAL(28,4)) AS kept_revenue, CAST(l.unit_price * l.quantity AS DECIMAL(28,4)) AS later_revenue
FROM firsts l JOIN firsts s ON l.order_id = s.order_id AND s.file_number = 1 AND l.file_number > 1
WHERE (l.order_date, l.customer_name, l.region, l.product_name, l.category, l.unit_price, l.quantity)
      IS DISTINCT FROM (s.order_date, s.customer_name, s.region, s.product_name, s.category, s.unit_price, s.quantity)"""

_RECOVERED = """{a}_votes AS (SELECT {n}, {a}, count(*) AS votes FROM clean WHERE {n} IS NOT NULL AND {a} IS NOT NULL GROUP BY ALL),
  {a}_won AS (SELECT {n}, {a} FROM {a}_votes v
              WHERE 2 * votes > (SELECT sum(votes) FROM {a}_votes w WHERE w.{n} = v.{n}))"""

RECOVER_MISSING_ATTRIBUTES_SQL = CLEANING_CTES + f""",
  {_RECOVERED.format(a="region", n="customer_name")},
  {_RECOVERED.format(a="category", n="product_name")}
SELECT c.order_id, c.customer_name, coalesce(c.region, r.region) AS region, c.region IS NULL AND r.region IS NOT NULL AS region_recovered,
       c.product_name, coalesce(c.category, g.category) AS category, c.category IS NULL AND g.category IS NOT NULL AS category_recovered,
       c.revenue
FROM clean c LEFT JOIN region_won r ON c.customer_name = r.customer_name LEFT JOIN category_won g ON c.product_name = g.product_name"""
