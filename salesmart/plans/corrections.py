"""Repairs of landed data and of the store built from it: faulty files taken back, expired names erased."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.parse import MISSING_TOKENS
from salesmart.functions.text import strip_space
from salesmart.operators.dedup import keep_first
from salesmart.operators.joins import broadcast_if_small
from salesmart.operators.ordering import with_position_code
from salesmart.plans.cleaning import CLEANING_CTES, TOKEN_LIST, complete_orders, parse_orders, revenue_of, sql_strip
from salesmart.plans.jobs import attach_members, full_refresh
from salesmart.schemas import FACT_ORDERS, RAW_ORDER_ROWS, STAR_TABLES
from salesmart.sources import store
from salesmart.sources.raw import landed_rows
from salesmart.sources.scratch import materialize

#: How long a customer's name is kept after the last row that holds it.
RETENTION = datetime.timedelta(days=730)


def withdraw_landed_file(spark: SparkSession, landed: DataFrame, location: str, src_file: str) -> DataFrame:
    """Take a faulty landed file back out of the store that a full refresh built from ``landed``.

    Each stored order that came from the file gives way to the first complete
    row of its id, in landing order, from any file not withdrawn, or leaves.
    Members keep their ids, new ones are numbered on, and those left without
    orders go. The three tables are published as one snapshot, which also
    names the withdrawn files: withdrawing one again changes nothing, and
    later withdrawals and appends leave its rows alone.

    Returns one row per stored order that came from the file: order_id,
    outcome ('replaced', even by equal values, or 'removed'), new_file,
    old_revenue and new_revenue (the last two of the replacing row, NULL
    without one).
    """
    tables = store.latest_snapshot(spark, location)
    if tables is None:
        raise FileNotFoundError(f"no published star snapshot at {location}")
    gone = F.col("src_file").eqNullSafe(F.lit(src_file)).alias("_gone")
    rows = complete_orders(parse_orders(with_position_code(store.without_withdrawn(landed, tables)))).select("*", gone)
    # Only orders that the file holds can change, so the others' rows aren't shuffled.
    held = materialize(rows.where("_gone").select("order_id").distinct())
    rows = rows.join(broadcast_if_small(held), "order_id", "left_semi")
    # At most two rows per order leave a task: its first from the file and its first from any other.
    firsts = keep_first(rows, ["order_id", "_gone"], ["_position"]).withColumn("revenue", revenue_of(F.col("unit_price"), F.col("quantity")))
    whole = F.struct(*[c for c in firsts.columns if c not in ("order_id", "_gone")])
    per_order = firsts.groupBy("order_id").agg(
        F.min(F.when(F.col("_gone"), F.col("_position"))).alias("_was"), F.max(F.when(~F.col("_gone"), whole)).alias("_new")
    )
    came = per_order.where(F.col("_was").isNotNull() & (F.col("_new").isNull() | (F.col("_was") < F.col("_new._position"))))
    orders = store.read_table(spark, tables, "fact_orders")
    stored = orders.join(broadcast_if_small(held), "order_id", "left_semi").select("order_id", F.col("revenue").alias("old_revenue"))
    changes = materialize(came.join(stored, "order_id"))

    replacing = changes.where("_new is not null").select("order_id", "_new.*")
    customers, products = (store.read_table(spark, tables, name) for name in ("dim_customer", "dim_product"))
    with_ids, new_customers, new_products = attach_members(replacing, customers, products)
    sid = store.new_snapshot_id()
    paths = {name: [f"{store.snapshot_folder(location, sid)}/{name}"] for name in STAR_TABLES}
    kept = orders.join(broadcast_if_small(changes.select("order_id")), "order_id", "left_anti").select(*FACT_ORDERS.fieldNames())
    store.write_table(kept.unionByName(with_ids), paths["fact_orders"][0])
    written = store.read_table(spark, paths, "fact_orders")
    for name, members in (("dim_customer", customers.unionByName(new_customers)), ("dim_product", products.unionByName(new_products))):
        id_col = STAR_TABLES[name].fieldNames()[0]
        used = members.join(written.select(id_col).distinct(), id_col, "left_semi")
        store.write_table(used.select(*STAR_TABLES[name].fieldNames()), paths[name][0])
    store.publish(spark, location, sid, {**paths, store.WITHDRAWN: sorted({*tables.get(store.WITHDRAWN, []), src_file})})
    return changes.select(
        "order_id", F.when(F.col("_new").isNull(), "removed").otherwise("replaced").alias("outcome"),
        F.col("_new.src_file").alias("new_file"), "old_revenue", F.col("_new.revenue").alias("new_revenue"),
    )


def without_expired_names(raw: DataFrame, retention: datetime.timedelta = RETENTION) -> DataFrame:
    """Landed rows as they came, with ``customer_name`` NULL where no row has held the name for ``retention``.

    Time counts back from the latest arrival in the table. Names are equal if
    they are after their outer white space is stripped, in any region; rows
    that cleaning would reject count too. NULL and missing-value tokens are
    no names. All rows and all other columns stay as they are.
    """
    name = F.when(~F.col("customer_name").isin(*MISSING_TOKENS), strip_space(F.col("customer_name")))
    seen = materialize(raw.groupBy(name.alias("_expired")).agg(F.max("received_at").alias("last")))
    newest = seen.agg(F.max("last").alias("newest"))
    old = seen.where("_expired is not null").crossJoin(F.broadcast(newest)).where(F.col("last") < F.col("newest") - F.lit(retention))
    rows = raw.join(broadcast_if_small(old.select("_expired")), name == F.col("_expired"), "left")
    kept = F.when(F.col("_expired").isNull(), F.col("customer_name")).alias("customer_name")
    return rows.select(*[kept if c == "customer_name" else F.col(c) for c in raw.columns])


def expire_customer_names(
    spark: SparkSession, raw: DataFrame, landed_at: str, location: str, retention: datetime.timedelta = RETENTION
) -> DataFrame:
    """Write the landed rows without expired names to the new folder ``landed_at`` and rebuild the store from them.

    Counts and revenue by month, region and category stay as they were.
    Returns the rows written. Earlier copies aren't deleted, as they may be
    in use: :func:`~salesmart.sources.store.superseded_folders` lists those of
    the store, and the old landed rows are the caller's.
    """
    without_expired_names(raw, retention).write.parquet(landed_at)
    written = spark.read.schema(RAW_ORDER_ROWS).parquet(landed_at)
    full_refresh(spark, landed_rows(written), location)
    return written


# Reference SQL (DuckDB dialect) over the landed rows.

WITHDRAW_FIRST_FILE_SQL = CLEANING_CTES + """,
  other AS (SELECT order_id, src_file, CAST(unit_price * quantity AS DECIMAL(28,4)) AS revenue FROM complete
            WHERE src_file <> (SELECT min(src_file) FROM raw_order_rows)
            QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY src_file, src_line) = 1)
SELECT c.order_id, CASE WHEN o.order_id IS NULL THEN 'removed' ELSE 'replaced' END AS outcome, o.src_file AS new_file,
       c.revenue AS old_revenue, o.revenue AS new_revenue
FROM clean c LEFT JOIN other o ON c.order_id = o.order_id WHERE c.src_file = (SELECT min(src_file) FROM raw_order_rows)"""

EXPIRE_CUSTOMER_NAMES_SQL = f"""WITH n AS (
    SELECT *, CASE WHEN customer_name NOT IN ({TOKEN_LIST}) THEN {sql_strip('customer_name')} END AS name FROM raw_order_rows),
  old AS (SELECT name FROM n WHERE name IS NOT NULL GROUP BY name
          HAVING max(received_at) < (SELECT max(received_at) FROM n) - INTERVAL 730 DAY)
SELECT order_id, order_date, CASE WHEN name IN (FROM old) THEN NULL ELSE customer_name END AS customer_name, region, product_name,
       category, unit_price, quantity, src_file, src_line, received_at FROM n"""
