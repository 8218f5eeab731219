"""Jobs that change a star store: full refresh, resume, build-if-not-ready, append, report bundle.

Each job writes its tables first and publishes last (see
:mod:`salesmart.sources.store`), so readers never see a partly written
store. A step is finished when its table's write committed (Spark leaves a
``_SUCCESS`` file last); a refresh restarted with the same snapshot id skips
the steps it already finished and redoes the rest, which gives the same
tables because every step is deterministic.
"""

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.operators.joins import broadcast_if_small
from salesmart.operators.ordering import number_rows, with_position_code
from salesmart.operators.quality import dangling_keys
from salesmart.plans.cleaning import CLEANING_CTES, clean_orders
from salesmart.plans.modelling import STAR_CTES, attach_key, build_customers, build_fact, build_products
from salesmart.plans.reports import REPORTS, all_reports
from salesmart.plans.synthetic import generate_sales
from salesmart.schemas import CLEAN_ORDERS, CUSTOMER_KEY, DIM_CUSTOMER, DIM_PRODUCT, FACT_ORDERS, PRODUCT_KEY
from salesmart.sources import store
from salesmart.sources.raw import read_raw_csv, write_raw_csv
from salesmart.sources.scratch import materialize

REFRESH_SUMMARY = T.StructType(
    [
        T.StructField("customers", T.LongType()),
        T.StructField("products", T.LongType()),
        T.StructField("orders", T.LongType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("ordering_customers", T.LongType()),
        T.StructField("avg_order_value", T.DoubleType()),
    ]
)


# Clean orders as a refresh stages them: with their landing position coded as one number.
STAGED_CLEAN_ORDERS = T.StructType(CLEAN_ORDERS.fields + [T.StructField("_position", T.DecimalType(38, 0))])


class KeyViolation(ValueError):
    """A load found duplicate, NULL or dangling keys and was not published."""


def star_figures(orders: DataFrame, customers: DataFrame, products: DataFrame) -> dict[str, dict]:
    """Row, key and money figures of the three star tables, computed in one job.

    Per table: ``rows``, ``keys`` (non-NULL primary keys) and
    ``distinct_keys``; for the orders also ``revenue`` and
    ``ordering_customers``. Under ``orphans``, ``rows`` counts order keys
    that point at no dimension member.
    """
    def figures(name: str, df: DataFrame, key: str, revenue, buyers) -> DataFrame:
        return df.agg(
            F.lit(name).alias("table"),
            F.count(F.lit(1)).alias("rows"),
            F.count(key).alias("keys"),
            F.count_distinct(key).alias("distinct_keys"),
            revenue.cast("decimal(38,4)").alias("revenue"),
            buyers.alias("ordering_customers"),
        )

    none = F.lit(None)
    parts = figures("dim_customer", customers, "customer_id", none, none.cast("long")).unionByName(
        figures("dim_product", products, "product_id", none, none.cast("long"))
    ).unionByName(
        figures("fact_orders", orders, "order_id", F.sum("revenue"), F.count_distinct("customer_id"))
    )
    orphans = dangling_keys(orders, "customer_id", customers).union(dangling_keys(orders, "product_id", products))
    dangling = orphans.agg(
        F.lit("orphans").alias("table"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
        F.lit(0).cast("long").alias("keys"),
        F.lit(0).cast("long").alias("distinct_keys"),
        none.cast("decimal(38,4)").alias("revenue"),
        none.cast("long").alias("ordering_customers"),
    )
    return {r["table"]: r.asDict() for r in parts.unionByName(dangling).collect()}


def check_keys(orders: DataFrame, customers: DataFrame, products: DataFrame) -> dict[str, dict]:
    """Raise :class:`KeyViolation` unless every primary key is unique and non-NULL and no order dangles.

    Returns the table figures of :func:`star_figures`, so a caller needs no
    second pass to count rows.
    """
    figures = star_figures(orders, customers, products)
    dangling = figures.pop("orphans")["rows"]
    for name, f in figures.items():
        if not f["rows"] == f["keys"] == f["distinct_keys"]:
            raise KeyViolation(f"{name}: duplicate or NULL primary keys")
    if dangling:
        raise KeyViolation(f"{dangling} order keys point at no dimension member")
    return figures


def refresh_summary(spark: SparkSession, figures: dict[str, dict]) -> DataFrame:
    """One row of headline counts from :func:`star_figures`."""
    orders = figures["fact_orders"]
    total = float(orders["revenue"]) if orders["revenue"] is not None else None
    row = (
        figures["dim_customer"]["rows"],
        figures["dim_product"]["rows"],
        orders["rows"],
        total,
        orders["ordering_customers"],
        total / orders["rows"] if orders["rows"] and total is not None else None,
    )
    return spark.createDataFrame([row], REFRESH_SUMMARY)


def full_refresh(
    spark: SparkSession,
    landed: DataFrame,
    location: str,
    snapshot_id: str | None = None,
    until: str | None = None,
) -> DataFrame | None:
    """Rebuild the whole star from landed rows and publish it as one new snapshot.

    Steps: stage clean orders, write both dimensions, write the fact, check
    primary and foreign keys, publish. Returns the summary row. Passing the
    ``snapshot_id`` of an interrupted run resumes it. ``until`` names a step
    (``clean_orders``, ``dim_customer``, ``dim_product`` or ``fact_orders``)
    after which a staged run stops unpublished and returns None; a later
    call with its snapshot id finishes it.
    """
    sid = snapshot_id or store.new_snapshot_id()
    folder = store.snapshot_folder(location, sid)
    paths = {name: [f"{folder}/{name}"] for name in ("dim_customer", "dim_product", "fact_orders")}
    clean_path = f"{folder}/_clean_orders"

    def step(name: str, path: str, build) -> bool:
        if snapshot_id is None or not store.table_written(spark, path):
            store.write_table(build(), path)
        return name == until

    def staged_clean() -> DataFrame:
        return clean_orders(with_position_code(landed), extra_columns=("_position",))

    if step("clean_orders", clean_path, staged_clean):
        return None
    clean = spark.read.schema(STAGED_CLEAN_ORDERS).parquet(clean_path)
    if step("dim_customer", paths["dim_customer"][0], lambda: build_customers(clean)):
        return None
    if step("dim_product", paths["dim_product"][0], lambda: build_products(clean)):
        return None
    customers = store.read_table(spark, paths, "dim_customer")
    products = store.read_table(spark, paths, "dim_product")
    if step("fact_orders", paths["fact_orders"][0], lambda: build_fact(clean, customers, products)):
        return None
    orders = store.read_table(spark, paths, "fact_orders")
    figures = check_keys(orders, customers, products)
    staged = clean.count()
    if figures["fact_orders"]["rows"] != staged:
        raise ValueError(f"snapshot {sid} holds {figures['fact_orders']['rows']} of {staged} clean orders")
    store.publish(spark, location, sid, paths)
    return refresh_summary(spark, figures)


def run_etl(spark: SparkSession, csv_path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Extract and transform: headed CSV files to (customers, products, orders), nothing written.

    Clean orders are checkpointed once because all three tables read them.
    """
    clean = materialize(clean_orders(with_position_code(read_raw_csv(spark, csv_path)), extra_columns=("_position",)))
    customers = materialize(build_customers(clean))
    products = materialize(build_products(clean))
    return customers, products, build_fact(clean, customers, products)


def refresh_from_csv(
    spark: SparkSession,
    landing: str,
    location: str,
    sample: tuple[DataFrame, DataFrame, int] | None = None,
    seed: int = 7,
    file_name: Column | None = None,
) -> DataFrame:
    """Full refresh from headed CSV files under ``landing``, whose quoted texts may hold line breaks.

    When ``landing`` holds no readable CSV rows and ``sample`` is given as
    (customer pool, product pool, row count), dirty sample rows are
    generated and written there first, so a new store can be stood up
    before the real feed arrives. ``file_name`` is that of
    :func:`~salesmart.sources.raw.read_raw_csv`.
    """
    def landed() -> DataFrame:
        return read_raw_csv(spark, landing, multi_line=True, file_name=file_name)

    try:
        empty = landed().isEmpty()
    except AnalysisException:
        empty = True
    if empty and sample is not None:
        customers, products, n = sample
        write_raw_csv(generate_sales(spark, n, customers, products, seed=seed), landing)
    return full_refresh(spark, landed(), location)


def resume_refresh(spark: SparkSession, landed: DataFrame, location: str) -> DataFrame:
    """Finish the newest interrupted refresh of ``location``, or run a new one if none is pending.

    The landed rows must be the ones the interrupted run was given. An
    interrupted append is never taken for a refresh: only a refresh stages
    all clean orders in its folder, as its first step.
    """
    pending = [
        run for run in store.pending_runs(spark, location)
        if store.table_written(spark, f"{store.snapshot_folder(location, run)}/_clean_orders")
    ]
    return full_refresh(spark, landed, location, snapshot_id=pending[-1] if pending else None)


def build_if_not_ready(spark: SparkSession, landed: DataFrame, location: str) -> DataFrame:
    """Run a full refresh only when the store is missing or empty.

    One row: ``was_ready`` (readiness before the call) and ``orders`` (row
    count of the stored order table afterwards). A ready store is not
    touched.
    """
    was_ready = store.is_ready(spark, location)
    if not was_ready:
        full_refresh(spark, landed, location)
    orders = store.read_star(spark, location)[0].count()
    schema = T.StructType([T.StructField("was_ready", T.BooleanType()), T.StructField("orders", T.LongType())])
    return spark.createDataFrame([(was_ready, orders)], schema)


def store_readiness(spark: SparkSession, location: str) -> DataFrame:
    """One row: whether the store at ``location`` is ready to serve reports."""
    schema = T.StructType([T.StructField("ready", T.BooleanType())])
    return spark.createDataFrame([(store.is_ready(spark, location),)], schema)


def report_bundle(
    spark: SparkSession, orders: DataFrame, customers: DataFrame, products: DataFrame, location: str
) -> DataFrame:
    """Compute the seven dashboard reports over one snapshot and save them together at ``location``.

    Readers (:func:`saved_reports`) see the reports saved before until all
    seven are written. Returns one row per report with the number of rows
    written, counted while writing.
    """
    sid = store.new_snapshot_id()
    counts, paths = [], {}
    for name, report in all_reports(orders, customers, products).items():
        paths[name] = [f"{store.snapshot_folder(location, sid)}/{name}"]
        written = Observation(name)
        store.write_table(report.observe(written, F.count(F.lit(1)).alias("rows")), paths[name][0])
        counts.append((name, written.get["rows"]))
    store.publish(spark, location, sid, paths)
    schema = T.StructType([T.StructField("report", T.StringType()), T.StructField("row_count", T.LongType())])
    ordered = sorted(counts, key=lambda c: REPORTS.index(c[0]))
    return spark.createDataFrame(ordered, schema)


def report_bundle_from_store(spark: SparkSession, location: str, reports_at: str) -> DataFrame:
    """:func:`report_bundle` over the newest published snapshot of a store."""
    orders, customers, products = store.read_star(spark, location)
    return report_bundle(spark, orders, customers, products, reports_at)


def saved_reports(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """The seven reports last saved at ``location``, by name, read back without computing anything."""
    paths = store.latest_snapshot(spark, location)
    if paths is None:
        raise FileNotFoundError(f"no saved reports at {location}")
    return {name: spark.read.parquet(*paths[name]) for name in REPORTS}


#: Text columns that name a row of each report.
_LABELS = {
    "monthly_revenue": ("month",), "revenue_growth": ("month",), "top_products": ("product_name", "category"),
    "revenue_by_region": ("region",), "revenue_by_category": ("category",), "top_customers": ("customer_name", "region"),
    "overview_metrics": (),
}


def dashboard_figures(spark: SparkSession, location: str) -> DataFrame:
    """The reports saved at ``location`` in tall form: report, label, detail, measure and value.

    One row per report row and numeric column; NULL numbers keep their row.
    """
    parts = []
    for name, report in saved_reports(spark, location).items():
        labels = [F.col(c) for c in _LABELS[name]] + [F.lit(None).cast("string")] * 2
        measures = [c for c in report.columns if c not in _LABELS[name]]
        each = F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in measures]))
        rows = report.select(F.lit(name).alias("report"), labels[0].alias("label"), labels[1].alias("detail"), each.alias("m"))
        parts.append(rows.select("report", "label", "detail", "m.measure", "m.value"))
    return reduce(DataFrame.unionByName, parts)


def refresh_dashboard(spark: SparkSession, landed: DataFrame, name: str, reports_at: str) -> DataFrame:
    """Rebuild the store called ``name``, save its reports at ``reports_at`` and return their figures from there."""
    location = store.named_location(spark, name)
    full_refresh(spark, landed, location)
    report_bundle_from_store(spark, location, reports_at)
    return dashboard_figures(spark, reports_at)


def _member_ids(
    new_rows: DataFrame, dim: DataFrame, key: tuple[str, ...], id_col: str
) -> tuple[DataFrame, DataFrame]:
    """Ids for the natural keys of ``new_rows``: existing members keep their smallest id,
    unmatched keys become new members numbered after the largest stored id in landing order.

    Returns (key to id lookup, new members).
    """
    existing = dim.groupBy(*key).agg(F.min(id_col).alias(id_col))
    seen = new_rows.groupBy(*key).agg(F.min("_position").alias("_position"))
    cond = None
    for c in key:
        part = seen[c].eqNullSafe(existing[c])
        cond = part if cond is None else cond & part
    unmatched = seen.join(existing, cond, "left_anti")
    start = (dim.agg(F.max(id_col)).first()[0] or 0) + 1
    fresh = number_rows(unmatched, [F.col("_position").asc()], id_col, start=start).select(id_col, *key)
    return existing.select(id_col, *key).unionByName(fresh), fresh


def incremental_append(spark: SparkSession, landed: DataFrame, location: str, target: str | None = None) -> DataFrame:
    """Merge newly landed rows into a store without renumbering members or touching stored orders.

    Clean orders whose id is already stored are skipped (the stored row
    wins). New members and new orders are written as new folders and a new
    snapshot is published that lists the stored folders plus the new ones,
    at ``target`` (default: the same store). Returns the appended orders.
    """
    target = target or location
    tables = store.latest_snapshot(spark, location)
    if tables is None:
        raise FileNotFoundError(f"no published star snapshot at {location}")
    orders = store.read_table(spark, tables, "fact_orders")
    sid = store.new_snapshot_id()
    staged = f"{store.snapshot_folder(target, sid)}/_new_orders"
    fresh_orders = clean_orders(with_position_code(store.without_withdrawn(landed, tables)), extra_columns=("_position",))
    store.write_table(fresh_orders.join(orders.select("order_id"), "order_id", "left_anti"), staged)
    return append_orders(spark, spark.read.schema(STAGED_CLEAN_ORDERS).parquet(staged), tables, target, sid)


def attach_members(orders: DataFrame, customers: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(orders as stored, new customers, new products) of clean orders with a ``_position`` that orders them.

    Stored members keep their ids; new ones continue the numbering by first position.
    """
    customer_lookup, new_customers = _member_ids(orders, customers, CUSTOMER_KEY, "customer_id")
    product_lookup, new_products = _member_ids(orders, products, PRODUCT_KEY, "product_id")
    with_ids = attach_key(attach_key(orders, customer_lookup, CUSTOMER_KEY, "customer_id"), product_lookup, PRODUCT_KEY, "product_id")
    return with_ids.select(*FACT_ORDERS.fieldNames()).to(FACT_ORDERS), new_customers.to(DIM_CUSTOMER), new_products.to(DIM_PRODUCT)


def append_orders(
    spark: SparkSession, new_orders: DataFrame, tables: dict[str, list[str]], target: str, snapshot_id: str
) -> DataFrame:
    """Publish a snapshot that holds ``tables`` and, in folders of their own, new orders and their new members.

    ``new_orders`` are clean orders not stored yet, with a ``_position`` that
    orders them. Stored members keep their ids; new ones continue the
    numbering by first position. Members and orders become visible together.
    Returns the appended orders.
    """
    customers = store.read_table(spark, tables, "dim_customer")
    products = store.read_table(spark, tables, "dim_product")
    folder = store.snapshot_folder(target, snapshot_id)
    with_ids, new_customers, new_products = attach_members(new_orders, customers, products)
    parts = {name: f"{folder}/{name}" for name in ("dim_customer", "dim_product", "fact_orders")}
    store.write_table(new_customers, parts["dim_customer"])
    store.write_table(new_products, parts["dim_product"])
    store.write_table(with_ids, parts["fact_orders"])
    merged = {**tables, **{name: [*tables[name], parts[name]] for name in parts}}
    store.publish(spark, target, snapshot_id, merged)
    return store.read_table(spark, {"fact_orders": [parts["fact_orders"]]}, "fact_orders")


def merge_duplicate_members(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Leave one member per natural key in both dimensions and point all orders at it.

    Of members with equal keys (NULL equal to NULL) the smallest id survives.
    Orders whose id is NULL or has no member stay as they are. The three
    tables are published as one snapshot at ``target`` (default: the same
    store). Returns the orders.
    """
    target = target or location
    orders, customers, products = store.read_star(spark, location)
    sid = store.new_snapshot_id()
    folder = store.snapshot_folder(target, sid)
    paths = {}
    for name, dim, key, schema in (
        ("dim_customer", customers, CUSTOMER_KEY, DIM_CUSTOMER), ("dim_product", products, PRODUCT_KEY, DIM_PRODUCT)
    ):
        id_col = schema.fieldNames()[0]
        paths[name] = [f"{folder}/{name}"]
        store.write_table(dim.groupBy(*key).agg(F.min(id_col).alias(id_col)).select(*schema.fieldNames()).to(schema), paths[name][0])
        members = attach_key(dim.withColumnRenamed(id_col, "old_id"), store.read_table(spark, paths, name), key, id_col)
        # Only members that go are looked up, so a store without duplicates joins its orders to nothing.
        moved = materialize(members.where(F.col("old_id") != F.col(id_col)).select(F.col("old_id").alias(id_col), F.col(id_col).alias("new_id")))
        orders = orders.join(broadcast_if_small(moved), id_col, "left").withColumn(id_col, F.coalesce("new_id", id_col)).drop("new_id")
    paths["fact_orders"] = [f"{folder}/fact_orders"]
    store.write_table(orders.select(*FACT_ORDERS.fieldNames()).to(FACT_ORDERS), paths["fact_orders"][0])
    store.publish(spark, target, sid, paths)
    return store.read_table(spark, paths, "fact_orders")


# Reference SQL (DuckDB dialect) for what these jobs return when run on the
# landed rows and store tables registered under their own names.

MERGE_DUPLICATE_MEMBERS_SQL = """WITH c AS (SELECT customer_id, min(customer_id) OVER (PARTITION BY customer_name, region) AS kept FROM dim_customer),
  p AS (SELECT product_id, min(product_id) OVER (PARTITION BY product_name, category, unit_price) AS kept FROM dim_product)
SELECT o.order_id, coalesce(c.kept, o.customer_id) AS customer_id, coalesce(p.kept, o.product_id) AS product_id,
       o.quantity, o.revenue, o.order_date
FROM fact_orders o LEFT JOIN c ON o.customer_id = c.customer_id LEFT JOIN p ON o.product_id = p.product_id"""

FULL_REFRESH_SQL = STAR_CTES + """SELECT (SELECT count(*) FROM customers) AS customers,
       (SELECT count(*) FROM products) AS products,
       count(*) AS orders, CAST(sum(revenue) AS DOUBLE) AS total_revenue,
       count(DISTINCT customer_id) AS ordering_customers,
       CAST(sum(revenue) AS DOUBLE) / nullif(count(*), 0) AS avg_order_value
FROM fact"""

STORE_READINESS_SQL = "SELECT count(*) > 0 AS ready FROM fact_orders"

BUILD_IF_NOT_READY_SQL = "SELECT count(*) > 0 AS was_ready, count(*) AS orders FROM fact_orders"

REPORT_BUNDLE_SQL = """SELECT 'monthly_revenue' AS report,
       (SELECT count(DISTINCT coalesce(strftime(order_date, '%Y-%m'), '')) FROM fact_orders) AS row_count
UNION ALL SELECT 'revenue_growth',
       (SELECT count(DISTINCT coalesce(strftime(order_date, '%Y-%m'), '')) FROM fact_orders)
UNION ALL SELECT 'top_products', least(10, (SELECT count(*) FROM (
       SELECT DISTINCT p.product_name, p.category FROM fact_orders o JOIN dim_product p USING (product_id))))
UNION ALL SELECT 'revenue_by_region', (SELECT count(*) FROM (
       SELECT DISTINCT c.region FROM fact_orders o JOIN dim_customer c USING (customer_id)))
UNION ALL SELECT 'revenue_by_category', (SELECT count(*) FROM (
       SELECT DISTINCT p.category FROM fact_orders o JOIN dim_product p USING (product_id)))
UNION ALL SELECT 'top_customers', least(10, (SELECT count(*) FROM (
       SELECT DISTINCT c.customer_name, c.region FROM fact_orders o JOIN dim_customer c USING (customer_id))))
UNION ALL SELECT 'overview_metrics', 1"""

REFRESH_ROW_COUNTS_SQL = STAR_CTES + """SELECT (SELECT count(*) FROM raw_order_rows) AS raw_rows,
       (SELECT count(*) FROM complete) AS complete_rows,
       (SELECT count(*) FROM clean) AS clean_orders,
       (SELECT count(*) FROM customers) AS customers,
       (SELECT count(*) FROM products) AS products,
       (SELECT count(*) FROM fact) AS fact_rows"""

EXPORT_RAW_CSV_SQL = "SELECT " + ", ".join(
    f"nullif({c}, '') AS {c}" for c in ("order_id", "order_date", "customer_name", "region", "product_name",
                                        "category", "unit_price", "quantity")
) + " FROM raw_order_rows"

_APPEND_MEMBERS = """existing_{d} AS (
    SELECT {keys}, min({id}) AS {id} FROM {table} GROUP BY {keys}),
  first_{d} AS (
    SELECT {keys}, src_file, src_line FROM (
      SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY src_file, src_line) AS k FROM new_orders)
    WHERE k = 1),
  fresh_{d} AS (
    SELECT {keys}, (SELECT coalesce(max({id}), 0) FROM {table})
                   + row_number() OVER (ORDER BY src_file, src_line) AS {id}
    FROM first_{d} f WHERE NOT EXISTS (
      SELECT 1 FROM existing_{d} e WHERE {match})),
  lookup_{d} AS (SELECT {keys}, {id} FROM existing_{d} UNION ALL SELECT {keys}, {id} FROM fresh_{d})"""


def _append_members(d: str, table: str, id_col: str, keys: tuple[str, ...]) -> str:
    match = " AND ".join(f"e.{k} IS NOT DISTINCT FROM f.{k}" for k in keys)
    return _APPEND_MEMBERS.format(d=d, table=table, id=id_col, keys=", ".join(keys), match=match)


INCREMENTAL_APPEND_SQL = CLEANING_CTES + f""",
  new_orders AS (SELECT * FROM clean WHERE order_id NOT IN (SELECT order_id FROM fact_orders)),
  {_append_members('c', 'dim_customer', 'customer_id', CUSTOMER_KEY)},
  {_append_members('p', 'dim_product', 'product_id', PRODUCT_KEY)}
SELECT n.order_id, c.customer_id, p.product_id, n.quantity, n.revenue, n.order_date
FROM new_orders n
JOIN lookup_c c ON n.customer_name IS NOT DISTINCT FROM c.customer_name AND n.region IS NOT DISTINCT FROM c.region
JOIN lookup_p p ON n.product_name IS NOT DISTINCT FROM p.product_name AND n.category IS NOT DISTINCT FROM p.category
               AND n.unit_price IS NOT DISTINCT FROM p.unit_price"""
