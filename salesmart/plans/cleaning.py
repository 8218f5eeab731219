"""Cleaning landed order rows into one valid row per order, and auditing what was left out.

Rules, applied to rows whose missing-value tokens are already NULL:

* ``order_id`` must be a decimal number with a whole BIGINT value.
* ``order_date`` must read as ``yyyy-M-d`` or ``yyyy-M-d HH:mm:ss``, with or
  without fractional seconds, and name a real calendar date; the time of day
  is dropped.
* ``unit_price`` is a decimal number (padding and exponent allowed), kept as
  DECIMAL(18,4).
* ``quantity`` parses like the price and truncates toward zero; missing or
  invalid text becomes 1.
* ``region`` is stripped of outer white space and title-cased per run of
  letters. Names and categories are left as they came.

Rows lacking a valid id, date or price are dropped, then the first remaining
row per ``order_id`` in landing order (``src_file``, then ``src_line``) is
kept, even when later rows carry other values. ``revenue`` is the exact
DECIMAL product of price and quantity.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.parse import (
    MISSING_TOKENS,
    parse_date,
    parse_decimal,
    parse_quantity,
    parse_whole_number,
    utc_date,
)
from salesmart.functions.text import standardise_region
from salesmart.operators.dedup import keep_first
from salesmart.operators.expand import repeat_rows
from salesmart.operators.ordering import with_position_code
from salesmart.schemas import ORDER_FIELDS, REVENUE_TYPE
from salesmart.sources.raw import LANDING_ORDER
from salesmart.sources.scratch import materialize

CLEAN_COLUMNS = (
    "order_id",
    "order_date",
    "customer_name",
    "region",
    "product_name",
    "category",
    "unit_price",
    "quantity",
    "revenue",
    "src_file",
    "src_line",
)

# Why a landed row did not become a clean order, in the order they are tested.
MISSING_ORDER_ID = "missing_order_id"
MISSING_ORDER_DATE = "missing_order_date"
MISSING_UNIT_PRICE = "missing_unit_price"
DUPLICATE_ORDER = "duplicate_order"


def revenue_of(price: Column, quantity: Column) -> Column:
    """Exact price times quantity as DECIMAL(28,4); NULL only on overflow."""
    return (price * quantity.cast("decimal(19,0)")).try_cast(REVENUE_TYPE)


def parse_orders(landed: DataFrame) -> DataFrame:
    """Typed order fields for every landed row, before any filtering.

    Keeps the raw id text as ``raw_order_id`` and every column that is not an
    order field (position, arrival time) unchanged.
    """
    extra = [c for c in landed.columns if c not in ORDER_FIELDS]
    return landed.select(
        parse_whole_number(F.col("order_id")).alias("order_id"),
        parse_date(F.col("order_date")).alias("order_date"),
        F.col("customer_name"),
        standardise_region(F.col("region")).alias("region"),
        F.col("product_name"),
        F.col("category"),
        parse_decimal(F.col("unit_price")).alias("unit_price"),
        parse_quantity(F.col("quantity")).alias("quantity"),
        F.col("order_id").alias("raw_order_id"),
        *extra,
    )


def is_complete() -> Column:
    """True for a parsed row holding a valid id, date and price."""
    return F.col("order_id").isNotNull() & F.col("order_date").isNotNull() & F.col("unit_price").isNotNull()


def complete_orders(parsed: DataFrame) -> DataFrame:
    """Parsed rows holding a valid id, date and price."""
    return parsed.filter(is_complete())


def first_complete(parsed: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """Per order id, the first complete row in ``order``.

    Complete rows sort ahead of incomplete ones inside each id, and the
    completeness test is applied after the window. Testing first would let
    Spark push the test below the shuffle and parse every field twice.
    """
    flagged = parsed.withColumn("_complete", is_complete())
    first = keep_first(flagged, ["order_id"], [F.col("_complete").desc(), *order])
    return first.filter(F.col("_complete")).drop("_complete")


def landing_order(landed: DataFrame) -> tuple[str, ...]:
    """Columns giving landing order: the coded position when present, else file and line."""
    return ("_position",) if "_position" in landed.columns else LANDING_ORDER


def clean_orders(landed: DataFrame, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """One clean row per order id: the first complete row in landing order, with revenue.

    ``extra_columns`` names further landed columns to carry along, such as
    ``received_at`` or the coded ``_position``.
    """
    first = first_complete(parse_orders(landed), landing_order(landed))
    out = first.withColumn("revenue", revenue_of(F.col("unit_price"), F.col("quantity")))
    return out.select(*CLEAN_COLUMNS, *extra_columns)


def parsed_fields(landed: DataFrame) -> DataFrame:
    """Each landed row's position with its parsed id, date, price and quantity (no filtering)."""
    parsed = parse_orders(landed)
    return parsed.select("src_file", "src_line", "order_id", "order_date", "unit_price", "quantity")


def region_spellings(landed: DataFrame) -> DataFrame:
    """Every distinct raw region text (NULL included) with its standard form and row count."""
    counts = landed.groupBy(F.col("region").alias("raw_region")).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.select("raw_region", standardise_region(F.col("raw_region")).alias("region"), "row_count")


def _missing_reason() -> Column:
    return (
        F.when(F.col("order_id").isNull(), F.lit(MISSING_ORDER_ID))
        .when(F.col("order_date").isNull(), F.lit(MISSING_ORDER_DATE))
        .when(F.col("unit_price").isNull(), F.lit(MISSING_UNIT_PRICE))
    )


def row_fates(landed: DataFrame) -> DataFrame:
    """For every landed row, whether cleaning keeps it and why not.

    One row per landed row (replayed copies included):
    ``src_file, src_line, order_id`` (raw text), ``received_at`` and
    ``reason``, NULL for the kept row. Rows are first collapsed per position
    (a replay is an exact copy, so every column is a grouping key and the
    aggregate combines map-side), and that table is checkpointed once. The
    kept position per order id is a map-side combined minimum over it,
    joined back by id; rows without an id never enter that join. Of the
    copies at the kept position one is kept and the rest are duplicates.
    """
    parsed = parse_orders(with_position_code(landed)).withColumn("reason", _missing_reason())
    positions = materialize(
        parsed.groupBy("order_id", "src_file", "src_line", "_position", "raw_order_id", "received_at", "reason").agg(
            F.count(F.lit(1)).alias("copies")
        )
    )
    with_id = positions.filter(F.col("order_id").isNotNull())
    kept = (
        with_id.filter(F.col("reason").isNull())
        .groupBy("order_id")
        .agg(F.min("_position").alias("_kept"))
    )
    marked = with_id.join(kept, "order_id", "left").withColumn(
        "_is_kept", F.col("reason").isNull() & (F.col("_position") == F.col("_kept"))
    )
    without_id = positions.filter(F.col("order_id").isNull()).withColumn("_is_kept", F.lit(False))
    both = marked.drop("_kept", "_position").unionByName(without_id.drop("_position"))
    # One output row per copy: the first copy at the kept position is kept.
    copies = repeat_rows(
        both.select("src_file", "src_line", F.col("raw_order_id").alias("order_id"), "received_at", "reason",
                    "_is_kept", "copies"),
        "copies",
        "_copy",
    )
    return copies.select(
        "src_file",
        "src_line",
        "order_id",
        "received_at",
        F.when(F.col("_is_kept") & (F.col("_copy") == 1), F.lit(None).cast("string"))
        .otherwise(F.coalesce(F.col("reason"), F.lit(DUPLICATE_ORDER)))
        .alias("reason"),
    )


def rejected_rows(landed: DataFrame) -> DataFrame:
    """Every landed row that does not become a clean order, with the first reason that applies."""
    fates = row_fates(landed)
    return fates.filter(F.col("reason").isNotNull()).select("src_file", "src_line", "order_id", "reason")


def conflicting_versions(landed: DataFrame) -> DataFrame:
    """Order ids whose complete rows hold at least two distinct versions.

    A version is the parsed tuple of every field but the id (NULL equal to
    NULL). Also gives the count of complete rows and the position of the
    row cleaning keeps. Exact repeats collapse map-side before the shuffle.
    """
    valid = complete_orders(parse_orders(with_position_code(landed)))
    version = F.struct("order_date", "customer_name", "region", "product_name", "category", "unit_price", "quantity")
    per_version = valid.groupBy("order_id", version.alias("_version")).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_position").alias("_first")
    )
    per_order = per_version.groupBy("order_id").agg(
        F.sum("_rows").alias("valid_rows"),
        F.count(F.lit(1)).alias("versions"),
        F.min("_first").alias("_kept"),
    )
    conflicts = per_order.filter(F.col("versions") >= 2)
    kept_rows = valid.select("order_id", F.col("_position").alias("_kept"), "src_file", "src_line")
    return conflicts.join(kept_rows, ["order_id", "_kept"]).dropDuplicates(["order_id"]).select(
        "order_id",
        F.col("valid_rows").cast("long"),
        F.col("versions").cast("long"),
        F.col("src_file").alias("kept_file"),
        F.col("src_line").alias("kept_line"),
    )


def field_profile(landed: DataFrame) -> DataFrame:
    """Per order field: total rows, missing values, unparseable values and distinct values.

    The eight fields are unpivoted into (field, value) pairs and collapsed
    per distinct value map-side, so the shuffle carries distinct values, not
    rows.
    """
    checks = {
        "order_id": parse_whole_number,
        "order_date": parse_date,
        "unit_price": parse_decimal,
        "quantity": lambda c: parse_quantity(c, default=None),
    }
    pairs = []
    for name in ORDER_FIELDS:
        value = F.col(name)
        bad = value.isNotNull() & checks[name](value).isNull() if name in checks else F.lit(False)
        pairs.append(F.struct(F.lit(name).alias("field"), value.alias("value"), bad.alias("bad")))
    long = landed.select(F.explode(F.array(*pairs)).alias("_p")).select("_p.*")
    per_value = long.groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"), F.max("bad").alias("bad"))
    profile = per_value.groupBy("field").agg(
        F.sum("n").cast("long").alias("total"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("missing"),
        F.coalesce(F.sum(F.when(F.col("bad"), F.col("n"))), F.lit(0)).cast("long").alias("unparseable"),
        F.count("value").cast("long").alias("distinct_values"),
    )
    fields = landed.sparkSession.createDataFrame([(name,) for name in ORDER_FIELDS], "field string")
    return fields.join(profile, "field", "left").fillna(0)


def late_orders(landed: DataFrame, days: int = 30) -> DataFrame:
    """Clean orders whose kept row landed (by the date in UTC) more than ``days`` whole days after the order date."""
    clean = clean_orders(landed, extra_columns=("received_at",))
    lateness = F.datediff(utc_date(F.col("received_at")), F.col("order_date"))
    return clean.select("order_id", "order_date", "received_at", lateness.alias("lateness_days")).filter(
        F.col("lateness_days") > days
    )


def file_summary(landed: DataFrame) -> DataFrame:
    """Per landed file: arrival time, rows, rows kept, and rows rejected as incomplete or duplicate."""
    fates = row_fates(landed)
    return fates.groupBy("src_file").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("raw_rows"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("kept"),
        F.count(F.when(F.col("reason").startswith("missing_"), 1)).alias("incomplete"),
        F.count(F.when(F.col("reason") == DUPLICATE_ORDER, 1)).alias("duplicate"),
    )


# Reference SQL (DuckDB dialect) stating what the cleaning jobs return, over
# the landed table registered as ``raw_order_rows``. The CTEs build on each
# other: landed (tokens nulled), parsed (typed fields), complete, clean.

TOKEN_LIST = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_SPACE = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def sql_strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def _sql_title(expr: str) -> str:
    runs = f"regexp_extract_all({sql_strip(expr)}, '(\\pL+|\\PL+)', 1)"
    titled = (
        f"list_transform({runs}, lambda p: CASE WHEN regexp_matches(p, '^\\pL') "
        "THEN upper(p[1]) || lower(p[2:]) ELSE p END)"
    )
    return f"CASE WHEN {expr} IS NULL THEN NULL ELSE array_to_string({titled}, '') END"


def _sql_whole(expr: str) -> str:
    num = f"TRY_CAST({sql_strip(expr)} AS DECIMAL(38,18))"
    return f"CASE WHEN {num} = floor({num}) THEN TRY_CAST({num} AS BIGINT) END"


def _sql_date(expr: str) -> str:
    day = "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
    return (
        f"CASE WHEN regexp_full_match({expr}, '{day}') THEN CAST(TRY_STRPTIME({expr}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({expr}, '{day} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]{{1,9}})?') "
        f"THEN CAST(TRY_STRPTIME(split_part({expr}, '.', 1), '%Y-%m-%d %H:%M:%S') AS DATE) END"
    )


def _sql_price(expr: str) -> str:
    return f"TRY_CAST({sql_strip(expr)} AS DECIMAL(18,4))"


def _sql_quantity(expr: str) -> str:
    return f"TRY_CAST(trunc(TRY_CAST({sql_strip(expr)} AS DECIMAL(38,18))) AS BIGINT)"


LANDED_SQL = (
    "landed AS (SELECT "
    + ", ".join(f"CASE WHEN {c} IN ({TOKEN_LIST}) THEN NULL ELSE {c} END AS {c}" for c in ORDER_FIELDS)
    + ", src_file, src_line, received_at FROM raw_order_rows)"
)

PARSED_SQL = f"""parsed AS (SELECT
    {_sql_whole('order_id')} AS order_id,
    {_sql_date('order_date')} AS order_date,
    customer_name,
    {_sql_title('region')} AS region,
    product_name,
    category,
    {_sql_price('unit_price')} AS unit_price,
    coalesce({_sql_quantity('quantity')}, 1) AS quantity,
    order_id AS raw_order_id,
    src_file, src_line, received_at
  FROM landed)"""

CLEAN_SQL = """complete AS (
    SELECT * FROM parsed WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND unit_price IS NOT NULL),
  ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY src_file, src_line) AS rn FROM complete),
  clean AS (
    SELECT order_id, order_date, customer_name, region, product_name, category, unit_price, quantity,
           CAST(unit_price * quantity AS DECIMAL(28,4)) AS revenue, src_file, src_line, received_at
    FROM ranked WHERE rn = 1)"""

CLEANING_CTES = f"WITH {LANDED_SQL},\n  {PARSED_SQL},\n  {CLEAN_SQL}\n"

READ_RAW_ORDERS_SQL = f"WITH {LANDED_SQL} SELECT * FROM landed"

CLEAN_ORDERS_SQL = CLEANING_CTES + """SELECT order_id, order_date, customer_name, region, product_name, category,
       unit_price, quantity, revenue, src_file, src_line FROM clean"""

PARSE_ORDER_FIELDS_SQL = CLEANING_CTES + """SELECT src_file, src_line, order_id, order_date, unit_price, quantity
FROM parsed"""

STANDARDISE_REGION_SQL = f"""WITH {LANDED_SQL}
SELECT region AS raw_region, {_sql_title('region')} AS region, count(*) AS row_count
FROM landed GROUP BY region"""

ROW_FATES_SQL = """fates AS (
    SELECT src_file, src_line, raw_order_id AS order_id, received_at,
           CASE WHEN order_id IS NULL THEN 'missing_order_id'
                WHEN order_date IS NULL THEN 'missing_order_date'
                WHEN unit_price IS NULL THEN 'missing_unit_price' END AS reason
    FROM parsed WHERE order_id IS NULL OR order_date IS NULL OR unit_price IS NULL
    UNION ALL
    SELECT src_file, src_line, raw_order_id, received_at,
           CASE WHEN rn = 1 THEN NULL ELSE 'duplicate_order' END
    FROM ranked)"""

REJECTED_RAW_ROWS_SQL = CLEANING_CTES + f""",
  {ROW_FATES_SQL}
SELECT src_file, src_line, order_id, reason FROM fates WHERE reason IS NOT NULL"""

CONFLICTING_ORDER_VERSIONS_SQL = CLEANING_CTES + """
SELECT order_id, count(*) AS valid_rows,
       count(DISTINCT (order_date, customer_name, region, product_name, category, unit_price, quantity)) AS versions,
       arg_min(src_file, (src_file, src_line)) AS kept_file,
       arg_min(src_line, (src_file, src_line)) AS kept_line
FROM complete GROUP BY order_id
HAVING count(DISTINCT (order_date, customer_name, region, product_name, category, unit_price, quantity)) >= 2"""


def _profile_sql(field: str, parse: str | None) -> str:
    bad = f"count(*) FILTER (WHERE {field} IS NOT NULL AND ({parse}) IS NULL)" if parse else "0"
    return (
        f"SELECT '{field}' AS field, count(*) AS total, count(*) FILTER (WHERE {field} IS NULL) AS missing, "
        f"{bad} AS unparseable, count(DISTINCT {field}) AS distinct_values FROM landed"
    )


_PROFILE_PARSERS = {
    "order_id": _sql_whole("order_id"),
    "order_date": _sql_date("order_date"),
    "unit_price": _sql_price("unit_price"),
    "quantity": _sql_quantity("quantity"),
}

RAW_FIELD_PROFILE_SQL = f"WITH {LANDED_SQL}\n" + "\nUNION ALL\n".join(
    _profile_sql(f, _PROFILE_PARSERS.get(f)) for f in ORDER_FIELDS
)

LATE_ARRIVING_ORDERS_SQL = CLEANING_CTES + """
SELECT order_id, order_date, received_at,
       CAST(date_diff('day', order_date, CAST(received_at AS DATE)) AS INTEGER) AS lateness_days
FROM clean WHERE date_diff('day', order_date, CAST(received_at AS DATE)) > 30"""

FILE_INGEST_SUMMARY_SQL = CLEANING_CTES + f""",
  {ROW_FATES_SQL}
SELECT src_file, min(received_at) AS received_at, count(*) AS raw_rows,
       count(*) FILTER (WHERE reason IS NULL) AS kept,
       count(*) FILTER (WHERE reason LIKE 'missing_%') AS incomplete,
       count(*) FILTER (WHERE reason = 'duplicate_order') AS duplicate
FROM fates GROUP BY src_file"""
