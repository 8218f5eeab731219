"""Fixed schemas of the landed rows, the cleaned rows and the star tables.

Every table the library writes goes through one of these, so a change of
column type or order is caught at write time instead of by a later reader.
"""

from pyspark.sql import types as T

# The eight order fields as they arrive, all text.
ORDER_FIELDS = (
    "order_id",
    "order_date",
    "customer_name",
    "region",
    "product_name",
    "category",
    "unit_price",
    "quantity",
)

PRICE_TYPE = T.DecimalType(18, 4)
REVENUE_TYPE = T.DecimalType(28, 4)

RAW_ORDER_ROWS = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in ORDER_FIELDS]
    + [
        T.StructField("src_file", T.StringType(), True),
        T.StructField("src_line", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
)

# The order fields alone, as written to and read from CSV files.
RAW_CSV = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in ORDER_FIELDS]
)

CLEAN_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType(), True),
        T.StructField("order_date", T.DateType(), True),
        T.StructField("customer_name", T.StringType(), True),
        T.StructField("region", T.StringType(), True),
        T.StructField("product_name", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("unit_price", PRICE_TYPE, True),
        T.StructField("quantity", T.LongType(), True),
        T.StructField("revenue", REVENUE_TYPE, True),
        T.StructField("src_file", T.StringType(), True),
        T.StructField("src_line", T.LongType(), True),
    ]
)

DIM_CUSTOMER = T.StructType(
    [
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("customer_name", T.StringType(), True),
        T.StructField("region", T.StringType(), True),
    ]
)

DIM_PRODUCT = T.StructType(
    [
        T.StructField("product_id", T.LongType(), True),
        T.StructField("product_name", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("unit_price", PRICE_TYPE, True),
    ]
)

FACT_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType(), True),
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("product_id", T.LongType(), True),
        T.StructField("quantity", T.LongType(), True),
        T.StructField("revenue", REVENUE_TYPE, True),
        T.StructField("order_date", T.DateType(), True),
    ]
)

# Natural keys of the two dimensions, in column order.
CUSTOMER_KEY = ("customer_name", "region")
PRODUCT_KEY = ("product_name", "category", "unit_price")

# Star table names in a store and their schemas.
STAR_TABLES = {
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "fact_orders": FACT_ORDERS,
}

# Landed rows that cleaning leaves out, and why.
REJECTED_ROWS = T.StructType(
    [
        T.StructField("src_file", T.StringType()),
        T.StructField("src_line", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

# Every version of an order with the time it was current.
ORDER_HISTORY = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
        *[T.StructField(f.name, f.dataType) for f in CLEAN_ORDERS.fields[1:9]],
    ]
)
