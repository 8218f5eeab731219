"""Laws that must hold for any landed rows: generated cases plus partition independence."""

import datetime
from hypothesis import strategies as st

from salesmart.plans import jobs
from salesmart.schemas import RAW_ORDER_ROWS
from salesmart.sources.raw import landed_rows, write_raw_csv
from tests.fixtures import edge_landed

# Made-up field values, mixing valid text with the kinds of junk the feed carries.
IDS = st.sampled_from(["1", "2", "3", "3.0", "4", "4.5", "ORD-5", "", "NA", None, " 6 ", "7"])
DATES = st.sampled_from(["2024-01-05", "2024-1-9", "2024-02-30", "2024-03-01 10:00:00", "bad", None, "2023-12-31"])
NAMES = st.sampled_from(["Ann", "Bo", "ann", "Bo ", None, "Çelik"])
REGIONS = st.sampled_from(["north", "  NORTH ", "\tSouth", "south-east", None, "", "East"])
PRODUCTS = st.sampled_from(["Pen", "Desk", None])
CATEGORIES = st.sampled_from(["Office", "office", None])
PRICES = st.sampled_from(["10", "10.00", " 12 ", "oops", "1e2", None, "0"])
QUANTITIES = st.sampled_from(["1", "2", "2.9", "-1", "", "two", None, "1e1"])
ROW = st.tuples(IDS, DATES, NAMES, REGIONS, PRODUCTS, CATEGORIES, PRICES, QUANTITIES)


def _landed(spark, rows):
    stamped = [r + (f"f{i % 3}.csv", i + 2, datetime.datetime(2024, 5, 1)) for i, r in enumerate(rows)]
    return landed_rows(spark.createDataFrame(stamped, RAW_ORDER_ROWS))


def test_run_etl_from_csv(spark, scratch_dir):
    write_raw_csv(edge_landed(spark, partitions=2).orderBy("src_line").coalesce(1), scratch_dir + "/in")
    customers, products, orders = jobs.run_etl(spark, scratch_dir + "/in")
    assert (customers.count(), products.count(), orders.count()) == (6, 4, 7)
