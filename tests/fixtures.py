"""Small hand-made inputs shared by the tests. All names and values are made up for the tests."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from salesmart.schemas import RAW_ORDER_ROWS
from salesmart.sources.raw import landed_rows

# Eleven landed rows covering the cleaning edge cases: casing and padding of
# regions, a blank and a text quantity, conflicting repeats of an id, an
# impossible first date, a bad price, a missing id, a missing name and
# region, zero and negative quantities, a tie on customer spend.
EDGE_CSV = """order_id,order_date,customer_name,region,product_name,category,unit_price,quantity
1,2024-01-05,Ann,north,Pen,Office,10,2
2,2024-01-20,Bo,"  SOUTH ",Desk,Home,100,
2,2024-01-21,Bo,South,Desk,Home,100,9
3,2024-02-30,Cy,East,Pen,Office,10,1
3,2024-02-10,Cy,north-east,Pen,Office,12,2.9
4,2024-02-11,Ann,West,Lamp,Home,oops,1
,2024-02-12,Ann,North,Pen,Office,10,1
5,2024-04-01,Ann,West,Desk,Home,100,abc
6,2024-05-03,Di,,Pen,Office,10,0
7,2024-06-09,,East,Lamp,Home,25,-1
8,2024-06-10,Ann,NORTH,Lamp,Home,25,2
"""

EDGE_ROWS = [
    ("1", "2024-01-05", "Ann", "north", "Pen", "Office", "10", "2"),
    ("2", "2024-01-20", "Bo", "  SOUTH ", "Desk", "Home", "100", ""),
    ("2", "2024-01-21", "Bo", "South", "Desk", "Home", "100", "9"),
    ("3", "2024-02-30", "Cy", "East", "Pen", "Office", "10", "1"),
    ("3", "2024-02-10", "Cy", "north-east", "Pen", "Office", "12", "2.9"),
    ("4", "2024-02-11", "Ann", "West", "Lamp", "Home", "oops", "1"),
    ("", "2024-02-12", "Ann", "North", "Pen", "Office", "10", "1"),
    ("5", "2024-04-01", "Ann", "West", "Desk", "Home", "100", "abc"),
    ("6", "2024-05-03", "Di", "", "Pen", "Office", "10", "0"),
    ("7", "2024-06-09", "", "East", "Lamp", "Home", "25", "-1"),
    ("8", "2024-06-10", "Ann", "NORTH", "Lamp", "Home", "25", "2"),
]

LANDED_AT = datetime.datetime(2024, 7, 1, 6, 0, 0)


def edge_landed(spark: SparkSession, partitions: int = 1) -> DataFrame:
    """The eleven edge rows as landed rows of one file (header on line 1), tokens nulled."""
    rows = [r + ("edge.csv", i + 2, LANDED_AT) for i, r in enumerate(EDGE_ROWS)]
    return landed_rows(spark.createDataFrame(rows, RAW_ORDER_ROWS).repartition(partitions))
