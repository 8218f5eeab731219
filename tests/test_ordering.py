"""Distributed ordered numbering and running sums equal their single-task window forms."""

import pytest
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from salesmart.operators.ordering import number_rows, running_sum_in_order, with_position_code


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_number_rows_matches_row_number(spark, partitions):
    df = spark.range(0, 2000).select(
        (F.col("id") * 7919 % 2000).alias("k"), (F.col("id") % 13).alias("v")
    ).repartition(5)
    got = {r["k"]: r["n"] for r in number_rows(df, ["k"], "n", start=10, partitions=partitions).collect()}
    assert sorted(got.values()) == list(range(10, 2010))
    assert all(got[k] == k + 10 for k in got)


def test_number_rows_on_empty_input(spark):
    df = spark.range(0).select(F.col("id").alias("k"))
    assert number_rows(df, ["k"], "n").collect() == []


@pytest.mark.parametrize("partitions", [1, 4])
def test_running_sum_matches_window(spark, partitions):
    df = spark.range(0, 500).select(
        F.col("id").alias("k"), F.when(F.col("id") % 11 == 0, None).otherwise(F.col("id") % 17).alias("v")
    ).repartition(3)
    got = running_sum_in_order(df, [F.col("k").desc()], "v", "run", "pos", partitions=partitions)
    w = W.orderBy(F.col("k").desc()).rowsBetween(W.unboundedPreceding, W.currentRow)
    want = df.select("k", F.row_number().over(W.orderBy(F.col("k").desc())).alias("pos"),
                     F.sum(F.coalesce("v", F.lit(0))).over(w).alias("run"))
    assert sorted(map(tuple, got.select("k", "pos", "run").collect())) == sorted(map(tuple, want.collect()))


def test_position_code_orders_lines_of_any_number(spark):
    rows = [("a", 2**32 + 5), ("b", 1), ("a", 1), ("b", 2**62), ("c", 0)]
    coded = with_position_code(spark.createDataFrame(rows, "src_file string, src_line long"))
    got = [(r["src_file"], r["src_line"]) for r in coded.orderBy("_position").collect()]
    assert got == sorted(rows)
