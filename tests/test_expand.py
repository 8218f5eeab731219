"""Repeating counted rows: exact copies, also for counts above one chunk."""

from pyspark.sql import functions as F

from salesmart.operators.expand import repeat_rows


def test_repeat_rows_small_and_large_counts(spark):
    df = spark.createDataFrame([("a", 1), ("b", 3), ("c", 0), ("d", 25)], "k string, n long")
    out = repeat_rows(df, "n", "i", chunk=4)
    got = sorted((r["k"], r["i"]) for r in out.collect())
    want = sorted([("a", 1)] + [("b", i) for i in range(1, 4)] + [("d", i) for i in range(1, 26)])
    assert got == want
    assert out.filter(F.col("k") == "d").select(F.spark_partition_id()).distinct().count() > 1
