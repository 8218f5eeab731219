"""Expanding counted rows back into one row per copy, without a hot task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Copies one task emits for a single counted row before the rest are split off.
CHUNK = 100_000


def repeat_rows(df: DataFrame, count_col: str, index_col: str, chunk: int = CHUNK) -> DataFrame:
    """Each row repeated ``count_col`` times, numbered 1..count in ``index_col`` (no row for 0 or NULL).

    Rows with at most ``chunk`` copies expand where they are. A row with
    more is first cut into chunk rows, which are dealt round-robin over the
    cluster (only those few rows move) and expanded there, so a group of
    copies holding a large share of the data is emitted by many tasks.
    """
    count = F.col(count_col)
    small = df.filter((count >= 1) & (count <= chunk)).select(
        "*", F.explode(F.sequence(F.lit(1), count)).alias(index_col)
    )
    big = df.filter(count > chunk)
    parts = big.select("*", F.explode(F.sequence(F.lit(0), F.floor((count - 1) / chunk))).alias("_chunk"))
    dealt = parts.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    first = F.col("_chunk") * chunk + 1
    last = F.least(count, (F.col("_chunk") + 1) * chunk)
    expanded = dealt.select(*df.columns, F.explode(F.sequence(first, last)).alias(index_col))
    return small.unionByName(expanded)
