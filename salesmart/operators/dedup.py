"""Keeping the first row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

_RN = "_first_rank"


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep, per value of ``keys``, the first row in ``order``; later rows are dropped even if they differ.

    Written as ``row_number() = 1`` so that Spark plans a partial
    WindowGroupLimit before the shuffle: each map task forwards at most one
    row per key, which keeps a hot key from flooding one reducer.
    """
    w = W.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).filter(F.col(_RN) == 1).drop(_RN)
