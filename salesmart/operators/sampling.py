"""Repeatable sampling and duplicate injection.

``DataFrame.sample`` draws from a per-partition random stream, so its rows
change with the partitioning. Here every decision comes from a hash of the
seed and the row's own values, so the same seed picks the same rows however
the data is split.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNIT = float(1 << 53)


def row_uniform(columns: Sequence[str], seed: int, salt: str = "") -> Column:
    """A number in [0, 1) fixed by the seed, an optional salt and the values of ``columns``."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), *[F.col(c) for c in columns])
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(_UNIT)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by seed and row values."""
    return df.filter(row_uniform(df.columns, seed, "bernoulli") < F.lit(fraction))


def add_exact_duplicates(df: DataFrame, k: int, seed: int) -> DataFrame:
    """Every row once, plus one extra copy of ``min(k, n)`` distinct rows chosen by the seed.

    The chosen rows are the ``k`` with the smallest seeded hash (ties broken
    on the row values), found with a distributed top-k: each task keeps its
    own ``k`` best rows and only those are merged. Rows are taken to be
    distinct, as they are in a table with a primary key; identical input
    rows would share one pick.
    """
    rank = row_uniform(df.columns, seed, "duplicates")
    picked = df.orderBy(rank, *df.columns).limit(max(k, 0)).distinct()
    return df.unionByName(picked)
