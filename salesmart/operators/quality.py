"""Key checks for the star tables.

Parquet tables cannot enforce primary or foreign keys, so a load runs these
before it publishes and refuses to publish when either finds a row.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import broadcast_if_small
from salesmart.sources.scratch import materialize


def duplicate_keys(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Key values that are NULL or held by more than one row.

    ``tables`` maps a table name to (table, key column). One output row per
    table and offending key value: ``table_name, key_value, copies``.
    """
    parts = []
    for name, (df, key) in tables.items():
        counts = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("copies"))
        bad = counts.filter(F.col("key_value").isNull() | (F.col("copies") > 1))
        parts.append(bad.select(F.lit(name).alias("table_name"), F.col("key_value").cast("long"), "copies"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def dangling_keys(fact: DataFrame, key: str, dim: DataFrame) -> DataFrame:
    """Values of the foreign key ``key`` that no member of ``dim`` has, and how many fact ``rows`` hold each.

    Fact rows are counted per key inside each task before anything is
    shuffled, so a key on a third of all rows costs one row per task.
    """
    held = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return held.join(dim.select(key), key, "left_anti")


def orphan_keys(fact: DataFrame, references: Mapping[str, DataFrame], fact_key: str = "order_id") -> DataFrame:
    """Fact rows whose foreign key names no member of the referenced dimension.

    ``references`` maps a key column to the dimension that owns it. A NULL key
    is not an orphan. One row per (fact row, dangling key):
    ``order_id, key_column, key_value``. The dangling keys are found first,
    so the fact rows are not shuffled as long as those are few.
    """
    parts = []
    for key, dim in references.items():
        dangling = broadcast_if_small(materialize(dangling_keys(fact, key, dim).select(key)))
        rows = fact.select(fact_key, key).join(dangling, key)
        parts.append(rows.select(fact_key, F.lit(key).alias("key_column"), F.col(key).cast("long").alias("key_value")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
