"""Order-dependent operators that stay distributed.

A global ``row_number()`` or running sum (a window with no partition clause)
moves every row into a single task. These operators get the same result with
a range shuffle instead: rows are split into balanced, ordered ranges, each
range is numbered or summed locally, and a small table of per-range offsets
(one row per range, so its size is bounded by the partition count) is
broadcast back. The ranged rows are materialised first so that the offsets
and the rows always come from the same split, even if tasks are retried.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from salesmart.operators.joins import broadcast_if_small
from salesmart.sources.scratch import materialize

#: Type of the code that :func:`with_position_code` adds.
POSITION_TYPE = "decimal(38,0)"

_PART = "_range_part"
_LOCAL = "_range_row"


def _ranged(df: DataFrame, order: Sequence[Column | str], partitions: int | None) -> DataFrame:
    """Rows split into ordered ranges, sorted inside each, tagged with range and local row number.

    Without an explicit ``partitions`` adaptive execution sizes the ranges
    to the data; it only ever merges neighbouring ranges, so order holds.
    """
    split = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ranged = split.sortWithinPartitions(*order)
    part = F.spark_partition_id()
    # monotonically_increasing_id() holds the partition id in its upper 31
    # bits and the row's position inside the partition in the lower 33.
    local = F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)
    return materialize(ranged.select("*", part.alias(_PART), local.alias(_LOCAL)))


def _offsets(tagged: DataFrame, value: Column, name: str) -> DataFrame:
    """Per range, the total of ``value`` over all earlier ranges (one row per range)."""
    before = W.orderBy(_PART).rowsBetween(W.unboundedPreceding, -1)
    sizes = tagged.groupBy(_PART).agg(F.sum(value).alias("_size"))
    return sizes.select(_PART, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias(name))


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    id_col: str,
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` numbering the rows ``start, start + 1, ...`` without gaps in ``order``.

    ``order`` must be a total order (no two rows equal on it) for the ids to
    be repeatable. Equivalent to ``row_number() OVER (ORDER BY order)`` plus
    ``start - 1``, without funnelling all rows through one task.
    """
    tagged = _ranged(df, order, partitions)
    offsets = _offsets(tagged, F.lit(1).cast("long"), "_offset")
    numbered = tagged.join(F.broadcast(offsets), _PART)
    ident = F.lit(start).cast("long") + F.col("_offset") + F.col(_LOCAL)
    return numbered.select(*df.columns, ident.alias(id_col))


def running_sum_in_order(
    df: DataFrame,
    order: Sequence[Column | str],
    value_col: str,
    sum_col: str,
    position_col: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add the 1-based position in ``order`` and the running sum of ``value_col`` down it.

    The distributed form of ``row_number()`` and
    ``SUM(value) OVER (ORDER BY order ROWS UNBOUNDED PRECEDING)``. Inside a
    range the running sum is a window partitioned by the range, so no window
    ever holds more than one range of rows.
    """
    tagged = _ranged(df, order, partitions)
    value = F.coalesce(F.col(value_col), F.lit(0))
    offsets = _offsets(tagged.withColumn("_one", F.lit(1).cast("long")), F.col("_one"), "_offset").join(
        _offsets(tagged, value, "_sum_offset"), _PART
    )
    inside = W.partitionBy(_PART).orderBy(_LOCAL).rowsBetween(W.unboundedPreceding, W.currentRow)
    local_sum = F.sum(value).over(inside)
    with_local = tagged.select("*", local_sum.alias("_local_sum"))
    joined = with_local.join(F.broadcast(offsets), _PART)
    return joined.select(
        *df.columns,
        (F.col("_offset") + F.col(_LOCAL) + 1).alias(position_col),
        (F.col("_sum_offset") + F.col("_local_sum")).alias(sum_col),
    )


def with_position_code(
    df: DataFrame, file_col: str = "src_file", line_col: str = "src_line", code_col: str = "_position"
) -> DataFrame:
    """Add one whole number that orders rows like (``file_col``, ``line_col``).

    The distinct file names (one row per file) are numbered in order and
    joined back, broadcast after a size check; the code is the file's rank
    times 10^19 plus the line, which no 64-bit line number can reach. A single
    key lets a per-group minimum run as a hash aggregate and a global
    numbering range-partition on one number, where a (text, number) pair
    would force sorting every row.
    """
    files = df.select(F.col(file_col).alias("_code_file")).distinct()
    ranked = broadcast_if_small(number_rows(files, [F.col("_code_file").asc()], "_file_rank", start=0))
    joined = df.join(ranked, df[file_col].eqNullSafe(ranked["_code_file"]))
    code = F.col("_file_rank").cast("decimal(18,0)") * F.lit(Decimal(10**19)) + F.col(line_col).cast("decimal(19,0)")
    return joined.select(*df.columns, code.cast(POSITION_TYPE).alias(code_col))
