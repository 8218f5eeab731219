"""Landed order rows: reading them from Parquet or CSV and writing them as CSV.

Every landed row carries its position, ``src_file`` then ``src_line``, which
defines landing order. Deduplication keeps the first row in that order, so
the position is captured at the scan, before anything can reorder rows.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from salesmart.functions.parse import MISSING_TOKENS, null_tokens
from salesmart.operators.joins import broadcast_if_small
from salesmart.schemas import ORDER_FIELDS, RAW_CSV, RAW_ORDER_ROWS

LANDING_ORDER = ("src_file", "src_line")


def landed_rows(df: DataFrame, tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Null the missing-value tokens in the eight order fields; other columns pass unchanged."""
    return df.select(
        *[null_tokens(F.col(c), tokens).alias(c) for c in ORDER_FIELDS],
        *[F.col(c) for c in df.columns if c not in ORDER_FIELDS],
    )


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """``df`` dealt round-robin over ``partitions`` tasks when its scan yields fewer splits.

    A few large Parquet row groups would otherwise leave the parsing stage
    that follows on a handful of tasks. The shuffle moves the raw rows
    before any expression runs, so the few scan tasks do no more than read.
    A scan of many files already has enough splits and passes through
    untouched, without a shuffle.
    """
    target = partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def read_raw_orders(spark: SparkSession, path: str, tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Landed rows from Parquet with the fixed all-text schema, tokens nulled.

    Replayed copies of a row are kept; one output row per stored row. An
    under-split scan is spread over the cluster first (see :func:`spread`).
    """
    return landed_rows(spread(spark.read.schema(RAW_ORDER_ROWS).parquet(path)), tokens)


def csv_headers(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The files under ``path`` by their header line.

    A header is the first line that holds ``order_id``. The scan tests lines
    as text and keeps one per file, so what reaches the driver is as small as
    the list of files. Files without such a line are left out.
    """
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("line"))
    found = lines.where(F.col("value").contains("order_id")).groupBy("file").agg(F.min(F.struct("line", "value")).alias("first"))
    files: dict[str, list[str]] = {}
    for row in found.select("file", "first.value").orderBy("file").collect():
        files.setdefault(row["value"].lstrip("\ufeff").rstrip("\r"), []).append(row["file"])
    return files


def read_raw_csv(
    spark: SparkSession,
    path: str,
    tokens: Sequence[str] = MISSING_TOKENS,
    multi_line: bool = False,
    file_name: Column | None = None,
) -> DataFrame:
    """Landed rows from headed CSV files, with their positions.

    Columns are bound by each file's own header, so files may order them as
    they like, have more, or lack some, which are then NULL. Files with equal
    headers are read together.
    ``src_file`` is the file name (or ``file_name``, an expression over
    ``_metadata``), ``received_at`` its modification time and ``src_line`` the
    record's line in the file (the header is line 1; blank lines are not
    counted). A file may be read in many splits: each split's first record is
    located from the counts of the splits before it, a table with one row per
    split that is broadcast after a size check, so the rows themselves are
    never shuffled. ``multi_line`` allows quoted line breaks but reads each
    file in one task.
    """
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("inferSchema", False)
        .option("enforceSchema", False)
        .option("mode", "PERMISSIVE")
    )
    name = F.col("_metadata.file_name") if file_name is None else file_name

    def located_rows(files: str | list[str]) -> DataFrame:
        raw = reader.csv(files)
        fields = [F.col(f"`{c}`") if c in raw.columns else F.lit(None).cast("string") for c in ORDER_FIELDS]
        scan = raw.select(
            *[f.alias(c) for f, c in zip(fields, ORDER_FIELDS)],
            name.alias("src_file"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.col("_metadata.file_modification_time").alias("received_at"),
            F.monotonically_increasing_id().alias("_seq"),
        )
        splits = scan.groupBy("_path", "_block").agg(F.min("_seq").alias("_first_seq"), F.count(F.lit(1)).alias("_rows"))
        before = W.partitionBy("_path").orderBy("_block").rowsBetween(W.unboundedPreceding, -1)
        splits = splits.select(
            "_path", "_block", "_first_seq", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")
        )
        located = scan.join(broadcast_if_small(splits), ["_path", "_block"])
        line = F.col("_before") + (F.col("_seq") - F.col("_first_seq")) + 2
        return located.select(*ORDER_FIELDS, "src_file", line.alias("src_line"), "received_at")

    groups = list(csv_headers(spark, path).values()) or [path]
    return landed_rows(reduce(DataFrame.unionByName, [located_rows(files) for files in groups]), tokens)


def write_raw_csv(df: DataFrame, path: str) -> None:
    """Write the eight order fields as headed UTF-8 CSV files, replacing ``path``.

    Values holding commas, quotes or line breaks are quoted and inner quotes
    doubled. Leading and trailing white space is kept (Spark's CSV writer
    trims it by default). NULL and the empty string are both written as an
    empty field.
    """
    (
        df.select(*ORDER_FIELDS)
        .write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .csv(path)
    )


def read_back_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read files written by :func:`write_raw_csv` with the all-text schema, values exactly as written."""
    return (
        spark.read.schema(RAW_CSV)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("enforceSchema", False)
        .csv(path)
    )
