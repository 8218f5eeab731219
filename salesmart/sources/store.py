"""The star store: three Parquet tables published together as one snapshot.

Layout under a store location::

    <location>/_snapshots/<snapshot_id>/<table>/   Parquet files of one snapshot
    <location>/_manifest/                          one JSON row per published snapshot

A snapshot becomes visible only when its manifest row is written, which
happens after all three tables are written and their keys checked. Readers
take the newest manifest row, so a failed or interrupted load leaves the
previous snapshot in place, and nobody ever reads a mix of old and new
tables. A manifest row lists, per table, the Parquet folders that make it
up, so an append publishes a new snapshot that reuses the old folders and
adds one new folder per table instead of copying anything.

A location that holds the tables directly (``<location>/fact_orders.parquet``
and so on, as an earlier build left them) is read as a single published
snapshot.
"""

import datetime
import json
import re
import uuid
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.errors.exceptions.captured import CapturedException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.schemas import STAR_TABLES

MANIFEST = "_manifest"
SNAPSHOTS = "_snapshots"
#: Entry of a snapshot that names landed files taken back out of the store.
WITHDRAWN = "withdrawn_files"

_MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.StringType()),
        T.StructField("published_at", T.StringType()),
        T.StructField("tables", T.StringType()),
    ]
)


def _now() -> str:
    return datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def new_snapshot_id() -> str:
    """A fresh snapshot id; ids sort in creation order."""
    return f"{datetime.datetime.now(datetime.timezone.utc).strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"


def named_location(spark: SparkSession, name: str) -> str:
    """Where the store called ``name`` lies, the same in every session with the same settings.

    Stores lie in the folder that ``salesmart.stores`` names, or else beside
    Spark's own tables.
    """
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", name):
        raise ValueError(f"a store's name has letters, digits, _ and - only: {name!r}")
    root = spark.conf.get("salesmart.stores", None) or _join(spark.conf.get("spark.sql.warehouse.dir"), "salesmart-stores")
    return _join(root, name)


def _join(*parts: str) -> str:
    return "/".join(p.rstrip("/") for p in parts)


def snapshot_folder(location: str, snapshot_id: str) -> str:
    return _join(location, SNAPSHOTS, snapshot_id)


def _read_json_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).json(path)
    except AnalysisException:
        return None


def latest_snapshot(spark: SparkSession, location: str) -> dict[str, list[str]] | None:
    """Table folders of the newest published snapshot, or None when there is none.

    Reads only the manifest, one small row per published snapshot.
    """
    manifest = _read_json_rows(spark, _join(location, MANIFEST), _MANIFEST_SCHEMA)
    if manifest is not None:
        try:
            newest = manifest.orderBy(F.col("published_at").desc(), F.col("snapshot_id").desc()).limit(1).collect()
        except AnalysisException:
            newest = []
        if newest:
            return json.loads(newest[0]["tables"])
    flat = {name: [_join(location, f"{name}.parquet")] for name in STAR_TABLES}
    for name, paths in flat.items():
        try:
            spark.read.schema(STAR_TABLES[name]).parquet(*paths).schema
        except AnalysisException:
            return None
    return flat


def read_table(spark: SparkSession, tables: Mapping[str, list[str]], name: str) -> DataFrame:
    """One star table of a snapshot, with its fixed schema; without folders it is empty."""
    if not tables[name]:
        return spark.createDataFrame([], STAR_TABLES[name])
    return spark.read.schema(STAR_TABLES[name]).parquet(*tables[name])


def read_star(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(fact_orders, dim_customer, dim_product) of the newest published snapshot."""
    tables = latest_snapshot(spark, location)
    if tables is None:
        raise FileNotFoundError(f"no published star snapshot at {location}")
    return (
        read_table(spark, tables, "fact_orders"),
        read_table(spark, tables, "dim_customer"),
        read_table(spark, tables, "dim_product"),
    )


def is_ready(spark: SparkSession, location: str) -> bool:
    """True when the newest published snapshot exists and its order table has a row.

    A missing location, an unpublished snapshot or an unreadable table give
    False, never an error.
    """
    try:
        tables = latest_snapshot(spark, location)
        if tables is None:
            return False
        return not read_table(spark, tables, "fact_orders").isEmpty()
    except (CapturedException, Py4JJavaError, FileNotFoundError):
        # Missing paths, unreadable or corrupt files all mean "not ready".
        return False


def write_table(df: DataFrame, path: str) -> None:
    """Write one table with its fixed schema, replacing whatever an interrupted attempt left there."""
    df.write.mode("overwrite").parquet(path)


def table_written(spark: SparkSession, path: str) -> bool:
    """True when a write to ``path`` committed: Spark's committer leaves ``_SUCCESS`` there last.

    Only lists the folder on the driver; no job runs.
    """
    try:
        spark.read.text(f"{path.rstrip('/')}/_SUCCESS").schema
        return True
    except AnalysisException:
        return False


def publish(spark: SparkSession, location: str, snapshot_id: str, tables: Mapping[str, list[str]]) -> None:
    """Make a snapshot visible by appending its manifest row (the completion marker, written last)."""
    row = (snapshot_id, _now(), json.dumps({k: list(v) for k, v in tables.items()}, sort_keys=True))
    spark.createDataFrame([row], _MANIFEST_SCHEMA).coalesce(1).write.mode("append").json(_join(location, MANIFEST))


def published_ids(spark: SparkSession, location: str) -> set[str]:
    """Ids of all published snapshots."""
    manifest = _read_json_rows(spark, _join(location, MANIFEST), _MANIFEST_SCHEMA)
    if manifest is None:
        return set()
    try:
        return {r["snapshot_id"] for r in manifest.select("snapshot_id").collect()}
    except AnalysisException:
        return set()


def pending_runs(spark: SparkSession, location: str) -> list[str]:
    """Snapshots whose load started (some table has files) but never published, oldest first."""
    try:
        parts = spark.read.format("binaryFile").load(_join(location, SNAPSHOTS, "*", "*", "*.parquet"))
        runs = parts.select(F.regexp_extract("path", f"{SNAPSHOTS}/([^/]+)/", 1).alias("run")).distinct()
        started = sorted(r["run"] for r in runs.collect() if r["run"])
    except AnalysisException:
        return []
    done = published_ids(spark, location)
    return [r for r in started if r not in done]


def without_withdrawn(landed: DataFrame, tables: Mapping[str, list[str]]) -> DataFrame:
    """Landed rows without those of files that were taken back out of the snapshot ``tables``."""
    files = tables.get(WITHDRAWN, [])
    return landed.where(~F.coalesce(F.col("src_file").isin(*files), F.lit(False))) if files else landed


def superseded_folders(spark: SparkSession, location: str) -> list[str]:
    """Table folders of earlier published snapshots that the newest one doesn't use.

    Nothing deletes them, as readers may still use them; their owner can.
    """
    manifest = _read_json_rows(spark, _join(location, MANIFEST), _MANIFEST_SCHEMA)
    if manifest is None:
        return []
    used = {path for name, paths in latest_snapshot(spark, location).items() if name != WITHDRAWN for path in paths}
    each = [json.loads(r["tables"]) for r in manifest.select("tables").collect()]
    return sorted({path for tables in each for name, paths in tables.items() if name != WITHDRAWN for path in paths} - used)
