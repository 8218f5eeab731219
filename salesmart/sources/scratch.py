"""Shared scratch space: lineage cuts and working folders.

Intermediate results are written under the checkpoint folder that the
cluster names in ``spark.checkpoint.dir``, never a machine-local folder, so
that a lost executor cannot take the only copy with it. A folder is chosen
here only when the session has none, which happens in local sessions.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a local one only for a local session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and sc.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="salesmart-checkpoint-")
    if not configured:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the checkpoint folder (not created yet)."""
    return f"{checkpoint_folder(spark).rstrip('/')}/salesmart-work/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint(eager=True)
