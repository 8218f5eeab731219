"""Reading the text tables, storing intermediate ones, and small helpers that several operators share."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.sources.scratch import work_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and read back.

    Cuts lineage like a checkpoint, and later steps read only the columns
    they use and see the table's real size.
    """
    path = work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(documents: DataFrame, column: str = "text") -> int:
    """Total size of a text column, for choosing how finely to split the work."""
    return documents.agg(F.sum(F.octet_length(column))).first()[0] or 0
