"""Join helpers that decide on broadcasting from a measured size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest size in bytes of a lookup table to broadcast, unless the session sets salesmart.broadcastBytes.
BROADCAST_BYTES = 128 * 2**20
#: Bytes that any value takes, besides the characters of a text.
VALUE_BYTES = 16


def table_bytes(df: DataFrame) -> int:
    """Estimated size of a table of plain columns in memory, from one aggregate over all its rows."""
    texts = [F.coalesce(F.octet_length(F.col(f"`{c}`")), F.lit(0)) for c, kind in df.dtypes if kind == "string"]
    row = sum(texts, F.lit(VALUE_BYTES * len(df.columns)).cast("long"))
    return df.agg(F.sum(row)).first()[0] or 0


def broadcast_if_small(small: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """``small`` with a broadcast hint when it measures at most ``max_bytes``.

    Beyond the limit the table is returned unhinted and Spark shuffles both
    sides (with adaptive skew splitting); the joined rows are the same.
    """
    if max_bytes is None:
        max_bytes = int(small.sparkSession.conf.get("salesmart.broadcastBytes", str(BROADCAST_BYTES)))
    return F.broadcast(small) if table_bytes(small) <= max_bytes else small
