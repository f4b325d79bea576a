"""Size-aware broadcast hints for tables that are usually, but not always, small."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json

BROADCAST_LIMIT_BYTES = 32 * 2**20


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint to ``df`` if its measured, uncompressed size is within the limit.

    Otherwise return it unchanged, falling back to a shuffle join where adaptive query execution
    handles skew. Measuring the size scans ``df``, so pass a stored or materialized table.
    """
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return broadcast(df) if (size_bytes or 0) <= limit_bytes else df
