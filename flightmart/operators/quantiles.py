"""Exact percentiles from histograms, so cost scales with distinct values rather than row count."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when


def build_histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the ``frequency`` of each distinct value of ``value_col`` per group."""
    return df.groupBy(*keys, value_col).agg(count("*").alias("frequency"))


def with_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Add ``group_size`` and the group's named ``percentiles`` to every row of a histogram.

    Uses the nearest-rank method: the p-th percentile of n values is at position ceil(p * n / 100).
    The result always occurs in the data, and the median of an even count is the lower middle value.
    """
    group_window = Window.partitionBy(*keys)
    cumulative_count = F.sum("frequency").over(group_window.orderBy(value_col))
    ranked = histogram.withColumns(
        {
            "_reached": cumulative_count,
            "group_size": F.sum("frequency").over(group_window),
        }
    )

    def percentile(percent: int):
        reaches_rank = col("_reached") * 100 >= col("group_size") * percent
        return F.min(when(reaches_rank, col(value_col))).over(group_window)

    percentile_cols = {
        name: percentile(percent) for name, percent in percentiles.items()
    }
    return ranked.withColumns(percentile_cols).drop("_reached")
