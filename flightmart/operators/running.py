"""Cumulative and look-ahead aggregates over groups too large for one window partition.

Each group is split into ordered buckets, such as days. One window aggregates within each bucket;
a second runs over the per-bucket aggregates and carries them into subsequent buckets.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, least, lit


def with_running_total(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order_col: str,
    bucket: Column,
) -> DataFrame:
    """Add the per-group cumulative sum of ``value`` through the current ``order_col`` value.

    ``bucket`` must be non-decreasing in ``order_col``, and ``keys`` must not be null.
    """
    scanned = _scan(df, F.sum, value, keys, order_col, bucket, asc)
    total = col("_within") + coalesce("_carried", lit(0))
    return scanned.select(*df.columns, total.alias(output_col))


def with_min_following(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order_col: str,
    bucket: Column,
) -> DataFrame:
    """Add the per-group minimum non-null ``value`` at or after the current ``order_col`` value.

    If ``value`` is a struct whose first field is ``order_col``, this is a forward as-of join.
    ``bucket`` must be non-decreasing in ``order_col``, and ``keys`` must not be null.
    """
    scanned = _scan(df, F.min, value, keys, order_col, bucket, desc)
    return scanned.select(*df.columns, least("_within", "_carried").alias(output_col))


def _scan(
    df: DataFrame,
    agg_func: Callable[[Column], Column],
    value: Column,
    keys: Sequence[str],
    order_col: str,
    bucket: Column,
    sort_order: Callable[[str], Column],
) -> DataFrame:
    bucketed = df.withColumn("_bucket", bucket)
    preceding_window = Window.partitionBy(*keys).orderBy(sort_order("_bucket"))
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    bucket_aggs = bucketed.groupBy(*keys, "_bucket").agg(
        agg_func(value).alias("_carried")
    )
    prefix_aggs = bucket_aggs.withColumn(
        "_carried", agg_func(col("_carried")).over(preceding_window)
    )
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(sort_order(order_col))
    joined = bucketed.join(prefix_aggs, [*keys, "_bucket"])
    return joined.withColumn("_within", agg_func(value).over(bucket_window))
