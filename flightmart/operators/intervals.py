"""Count overlapping intervals with a sweep-line algorithm instead of a self-join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit, stack, when

from flightmart.operators.running import with_running_total
from flightmart.sources.scratch import materialize


def compute_concurrency_at_starts(
    intervals: DataFrame, keys: Sequence[str], bucket_size: int
) -> DataFrame:
    """Count the open intervals at each distinct ``start`` in each group.

    Intervals are half-open, ``[start, start + length)``, in whole time units. The result contains
    the keys, ``moment``, ``open``, and the count (``started``) and total length
    (``started_length``) of the intervals starting at that time. Each window partition of the
    sweep covers at most ``bucket_size`` time points of one group.
    """
    start, length = col("start"), col("length")
    events = intervals.select(
        *keys,
        stack(lit(2), start, lit(1), start + length, lit(-1)).alias("moment", "step"),
        "length",
    )
    is_start = col("step") > 0
    deltas = events.groupBy(*keys, "moment").agg(
        F.sum("step").alias("step"),
        count_if(is_start).alias("started"),
        F.sum(when(is_start, length)).alias("started_length"),
    )
    bucket = floor(col("moment") / bucket_size)
    concurrency = with_running_total(
        materialize(deltas), "open", col("step"), keys, "moment", bucket
    )
    return concurrency.filter(col("started") > 0).drop("step")
