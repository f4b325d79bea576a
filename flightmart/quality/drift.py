"""Detect distribution drift between a new load and an earlier one.

If a source switches from miles to kilometres or starts filling a column with zeros, every row
still passes validation. The change is only visible in the distribution.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, try_divide, when

from flightmart.schemas import MEASURES


def measure_drift(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Return each measure's value count and median in both loads, and the drift between them.

    ``drift`` is the exact Kolmogorov-Smirnov distance: the maximum difference between the two
    empirical CDFs, from 0 (identical) to 1 (no overlap). It is computed from one histogram per
    measure, so each load is scanned once. Measures with no non-null values are omitted.
    """
    combined = _unpivot_measures(baseline, is_new=False).union(
        _unpivot_measures(current, is_new=True)
    )
    histogram = combined.groupBy("measure", "value").agg(
        count_if(~col("is_new")).alias("before"), count_if("is_new").alias("after")
    )
    loads = ("before", "after")
    measure_window = Window.partitionBy("measure")
    for load in loads:
        cumulative_count = F.sum(load).over(measure_window.orderBy("value"))
        histogram = histogram.withColumn(
            f"share_{load}",
            try_divide(cumulative_count, F.sum(load).over(measure_window)),
        )
    return histogram.groupBy("measure").agg(
        *[F.sum(load).alias(f"values_{load}") for load in loads],
        *[
            F.min(when(col(f"share_{load}") >= 0.5, col("value"))).alias(
                f"median_{load}"
            )
            for load in loads
        ],
        F.max(F.abs(col("share_after") - col("share_before"))).alias("drift"),
    )


def _unpivot_measures(flights: DataFrame, is_new: bool) -> DataFrame:
    unpivoted = flights.unpivot([], list(MEASURES), "measure", "value")
    return unpivoted.dropna().withColumn("is_new", lit(is_new))
