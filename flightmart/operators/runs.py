"""Find runs of consecutive rows that match a condition (gaps and islands) in groups of any size."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lag,
    lit,
    spark_partition_id,
    struct,
    when,
)

Aggregate = tuple[Callable[[Column], Column], Column]


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    condition: Column,
    min_length: int,
    measures: Mapping[str, Aggregate],
) -> DataFrame:
    """Return the keys, ``length`` and ``measures`` of each maximal run of at least ``min_length``.

    A measure is a pair such as ``(F.sum, value)`` whose function can also merge its own partial
    results: sum, min or max. ``order`` must be unique within a group and ``condition`` non-null.

    Rows are range-partitioned by keys and order, which spreads a skewed group across many tasks.
    Runs are found within each partition, and only segments at a partition boundary (at most two
    per group and partition) are shuffled to the same task to be merged.
    """
    partitioned = df.repartitionByRange(*keys, *order).withColumns(
        {"_slice": spark_partition_id(), "_met": condition, "length": lit(1)}
    )
    measures = {**measures, "length": (F.sum, col("length"))}
    merge_exprs = [
        agg_func(col(name)).alias(name) for name, (agg_func, _) in measures.items()
    ]

    segments = (
        _assign_run_ids(partitioned, [*keys, "_slice"], order, "_piece", lit(True))
        .groupBy(*keys, "_slice", "_piece", "_met")
        .agg(
            *[
                agg_func(value).alias(name)
                for name, (agg_func, value) in measures.items()
            ]
        )
        .withColumn(
            "_last_piece", F.max("_piece").over(Window.partitionBy(*keys, "_slice"))
        )
    )
    is_first_segment = col("_piece") == 1
    is_boundary = is_first_segment | (col("_piece") == col("_last_piece"))
    is_qualifying_run = col("_met") & (col("length") >= min_length)
    # Interior segments are already complete, so each gets its own key and passes through unmerged.
    interior_key = when(~is_boundary, struct("_slice", "_piece"))
    segments = segments.filter(is_boundary | is_qualifying_run).withColumn(
        "_inner", interior_key
    )
    return (
        _assign_run_ids(
            segments, [*keys, "_inner"], ["_slice", "_piece"], "_run", is_first_segment
        )
        .groupBy(*keys, "_inner", "_run", "_met")
        .agg(*merge_exprs)
        .filter(is_qualifying_run)
        .select(*keys, *measures)
    )


def _assign_run_ids(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str,
    is_adjacent: Column,
) -> DataFrame:
    """Number each group's runs, starting a new one when ``_met`` changes or not ``is_adjacent``."""
    window = Window.partitionBy(*keys).orderBy(*order)
    is_run_start = ~(is_adjacent & col("_met").eqNullSafe(lag("_met").over(window)))
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(output_col, is_run_start).withColumn(
        output_col, count_if(output_col).over(cumulative_window)
    )
