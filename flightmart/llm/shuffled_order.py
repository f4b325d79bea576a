"""Seeded random ordering and per-row cumulative offsets within groups of any size.

Each group is partitioned into slices by the leading bits of a seeded hash. A row's offset is a
running sum within its slice plus the totals of the preceding slices, so no task sorts a whole group.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright, xxhash64

from flightmart.llm.columns import text_fingerprint

_MIN_SLICE_BITS = 8


def seeded_rank(seed: int) -> Column:
    """Return a document's seeded random sort key. Only duplicate rows share a key."""
    return xxhash64(lit(seed), "doc_id", text_fingerprint())


def with_slices(df: DataFrame) -> DataFrame:
    """Add a ``slice`` column from the leading bits of ``rank``.

    There are enough slices for one group to use every shuffle partition. Row offsets don't depend
    on the number of slices.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_bits = max(_MIN_SLICE_BITS, n_partitions.bit_length())
    return df.withColumn("slice", shiftright("rank", 64 - slice_bits))


def compute_slice_offsets(
    sliced_df: DataFrame, group_col: str, amount: Column
) -> DataFrame:
    """Compute each slice's ``slice_total`` of ``amount`` and its ``slice_offset`` in its group."""
    preceding_slices = (
        Window.partitionBy(group_col)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = sliced_df.groupBy(group_col, "slice").agg(
        F.sum(amount).alias("slice_total")
    )
    offset = coalesce(F.sum("slice_total").over(preceding_slices), lit(0))
    return totals.withColumn("slice_offset", offset)


def with_offsets(
    sliced_df: DataFrame, slice_offsets: DataFrame, group_col: str, amount: Column
) -> DataFrame:
    """Join ``slice_offsets`` and add ``offset``, the total ``amount`` of the group's earlier rows.

    ``group_col`` must not contain nulls.
    """
    slice_window = Window.partitionBy(group_col, "slice").orderBy("rank")
    preceding_sum = F.sum(amount).over(
        slice_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = col("slice_offset") + coalesce(preceding_sum, lit(0))
    return sliced_df.join(slice_offsets, [group_col, "slice"]).withColumn(
        "offset", offset
    )
