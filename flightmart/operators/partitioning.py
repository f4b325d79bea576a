"""Helpers for reusing one shuffle across several steps and detecting partition skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from flightmart.operators.ranking import get_latest_per_key


def repartition_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` so later windows and aggregations that include them avoid a shuffle.

    There is no map-side aggregation, so first split off rows matching ``is_in_skewed_partition``.
    """
    return df.repartition(_get_partition_count(df), *keys)


def is_in_skewed_partition(df: DataFrame, *keys: str | Column) -> Column:
    """Return a non-null predicate for rows that ``repartition_by_key`` puts in a skewed partition.

    A partition is skewed if it has more than twice the mean row count. This eagerly scans the key
    columns and collects one count per partition.
    """
    num_partitions = _get_partition_count(df)
    partition_id = pmod(F.hash(*keys), lit(num_partitions))
    partition_sizes = dict(
        df.groupBy(partition_id.alias("partition")).count().collect()
    )
    skew_threshold = 2 * sum(partition_sizes.values()) / num_partitions
    skewed_ids = [pid for pid, size in partition_sizes.items() if size > skew_threshold]
    return partition_id.isin(skewed_ids) if skewed_ids else lit(False)


def deduplicate_within_partitions(df: DataFrame) -> DataFrame:
    """Deduplicate a DataFrame that was just repartitioned by a subset of its columns.

    This needs only one sort. On such input, ``distinct`` would hold every row twice in the same
    task, in the hash tables of both the partial and the final aggregation.
    """
    return get_latest_per_key(df, df.columns, df.columns[:1])


def _get_partition_count(df: DataFrame) -> int:
    # Steps that share a shuffle also share task memory, so use more, smaller partitions.
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
