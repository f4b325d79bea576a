"""Tests for skew handling, which lets steps reuse a shuffle without a hot key overloading a task."""

from pyspark.sql.functions import spark_partition_id

from flightmart.operators.partitioning import is_in_skewed_partition, repartition_by_key
from tests.samples import collect_values


def test_partitions_are_balanced_after_excluding_hot_keys(spark):
    df = spark.range(10_000).selectExpr(
        "CASE id % 5 WHEN 0 THEN NULL WHEN 1 THEN 1 ELSE id END AS key"
    )
    is_skewed = is_in_skewed_partition(df, "key")
    assert df.filter(is_skewed).filter("key IS NULL OR key = 1").count() == 4000

    non_skewed_df = repartition_by_key(df.filter(~is_skewed), "key")
    partition_sizes = collect_values(
        non_skewed_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 10_000 - df.filter(is_skewed).count() > 5000
    assert max(partition_sizes) <= 2 * 10_000 / non_skewed_df.rdd.getNumPartitions()


def test_empty_table_has_no_skewed_partitions(spark):
    assert (
        spark.range(100).filter(is_in_skewed_partition(spark.range(0), "id")).isEmpty()
    )
