"""Tests for the generic operators against brute-force results on data with one hot key."""

from itertools import groupby
from math import ceil
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, when
from flightmart.operators.intervals import compute_concurrency_at_starts
from flightmart.operators.projection import select_from_distinct
from flightmart.operators.quantiles import build_histogram, with_percentiles
from flightmart.operators.running import with_min_following, with_running_total
from flightmart.operators.runs import find_runs
from flightmart.sources.scratch import create_literal_df
from tests.samples import collect_rows

_random = Random(1)
ROWS = [
    (_random.choice("aaaaaabc"), step, _random.randrange(-4, 12))
    for step in range(-150, 150)
]


@pytest.fixture(scope="module")
def rows(spark):
    """Return ``ROWS`` as a DataFrame, disabling AQE coalescing so the hot key spans partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return create_literal_df(
        session, ROWS, "key string, step int, value int"
    ).repartition(5)


def filter_values(key: str, predicate=lambda step: True) -> list[int]:
    return [
        value for row_key, step, value in ROWS if row_key == key and predicate(step)
    ]


def test_running_total_accumulates_across_buckets(rows):
    bucket = floor(col("step") / 7)
    result_df = with_running_total(rows, "total", col("value"), ["key"], "step", bucket)
    expected = [(step, sum(filter_values(key, step.__ge__))) for key, step, _ in ROWS]
    assert collect_rows(result_df, "step", "total") == expected


def test_min_following_skips_all_null_buckets(rows):
    negative_value = when(col("value") < 0, col("value"))
    bucket = floor(col("step") / 3)
    result_df = with_min_following(
        rows, "least", negative_value, ["key"], "step", bucket
    )
    expected = [
        (step, min(*filter_values(key, step.__le__), 0) or None)
        for key, step, _ in ROWS
    ]
    assert collect_rows(result_df, "step", "least") == expected


@pytest.mark.parametrize("lowest", [-4, -3, 3])
def test_runs_are_merged_across_partitions(rows, lowest):
    aggregations = {"first": (F.min, col("step")), "total": (F.sum, col("value"))}
    result_df = find_runs(
        rows, ["key"], ["step"], col("value") >= lowest, 3, aggregations
    )
    groups = groupby(sorted(ROWS), lambda row: (row[0], row[2] >= lowest))
    runs = [list(run) for (_, is_match), run in groups if is_match]
    assert collect_rows(result_df, "key", "first", "length", "total") == [
        (*run[0][:2], len(run), sum(row[2] for row in run))
        for run in runs
        if len(run) >= 3
    ]


def test_concurrency_counts_intervals_spanning_multiple_buckets(rows):
    intervals_df = rows.filter("value > 0").selectExpr(
        "key", "step % 40 AS start", "value AS length"
    )
    spans = [
        (key, range(start, start + length))
        for key, start, length in collect_rows(intervals_df)
    ]
    expected = {
        (
            key,
            span.start,
            sum(
                other_key == key and span.start in other_span
                for other_key, other_span in spans
            ),
        )
        for key, span in spans
    }
    result_df = compute_concurrency_at_starts(intervals_df, ["key"], bucket_size=4)
    assert collect_rows(result_df, "key", "moment", "open") == sorted(expected)


def test_percentiles_use_nearest_rank_method(rows):
    percents = {"p1": 1, "p50": 50, "p100": 100}
    result_df = with_percentiles(
        build_histogram(rows, ["key"], "value"), ["key"], "value", percents
    )
    sorted_values = {key: sorted(filter_values(key)) for key in "abc"}
    assert collect_rows(result_df.select("key", *percents).distinct()) == [
        (
            key,
            *[
                values[ceil(percent * len(values) / 100) - 1]
                for percent in percents.values()
            ],
        )
        for key, values in sorted_values.items()
    ]


def test_deduplication_respects_null_positions_and_column_boundaries(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        (None, None),
        ("ab", ""),
        ("a", "b"),
    ]
    duplicated_df = create_literal_df(spark, pairs * 2, "left string, right string")
    assert select_from_distinct(
        duplicated_df, duplicated_df.columns, {"one": lit(1)}
    ).count() == len(pairs)
