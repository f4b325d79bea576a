"""Streaming departure delay metrics per airport: sliding windows and sessionized episodes."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    lit,
    make_interval,
    session_window,
    timestamp_diff,
    window,
)

from flightmart.functions.flights import late_flag
from flightmart.functions.parsing import parse_int
from flightmart.incremental.lookups import find_new_rows
from flightmart.plans.reports import is_departure_report
from flightmart.schemas import Table
from flightmart.sources.scratch import materialized
from flightmart.sources.warehouse import Release, collect_distinct_dates
from flightmart.streaming.runner import StreamJob

DELAY_WINDOWS = Table(
    "delay_windows",
    "airport string, window_start timestamp_ntz, window_end timestamp_ntz, departures bigint, "
    "late_departures bigint, avg_dep_delay double, total_delay bigint",
    "window_start",
)
DELAY_EPISODES = Table(
    "delay_episodes",
    "airport string, first_at timestamp_ntz, last_at timestamp_ntz, late_departures bigint, "
    "total_delay bigint",
    "last_at",
)

_DEPARTURE_DDL = (
    "report_id bigint, reported_at timestamp_ntz, airport string, dep_delay int"
)
WINDOW_DEPARTURES = Table("delay_windows_departures", _DEPARTURE_DDL, "reported_at")
EPISODE_DEPARTURES = Table("delay_episodes_departures", _DEPARTURE_DDL, "reported_at")

WINDOW_LENGTH, WINDOW_SLIDE = "3 hours", "1 hour"
EPISODE_GAP = "INTERVAL 60 MINUTES"


def departures(reports: DataFrame) -> DataFrame:
    """Return departure reports with a non-null origin and a parseable delay."""
    airport = col("origin").alias("airport")
    delay = parse_int("dep_delay").alias("dep_delay")
    departures_df = reports.filter(is_departure_report())
    return departures_df.select("report_id", "reported_at", airport, delay).dropna()


def late_departures(reports: DataFrame) -> DataFrame:
    """Return departure reports with a positive delay."""
    return departures(reports).filter(col("dep_delay") > 0)


def add_to_windows(batch: DataFrame, release: Release) -> None:
    """Merge new departures into the sliding-window aggregates, however late they arrive."""
    new_df = _append_new_departures(batch, release, WINDOW_DEPARTURES)
    windowed_df = new_df.select(
        window("reported_at", WINDOW_LENGTH, WINDOW_SLIDE), *new_df.columns
    )
    increments_df = windowed_df.select(
        "airport",
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        lit(1).alias("departures"),
        late_flag().alias("late_departures"),
        col("dep_delay").alias("total_delay"),
    )
    days = collect_distinct_dates(increments_df, "window_start")
    combined_df = (
        release.read(DELAY_WINDOWS, days)
        .select(*increments_df.columns)
        .union(increments_df)
    )
    totals_df = combined_df.groupBy("airport", "window_start", "window_end").agg(
        *[
            F.sum(name).alias(name)
            for name in ("departures", "late_departures", "total_delay")
        ]
    )
    avg_delay = col("total_delay") / col("departures")
    release.replace_days(
        DELAY_WINDOWS, totals_df.withColumn("avg_dep_delay", avg_delay), days
    )


def extend_episodes(batch: DataFrame, release: Release) -> None:
    """Merge new delayed departures into the stored episodes; one report can bridge two episodes."""
    new_df = _append_new_departures(batch, release, EPISODE_DEPARTURES)
    # Pre-aggregate by hour: a one-hour window can't contain a gap of over an hour, and even a hub
    # then adds at most one partial episode per hour.
    partial_episodes_df = new_df.groupBy(
        "airport", window("reported_at", "1 hour")
    ).agg(
        F.min("reported_at").alias("first_at"),
        F.max("reported_at").alias("last_at"),
        count("*").alias("late_departures"),
        F.sum("dep_delay").alias("total_delay"),
    )
    # Episodes are partitioned by end date, so the longest episode bounds the lookahead.
    longest_days = release.properties(DELAY_EPISODES).get("longest_days", 0)
    offsets = [timedelta(n_days) for n_days in range(-1, longest_days + 2)]
    days = {
        day + offset
        for day in collect_distinct_dates(new_df, "reported_at")
        for offset in offsets
    }
    combined_df = release.read(DELAY_EPISODES, days).unionByName(
        partial_episodes_df.drop("window")
    )
    with materialized(merge_partial_episodes(combined_df)) as episodes_df:
        release.replace_days(DELAY_EPISODES, episodes_df, days)
        max_span_days = episodes_df.agg(F.max(datediff("last_at", "first_at"))).first()[
            0
        ]
        release.note(DELAY_EPISODES, longest_days=max(longest_days, max_span_days or 0))


def merge_partial_episodes(partial_episodes_df: DataFrame) -> DataFrame:
    """Merge each airport's partial episodes that overlap or are at most an hour apart."""
    gap_micros = timestamp_diff(
        "MICROSECOND", "first_at", col("last_at") + expr(EPISODE_GAP)
    )
    session = session_window(
        "first_at", make_interval(secs=lit("0.000001")) * gap_micros
    )
    return partial_episodes_df.groupBy("airport", session).agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("late_departures").alias("late_departures"),
        F.sum("total_delay").alias("total_delay"),
    )


def _append_new_departures(
    batch: DataFrame, release: Release, processed_table: Table
) -> DataFrame:
    """Append the departures not yet in ``processed_table`` and return them."""
    return release.append(
        processed_table, find_new_rows(batch, release, processed_table, ["report_id"])
    )


SLIDING_DELAY_JOB = StreamJob(
    DELAY_WINDOWS, departures, add_to_windows, (WINDOW_DEPARTURES,)
)
DELAY_EPISODES_JOB = StreamJob(
    DELAY_EPISODES, late_departures, extend_episodes, (EPISODE_DEPARTURES,)
)
