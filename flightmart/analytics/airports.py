"""Traffic and delay metrics per airport, overall and over time."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    desc,
    greatest,
    grouping,
    hour,
    lit,
    stddev_samp,
    try_divide,
    unix_date,
    weekday,
    when,
)

from flightmart.functions.flights import late_flag, positive_part, scheduled_departure
from flightmart.functions.parsing import minute_to_timestamp, parse_int
from flightmart.operators.quantiles import build_histogram, with_percentiles
from flightmart.operators.ranking import get_top_n_per_group
from flightmart.plans.cleaning import select_operated_flights
from flightmart.schemas import CARRIER, DEST, FLIGHT_NUMBER, ORIGIN


def delay_by_weekday_and_hour(raw_flights: DataFrame) -> DataFrame:
    """Aggregate departure delay by airport, scheduled weekday (Monday is 1) and hour."""
    columns = {
        "airport": col("origin"),
        "scheduled": scheduled_departure(),
        "dep_delay": parse_int("dep_delay"),
    }
    scheduled = minute_to_timestamp(col("scheduled"))
    time_cols = [
        (weekday(scheduled) + 1).alias("dep_weekday"),
        hour(scheduled).alias("dep_hour"),
    ]
    return (
        select_operated_flights(raw_flights, columns)
        .groupBy("airport", *time_cols)
        .agg(
            F.count("*").alias("flights"),
            avg("dep_delay").alias("avg_dep_delay"),
            avg(late_flag()).alias("late_share"),
        )
    )


def traffic_rollup(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Roll up departures and delay by airport, city, state and total; ``level`` gives the grain."""
    per_airport = (
        _valid_departures(flights)
        .groupBy("airport")
        .agg(*_delay_aggregates(), F.sum(late_flag()).alias("late_flights"))
    )
    level = (
        when(grouping("airport") == 0, "airport")
        .when(grouping("city") == 0, "city")
        .when(grouping("state") == 0, "state")
        .otherwise("total")
    )
    return (
        per_airport.join(airports, col("airport") == col("id"))
        .rollup("state", "city", "airport")
        .agg(
            level.alias("level"),
            F.sum("flights").alias("flights"),
            F.sum("late_flights").alias("late_flights"),
            try_divide(F.sum("delay_sum"), F.sum("delays")).alias("avg_dep_delay"),
        )
        .select(
            "level",
            "state",
            "city",
            "airport",
            "flights",
            "late_flights",
            "avg_dep_delay",
        )
    )


def compare_periods(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare each airport's departures, mean delay and rank by departures across two periods."""

    def aggregate_period(flights: DataFrame, period: str) -> DataFrame:
        return (
            _valid_departures(flights)
            .groupBy("airport")
            .agg(
                lit(period).alias("period"),
                F.count("*").alias("flights"),
                avg("dep_delay").alias("avg_delay"),
            )
        )

    rank = F.rank().over(Window.partitionBy("period").orderBy(desc("flights")))
    ranked = (
        aggregate_period(before, "before")
        .union(aggregate_period(after, "after"))
        .withColumn("rank", rank)
    )
    pivot_cols = [
        F.max(when(col("period") == period, col(metric))).alias(f"{metric}_{period}")
        for metric in ("flights", "avg_delay", "rank")
        for period in ("before", "after")
    ]
    pivoted = ranked.groupBy("airport").agg(*pivot_cols)
    return pivoted.fillna(0, ["flights_before", "flights_after"])


def delay_percentiles(flights: DataFrame) -> DataFrame:
    """Return the exact p50, p90, p99 and maximum departure delay per airport."""
    percentiles = {"p50": 50, "p90": 90, "p99": 99, "max_delay": 100}
    bins = build_histogram(
        _valid_departures(flights, "dep_delay"), ["airport"], "dep_delay"
    )
    ranked = with_percentiles(bins, ["airport"], "dep_delay", percentiles)
    return ranked.select(
        "airport", col("group_size").alias("flights"), *percentiles
    ).distinct()


def worst_delays(flights: DataFrame, count: int = 10) -> DataFrame:
    """Return the ``count`` most delayed departures per airport."""
    columns = ["id", "fl_date", CARRIER, FLIGHT_NUMBER, DEST, "dep_delay"]
    delayed_flights = _valid_departures(flights).filter(col("dep_delay") > 0)
    order_by = [desc("dep_delay"), asc("id")]
    top_delays = get_top_n_per_group(
        delayed_flights, ["airport"], order_by, count, "delay_rank"
    )
    return top_delays.select("airport", "delay_rank", *columns)


def rolling_delay(flights: DataFrame) -> DataFrame:
    """Return each airport's departures and mean delay by day and over a trailing 7-day window."""
    daily_stats = (
        _valid_departures(flights, "fl_date")
        .groupBy("airport", "fl_date")
        .agg(*_delay_aggregates())
    )
    window_7d = _calendar_day_window(-6, 0)
    rolling_mean = try_divide(
        F.sum("delay_sum").over(window_7d), F.sum("delays").over(window_7d)
    )
    return daily_stats.select(
        "airport",
        "fl_date",
        "flights",
        try_divide("delay_sum", "delays").alias("avg_dep_delay"),
        F.sum("flights").over(window_7d).alias("flights_7d"),
        rolling_mean.alias("avg_dep_delay_7d"),
    )


def disruption_days(
    flights: DataFrame,
    baseline_days: int = 28,
    min_days: int = 14,
    z_threshold: float = 3,
) -> DataFrame:
    """Return days when the z-score of an airport's mean delay exceeds ``z_threshold``.

    The baseline is the airport's daily means over the preceding ``baseline_days``, of which at
    least ``min_days`` must have data. The standard deviation is floored at one minute to avoid
    false positives at low-variance airports.
    """
    daily_stats = (
        _valid_departures(flights, "fl_date", "dep_delay")
        .groupBy("airport", "fl_date")
        .agg(
            F.count("*").alias("flights"),
            avg("dep_delay").alias("avg_dep_delay"),
            F.sum(positive_part("weather_delay")).alias("weather_minutes"),
        )
    )
    baseline_window = _calendar_day_window(-baseline_days, -1)
    with_baseline = daily_stats.select(
        *daily_stats.columns[:-1],
        avg("avg_dep_delay").over(baseline_window).alias("baseline_delay"),
        stddev_samp("avg_dep_delay").over(baseline_window).alias("baseline_stddev"),
        "weather_minutes",
        F.count("*").over(baseline_window).alias("known_days"),
    )
    excess_delay = col("avg_dep_delay") - col("baseline_delay")
    is_disrupted = excess_delay > z_threshold * greatest("baseline_stddev", lit(1.0))
    return with_baseline.filter(is_disrupted & (col("known_days") >= min_days)).drop(
        "known_days"
    )


def _valid_departures(flights: DataFrame, *required_cols: str) -> DataFrame:
    return flights.dropna(subset=[ORIGIN, *required_cols]).withColumnRenamed(
        ORIGIN, "airport"
    )


def _delay_aggregates() -> list[Column]:
    return [
        F.count("*").alias("flights"),
        F.count("dep_delay").alias("delays"),
        F.sum("dep_delay").alias("delay_sum"),
    ]


def _calendar_day_window(start: int, end: int) -> WindowSpec:
    return (
        Window.partitionBy("airport")
        .orderBy(unix_date("fl_date"))
        .rangeBetween(start, end)
    )
