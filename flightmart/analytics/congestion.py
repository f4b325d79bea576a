"""Concurrency metrics for flights that are taxiing or in progress."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct, trunc

from flightmart.functions.flights import scheduled_departure
from flightmart.functions.parsing import (
    MINUTES_PER_DAY,
    minute_to_timestamp,
    parse_date,
    parse_int,
)
from flightmart.operators.intervals import compute_concurrency_at_starts
from flightmart.plans.cleaning import select_operated_flights
from flightmart.schemas import CARRIER


def taxi_out_congestion(raw_flights: DataFrame) -> DataFrame:
    """Return mean taxi-out time by airport and number of other aircraft taxiing at pushback."""
    overlaps = _count_interval_overlaps(
        raw_flights, {"airport": col("origin")}, duration="taxi_out"
    )
    return overlaps.groupBy("airport", (col("open") - 1).alias("others_taxiing")).agg(
        F.sum("started").alias("flights"),
        (F.sum("started_length") / F.sum("started")).alias("avg_taxi_out"),
    )


def peak_flights_under_way(raw_flights: DataFrame) -> DataFrame:
    """Return peak concurrent flights per airline and month, and when the peak first occurred."""
    group_cols = {
        CARRIER: col(CARRIER),
        "month_start": trunc(parse_date("fl_date"), "month"),
    }
    first_peak = min_by("moment", struct(-col("open"), "moment"))
    return (
        _count_interval_overlaps(
            raw_flights, group_cols, duration="actual_elapsed_time"
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("started").alias("flights"),
            F.max("open").alias("peak_flights"),
            minute_to_timestamp(first_peak).alias("peak_at"),
        )
    )


def _count_interval_overlaps(
    raw_flights: DataFrame, group_cols: dict[str, Column], duration: str
) -> DataFrame:
    """Count overlapping intervals that start at gate departure and last ``duration``."""
    start = scheduled_departure() + parse_int("dep_delay")
    flights = select_operated_flights(
        raw_flights, {**group_cols, "start": start, "length": parse_int(duration)}
    )
    return compute_concurrency_at_starts(
        flights.filter(col("length") > 0), list(group_cols), MINUTES_PER_DAY
    )
