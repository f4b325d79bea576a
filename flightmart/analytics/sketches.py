"""Bounded-error aggregates from summaries whose size is independent of the flight count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from flightmart.functions.flights import month_start
from flightmart.operators.quantiles import build_histogram, with_percentiles
from flightmart.schemas import CARRIER, DEST, FLIGHT_KEY, FLIGHT_NUMBER, ORIGIN, Table

SERVICE_SKETCHES = Table(
    "service_sketches",
    "airport string, month_start date, flights bigint, sketch binary",
)

# A sketch keeps the 2^14 smallest hashes: at most 128 KB, for a standard error of 0.8%.
_SKETCH_BITS = 14


def arrival_delay_quantiles(flights: DataFrame) -> DataFrame:
    """Compute p50, p90 and p99 arrival delay per airline, monthly and overall.

    Overall rows have a null ``month_start``. The quantiles are exact: delays are whole minutes, so
    a per-minute histogram is as compact and mergeable as a quantile sketch, and faster to build.
    """
    group_cols = [CARRIER, "month_start"]
    percentiles = {"p50": 50, "p90": 90, "p99": 99}
    delays = flights.select(CARRIER, month_start(), "arr_delay").dropna()
    month_rollup = explode(array("month_start", lit(None)))
    bins = build_histogram(delays, group_cols, "arr_delay").withColumn(
        "month_start", month_rollup
    )
    ranked = with_percentiles(bins, group_cols, "arr_delay", percentiles)
    return ranked.select(
        *group_cols, col("group_size").alias("flights"), *percentiles
    ).distinct()


def service_sketches(flights: DataFrame) -> DataFrame:
    """Build a theta sketch of the services (carrier, number, destination) per origin and month.

    Unlike HyperLogLog estimates, these estimates don't depend on row order or duplicates.
    """
    sketch = theta_sketch_agg(xxhash64(CARRIER, FLIGHT_NUMBER, DEST), _SKETCH_BITS)
    return (
        flights.dropna(subset=FLIGHT_KEY)
        .groupBy(col(ORIGIN).alias("airport"), month_start())
        .agg(count("*").alias("flights"), sketch.alias("sketch"))
    )


def distinct_services(sketches: DataFrame) -> DataFrame:
    """Estimate distinct services per airport, monthly and overall (null ``month_start``)."""
    overall = sketches.groupBy("airport").agg(
        F.sum("flights").alias("flights"),
        theta_union_agg("sketch", _SKETCH_BITS).alias("sketch"),
    )
    return sketches.unionByName(overall, allowMissingColumns=True).select(
        "airport",
        "month_start",
        "flights",
        theta_sketch_estimate("sketch").alias("services"),
    )


def frequent_routes(flights: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the airline routes that account for at least ``min_share`` of all flights.

    The counts are exact. Map-side aggregation maintains one counter per route in a single scan,
    so a sketch with fewer counters would only add error.
    """
    route_key = [CARRIER, ORIGIN, DEST]
    counts = flights.dropna(subset=route_key).groupBy(*route_key).count()
    total = counts.agg(F.sum("count")).scalar()
    return counts.select(
        *route_key,
        col("count").alias("estimated_flights"),
        total.alias("total_flights")
    ).filter(col("estimated_flights") / col("total_flights") >= min_share)
