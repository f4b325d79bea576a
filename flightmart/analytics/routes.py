"""Traffic, competition and reliability metrics for airport pairs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    greatest,
    least,
    min_by,
    struct,
)

from flightmart.functions.flights import late_flag, location, positive_part
from flightmart.operators.runs import find_runs
from flightmart.schemas import CARRIER, DEST, FLIGHT_NUMBER, ORIGIN


def route_performance(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return traffic, delay and schedule padding per route, with both airports' locations."""
    padding = col("crs_elapsed_time").cast("bigint") - col("actual_elapsed_time")
    routes = (
        flights.dropna(subset=[ORIGIN, DEST])
        .groupBy(ORIGIN, DEST)
        .agg(
            count("*").alias("flights"),
            count_distinct(CARRIER).alias("carriers"),
            avg(late_flag()).alias("late_share"),
            avg("dep_delay").alias("avg_dep_delay"),
            avg("arr_delay").alias("avg_arr_delay"),
            avg(padding).alias("avg_padding"),
        )
    )
    return _join_airport_attribute(routes, airports, "location", location()).select(
        ORIGIN, DEST, "origin_location", "dest_location", *routes.columns[2:]
    )


def state_to_state_flows(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Aggregate flights and miles by state pair; unknown airports or states are grouped as null."""
    routes = flights.groupBy(ORIGIN, DEST).agg(
        count("*").alias("flights"), F.sum(positive_part("distance")).alias("miles")
    )
    flows = (
        _join_airport_attribute(routes, airports, "state", col("state"))
        .groupBy("origin_state", "dest_state")
        .agg(F.sum("flights").alias("flights"), F.sum("miles").alias("miles"))
    )
    origin_total = F.sum("flights").over(Window.partitionBy("origin_state"))
    return flows.withColumn("origin_share", col("flights") / origin_total)


def route_competition(flights: DataFrame) -> DataFrame:
    """Return the leading airline and Herfindahl index for each undirected airport pair."""
    airport_pair = [
        least(ORIGIN, DEST).alias("airport_a"),
        greatest(ORIGIN, DEST).alias("airport_b"),
    ]
    valid_flights = flights.dropna(subset=CARRIER).filter(col(ORIGIN) != col(DEST))
    carrier_counts = valid_flights.groupBy(*airport_pair, CARRIER).agg(
        count("*").alias("own")
    )
    total = F.sum("own")
    return carrier_counts.groupBy("airport_a", "airport_b").agg(
        total.alias("flights"),
        count("*").alias("carriers"),
        min_by(CARRIER, struct(-col("own"), CARRIER)).alias("leader"),
        (F.max("own") / total).alias("leader_share"),
        (F.sum(col("own") ** 2) / total**2).alias("concentration"),
    )


def late_streaks(flights: DataFrame, min_flights: int = 5) -> DataFrame:
    """Find runs of at least ``min_flights`` consecutive late departures on the same service."""
    service_key = [CARRIER, FLIGHT_NUMBER, ORIGIN, DEST]
    valid_flights = flights.dropna(subset=[*service_key, "fl_date"])
    streaks = find_runs(
        valid_flights.select(*service_key, "fl_date", "id", "dep_delay"),
        keys=service_key,
        order=["fl_date", "id"],
        condition=late_flag() == 1,
        min_length=min_flights,
        measures={
            "first": (F.min, struct("fl_date", "id")),
            "last_date": (F.max, col("fl_date")),
            "total_delay": (F.sum, col("dep_delay")),
        },
    )
    return streaks.select(
        *service_key,
        col("first.id").alias("first_id"),
        col("first.fl_date").alias("first_date"),
        "last_date",
        col("length").alias("flights"),
        "total_delay",
    )


def _join_airport_attribute(
    routes: DataFrame, airports: DataFrame, name: str, value: Column
) -> DataFrame:
    """Add an airport's ``value`` as ``origin_<name>`` and ``dest_<name>``, null if unmatched."""
    for prefix, join_key in (("origin", ORIGIN), ("dest", DEST)):
        airport_lookup = airports.select(
            col("id").alias(join_key), value.alias(f"{prefix}_{name}")
        )
        routes = routes.join(airport_lookup, join_key, "left")
    return routes
