"""The five analytical models, built on the flight table and the airport dimension.

Flights are aggregated before joining, so even a hub with a third of the traffic causes no join
skew. Ties are broken by airport or airline code, which makes each model deterministic.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    desc_nulls_first,
    lit,
    stack,
)

from flightmart.functions.flights import late_flag, location
from flightmart.operators.ranking import get_top_n_per_group
from flightmart.schemas import CARRIER, DEST, ORIGIN

HUB_COUNT = 5


def compute_airport_traffic(flights: DataFrame) -> DataFrame:
    """Count departures and arrivals per airport code in one scan, with 0 where there are none."""
    departure = (col(ORIGIN), lit(True))
    arrival = (col(DEST), lit(False))
    endpoints = flights.select(
        stack(lit(2), *departure, *arrival).alias("airport", "leaves")
    )
    return (
        endpoints.dropna()
        .groupBy("airport")
        .agg(
            count_if("leaves").alias("flights_from"),
            count_if(~col("leaves")).alias("flights_to"),
        )
    )


def with_location(df: DataFrame, airports: DataFrame) -> DataFrame:
    """Add ``location`` after the ``airport`` column, dropping codes that are not in ``airports``."""
    locations = airports.select(
        col("id").alias("airport"), location().alias("location")
    )
    return locations.join(df, "airport")


def sort_by_traffic(traffic: DataFrame) -> DataFrame:
    """Sort airports by departures, then arrivals, both descending."""
    return traffic.orderBy(desc("flights_from"), desc("flights_to"), "airport")


def get_top_airports(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return location, departures and arrivals per known airport with flights, busiest first."""
    return sort_by_traffic(with_location(compute_airport_traffic(flights), airports))


def get_hubs(traffic: DataFrame, hub_count: int = HUB_COUNT) -> DataFrame:
    """Return the ``hub_count`` airports with the most departures, ignoring arrivals."""
    origins = traffic.filter(col("flights_from") > 0)
    return origins.orderBy(desc("flights_from"), "airport").limit(hub_count)


def filter_hub_flights(
    flights: DataFrame, traffic: DataFrame, hub_count: int = HUB_COUNT
) -> DataFrame:
    """Return flights departing from a hub. Broadcasts at most ``hub_count`` airport codes."""
    hub_codes = get_hubs(traffic, hub_count).select(col("airport").alias("_hub"))
    return flights.join(broadcast(hub_codes), col(ORIGIN) == col("_hub"), "left_semi")


def sort_by_delay_desc(airlines: DataFrame) -> DataFrame:
    """Sort airlines by average departure delay, descending with nulls first."""
    delay_desc = desc_nulls_first("average_departure_delay")
    return airlines.orderBy(delay_desc, asc_nulls_last("airline_code"))


def compute_avg_delay_per_airline(flights: DataFrame) -> DataFrame:
    """Compute each airline's average departure delay; early departures count as negative."""
    by_airline = flights.groupBy(col(CARRIER).alias("airline_code"))
    return sort_by_delay_desc(
        by_airline.agg(avg("dep_delay").alias("average_departure_delay"))
    )


def compute_airline_delay_per_airport(flights: DataFrame) -> DataFrame:
    """Compute the departure count and average departure delay per origin and airline."""
    return flights.groupBy(
        col(ORIGIN).alias("airport"), col(CARRIER).alias("airline")
    ).agg(
        count("*").alias("flights"), avg("dep_delay").alias("average_departure_delay")
    )


def select_best_airlines(delays: DataFrame, airports: DataFrame) -> DataFrame:
    """Select the row with the lowest average delay per airport and add the airport's location."""
    order_by = [asc_nulls_last("average_departure_delay"), asc_nulls_last("airline")]
    return with_location(
        get_top_n_per_group(delays, ["airport"], order_by, 1).drop("rank"), airports
    )


def find_least_delay_airline_per_airport(
    flights: DataFrame, airports: DataFrame
) -> DataFrame:
    """Find the airline with the lowest average departure delay at each origin in ``flights``."""
    return select_best_airlines(
        compute_airline_delay_per_airport(flights), airports
    ).drop("flights")


def label_late_flights(flights: DataFrame, threshold_minutes: int = 0) -> DataFrame:
    """Add ``is_late``: 1 if the departure delay exceeds ``threshold_minutes``, else 0."""
    return flights.withColumn("is_late", late_flag(threshold_minutes))
