"""Query entry points that load tables from a data directory and run each analysis."""

from pyspark.sql import DataFrame, SparkSession

from flightmart.analytics import (
    airlines,
    airports,
    congestion,
    connections,
    rotations,
    routes,
    sketches,
)
from flightmart.plans.cleaning import clean_flights
from flightmart.sources.datasets import load_table, load_stored_tables
from flightmart.sources.warehouse import create_scratch_warehouse


def carrier_monthly_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines each month by share of late departures."""
    return airlines.monthly_punctuality(load_table(spark, data_dir, "stored_flights"))


def airline_ranking_all_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines by mean departure delay at each airport where they have enough flights."""
    return airlines.ranking_per_airport(*load_stored_tables(spark, data_dir))


def best_airline_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best airline's margin and its z-score at each of the five busiest airports."""
    return airlines.best_airline_margins(*load_stored_tables(spark, data_dir))


def delay_cause_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each airline's delay minutes by cause."""
    return airlines.delay_cause_breakdown(load_table(spark, data_dir, "stored_flights"))


def cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cancelled and diverted flights that cleaning drops by airline, month and reason."""
    return airlines.cancellation_rates(load_table(spark, data_dir, "raw_flights"))


def carrier_delay_vs_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airline's delay with other airlines leaving the same airport on the same day."""
    return airlines.delay_vs_peers(load_table(spark, data_dir, "stored_flights"))


def delay_by_weekday_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate departure delay by airport, weekday and hour."""
    return airports.delay_by_weekday_and_hour(
        load_table(spark, data_dir, "raw_flights")
    )


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up departures and delay by airport, with city and state subtotals and a grand total."""
    return airports.traffic_rollup(*load_stored_tables(spark, data_dir))


def year_over_year_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare airport departures, rank and delay between stored flights and the new yearly file."""
    new_flights = clean_flights(load_table(spark, data_dir, "raw_flights"))
    return airports.compare_periods(
        load_table(spark, data_dir, "stored_flights"), new_flights
    )


def delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median and tail percentiles of departure delay per airport."""
    return airports.delay_percentiles(load_table(spark, data_dir, "stored_flights"))


def worst_delays_per_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most delayed departures per airport."""
    return airports.worst_delays(load_table(spark, data_dir, "stored_flights"))


def airport_rolling_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily departures and delay per airport, with rolling 7-day aggregates."""
    return airports.rolling_delay(load_table(spark, data_dir, "stored_flights"))


def airport_disruption_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days when an airport's delay far exceeded its baseline, with weather delay minutes."""
    return airports.disruption_days(load_table(spark, data_dir, "stored_flights"))


def route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic, delay and schedule padding per route."""
    return routes.route_performance(*load_stored_tables(spark, data_dir))


def state_to_state_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flights and miles by origin and destination state."""
    return routes.state_to_state_flows(*load_stored_tables(spark, data_dir))


def route_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leading airline and market concentration for each airport pair."""
    return routes.route_competition(load_table(spark, data_dir, "stored_flights"))


def late_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more consecutive late departures on the same service."""
    return routes.late_streaks(load_table(spark, data_dir, "stored_flights"))


def taxi_out_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean taxi-out time by airport and number of other aircraft already taxiing."""
    return congestion.taxi_out_congestion(load_table(spark, data_dir, "raw_flights"))


def peak_flights_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's peak concurrent flights, a lower bound on its fleet size."""
    return congestion.peak_flights_under_way(load_table(spark, data_dir, "raw_flights"))


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scheduled connections, and those missed due to delays, per airport and airline."""
    return connections.missed_connections(load_table(spark, data_dir, "raw_flights"))


def delay_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much arrival delay propagates to the next leg of the same flight number."""
    return rotations.delay_carryover(load_table(spark, data_dir, "raw_flights"))


def aircraft_rotation_delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace late-aircraft delay back to the flight and airport where it originated."""
    return rotations.delay_chains(load_table(spark, data_dir, "raw_flights"))


def tail_number_delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace late-aircraft delay back by tail number, across flight numbers and days."""
    return rotations.aircraft_delay_chains(
        load_table(spark, data_dir, "aircraft_flights")
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail arrival delay per airline, monthly and overall, from sketches."""
    return sketches.arrival_delay_quantiles(
        load_table(spark, data_dir, "stored_flights")
    )


def approx_distinct_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per airport and month, then estimate distinct services from the sketches."""
    monthly_sketches = sketches.service_sketches(
        load_table(spark, data_dir, "stored_flights")
    )
    stored_sketches = create_scratch_warehouse(spark).replace(
        sketches.SERVICE_SKETCHES, monthly_sketches
    )
    return sketches.distinct_services(stored_sketches)


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airline routes with at least 0.2% of all flights."""
    return sketches.frequent_routes(load_table(spark, data_dir, "stored_flights"))
