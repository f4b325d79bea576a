"""Shortest paths and earliest arrivals over any number of legs.

Each iteration extends only the frontier: the journeys that improved in the previous iteration.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct, when

from flightmart.functions.flights import scheduled_departure
from flightmart.functions.parsing import minute_to_timestamp, parse_date, parse_int
from flightmart.functions.rules import any_of
from flightmart.operators.iteration import iterate_until_converged
from flightmart.plans.cleaning import select_operated_flights
from flightmart.schemas import DEST, ORIGIN
from flightmart.sources.scratch import materialized


def shortest_journeys(flights: DataFrame) -> DataFrame:
    """Return the minimum legs and minimum miles between each pair of connected airports.

    The two minimums may come from different paths.
    """
    valid_flights = flights.filter((col(ORIGIN) != col(DEST)) & (col("distance") > 0))
    with materialized(
        valid_flights.groupBy(ORIGIN, DEST).agg(F.min("distance").alias("miles"))
    ) as legs:
        return _find_shortest_paths(legs)


def _find_shortest_paths(legs: DataFrame) -> DataFrame:
    direct_journeys = legs.select(
        col(ORIGIN).alias("from_airport"),
        col(DEST).alias("to_airport"),
        lit(1).alias("fewest_legs"),
        col("miles").cast("bigint").alias("fewest_miles"),
    )

    def extend_by_one_leg(frontier: DataFrame) -> DataFrame:
        join_condition = (col("to_airport") == col(ORIGIN)) & (
            col("from_airport") != col(DEST)
        )
        return frontier.join(legs, join_condition).select(
            "from_airport",
            DEST,
            col("fewest_legs") + 1,
            col("fewest_miles") + col("miles"),
        )

    return _relax_until_converged(
        direct_journeys, ["from_airport", "to_airport"], extend_by_one_leg
    )


def find_earliest_arrivals(
    raw: DataFrame, hub: str | None = None, min_layover: int = 45
) -> DataFrame:
    """Return the earliest scheduled arrival from ``hub`` at each reachable airport, per day.

    The hub defaults to the origin with the most flights.
    """
    with materialized(_build_timetable(raw)) as timetable:
        hub = _get_busiest_origin(timetable) if hub is None else hub
        # Exclude legs back to the hub, since every flight from it can already be taken directly.
        legs = timetable.filter(col("dest") != hub).withColumnRenamed("dest", "airport")
        direct_legs = legs.filter(col("origin") == hub).groupBy("fl_date", "airport")

        def extend_by_one_leg(frontier: DataFrame) -> DataFrame:
            layovers = frontier.withColumnRenamed("airport", "origin")
            meets_min_layover = col("departs") >= col("arrival") + min_layover
            connections = legs.join(layovers, ["fl_date", "origin"]).filter(
                meets_min_layover
            )
            return connections.select("fl_date", "airport", "arrives")

        with materialized(
            direct_legs.agg(F.min("arrives").alias("arrival"))
        ) as direct_arrivals:
            earliest_arrivals = _relax_until_converged(
                direct_arrivals, ["fl_date", "airport"], extend_by_one_leg
            )
    return earliest_arrivals.select(
        "fl_date",
        "airport",
        lit(hub).cast("string").alias("hub"),
        minute_to_timestamp(col("arrival")).alias("earliest_arrival"),
    )


def _build_timetable(raw: DataFrame) -> DataFrame:
    """Return the earliest arrival and flight count per day, route and departure minute."""
    key_columns = {
        "fl_date": parse_date("fl_date"),
        "origin": col("origin"),
        "dest": col("dest"),
        "departs": scheduled_departure(),
    }
    flights = select_operated_flights(
        raw, {**key_columns, "minutes": parse_int("crs_elapsed_time")}
    )
    return (
        flights.filter(col("minutes") > 0)
        .groupBy(*key_columns)
        .agg(
            (col("departs") + F.min("minutes")).alias("arrives"),
            count("*").alias("flights"),
        )
    )


def _get_busiest_origin(timetable: DataFrame) -> str | None:
    departures = timetable.groupBy("origin").agg(F.sum("flights").alias("flights"))
    return departures.agg(min_by("origin", struct(-col("flights"), "origin"))).first()[
        0
    ]


def _relax_until_converged(
    initial: DataFrame, keys: Sequence[str], extend: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``extend`` until convergence, keeping the minimum of each non-key column per key."""
    cost_columns = [name for name in initial.columns if name not in keys]
    is_improved = any_of(
        ~F.min(cost).eqNullSafe(F.min(when(col("known"), col(cost))))
        for cost in cost_columns
    )

    def relax(state: DataFrame) -> DataFrame:
        candidates = extend(state.filter("changed")).withColumn("known", lit(False))
        existing = state.drop("changed").withColumn("known", lit(True))
        min_costs = [F.min(cost).alias(cost) for cost in cost_columns]
        return (
            existing.union(candidates)
            .groupBy(*keys)
            .agg(*min_costs, is_improved.alias("changed"))
        )

    return iterate_until_converged(initial.withColumn("changed", lit(True)), relax)
