"""Delay totals per origin and carrier, the only flight data that the hub models need.

Totals are additive and cover every airport, so the models can be updated incrementally for new
and retracted flights without rereading history, even when the set of hubs changes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from flightmart.plans.models import select_best_airlines, filter_hub_flights, get_hubs
from flightmart.schemas import CARRIER, ORIGIN

TOTALS_DDL = f"{ORIGIN} string, {CARRIER} string, flights bigint, delays bigint, delay_sum bigint"


def compute_delay_totals(flights: DataFrame, *keys: Column, sign: int = 1) -> DataFrame:
    """Compute flight count, non-null delay count and delay sum per origin, carrier and ``keys``.

    Pass ``sign=-1`` to get negated totals that retract these flights.
    """
    return flights.groupBy(*keys, ORIGIN, CARRIER).agg(
        (sign * count("*")).alias("flights"),
        (sign * count("dep_delay")).alias("delays"),
        (sign * F.sum("dep_delay")).alias("delay_sum"),
    )


def merge_totals(totals: DataFrame, *keys: str | Column) -> DataFrame:
    """Sum totals by ``keys``, drop groups with no flights and add ``average_departure_delay``."""
    sum_exprs = [F.sum(name).alias(name) for name in ("flights", "delays", "delay_sum")]
    merged = totals.groupBy(*keys).agg(*sum_exprs).filter(col("flights") > 0)
    return merged.withColumn(
        "average_departure_delay", try_divide("delay_sum", "delays")
    )


def get_airline_delays_at_hubs(totals: DataFrame, airports: DataFrame) -> DataFrame:
    """Return each airline's departures and average delay across the busiest known origins."""
    departures = totals.groupBy(col(ORIGIN).alias("airport")).agg(
        F.sum("flights").alias("flights_from")
    )
    known_origins = departures.join(airports, col("airport") == col("id"), "left_semi")
    return merge_totals(
        filter_hub_flights(totals, known_origins), col(CARRIER).alias("airline_code")
    )


def get_best_airlines_at_hubs(totals: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the airline with the lowest average delay at each hub.

    Airlines are ranked at every airport before filtering to hubs, so ``totals`` is read only once.
    """
    delays = merge_totals(
        totals, col(ORIGIN).alias("airport"), col(CARRIER).alias("airline")
    )
    departures = F.sum("flights").over(Window.partitionBy("airport"))
    return get_hubs(
        select_best_airlines(delays.withColumn("flights_from", departures), airports)
    )
