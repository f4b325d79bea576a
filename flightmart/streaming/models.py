"""Streaming versions of the top-airports and best-airline models.

Both keep totals for every airport code and join ``airports_table`` last, so an airport added to
the dimension later appears with its full history.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from flightmart.incremental.lookups import find_newer_reports, find_new_rows
from flightmart.jobs import build
from flightmart.plans.cleaning import filter_completed_records
from flightmart.plans.models import compute_airport_traffic, with_location
from flightmart.plans.reports import select_keyed_reports
from flightmart.plans.totals import (
    TOTALS_DDL,
    merge_totals,
    get_best_airlines_at_hubs,
    compute_delay_totals,
)
from flightmart.schemas import (
    AIRPORTS,
    CARRIER,
    FLIGHT_KEY,
    FLIGHT_KEY_DDL,
    ORIGIN,
    Table,
)
from flightmart.sources.scratch import materialized
from flightmart.sources.warehouse import Release
from flightmart.streaming.flights import FLIGHT_STATUS, statuses
from flightmart.streaming.runner import StreamJob

LIVE_TOP_AIRPORTS = Table("live_top_airports", build.TOP_AIRPORTS.ddl)
TRAFFIC_TOTALS = Table(
    "live_traffic", "airport string, flights_from bigint, flights_to bigint"
)
PROCESSED_FLIGHTS = Table("live_traffic_flights", FLIGHT_KEY_DDL, "fl_date")

LIVE_BEST_AIRLINES = Table("live_best_airlines", build.BEST_AIRLINES.ddl)
DELAY_TOTALS = Table("live_delay_totals", TOTALS_DDL)
PROCESSED_STATUS = replace(FLIGHT_STATUS, name="live_delay_totals_status")


def flown_keys(reports: DataFrame) -> DataFrame:
    """Return the keys of flights reported as neither cancelled nor diverted."""
    return select_keyed_reports(filter_completed_records(reports)).select(*FLIGHT_KEY)


def add_traffic(batch: DataFrame, release: Release) -> None:
    """Add new flights to the departure and arrival counts per airport."""
    new_df = release.append(
        PROCESSED_FLIGHTS, find_new_rows(batch, release, PROCESSED_FLIGHTS)
    )
    combined_df = release.read(TRAFFIC_TOTALS).unionByName(
        compute_airport_traffic(new_df)
    )
    totals_df = combined_df.groupBy("airport").agg(
        *[F.sum(name).alias(name) for name in combined_df.columns[1:]]
    )
    totals_df = release.replace(TRAFFIC_TOTALS, totals_df)
    release.replace(LIVE_TOP_AIRPORTS, with_location(totals_df, release.read(AIRPORTS)))


def revise_best_airlines(batch: DataFrame, release: Release) -> None:
    """Retract superseded statuses from the totals, add the new ones, and recompute the ranking."""
    has_valid_delay = (
        col("status").isin("departed", "arrived") & col("dep_delay").isNotNull()
    )
    with materialized(
        find_newer_reports(batch, release, PROCESSED_STATUS)
    ) as changes_df:
        release.append(PROCESSED_STATUS, changes_df)
        combined_df = (
            release.read(DELAY_TOTALS)
            .unionByName(
                compute_delay_totals(
                    changes_df.select("superseded.*").filter(has_valid_delay), sign=-1
                )
            )
            .unionByName(compute_delay_totals(changes_df.filter(has_valid_delay)))
        )
        totals_df = release.replace(
            DELAY_TOTALS, merge_totals(combined_df, ORIGIN, CARRIER)
        )
    release.replace(
        LIVE_BEST_AIRLINES, get_best_airlines_at_hubs(totals_df, release.read(AIRPORTS))
    )


TOP_AIRPORTS = StreamJob(
    LIVE_TOP_AIRPORTS, flown_keys, add_traffic, (TRAFFIC_TOTALS, PROCESSED_FLIGHTS)
)
BEST_AIRLINE_JOB = StreamJob(
    LIVE_BEST_AIRLINES, statuses, revise_best_airlines, (DELAY_TOTALS, PROCESSED_STATUS)
)
