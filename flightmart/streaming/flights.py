"""Streaming flight and departure tables. Each micro-batch writes only new or changed rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    date_format,
    expr,
    isnull,
    struct,
    when,
)

from flightmart.functions.flights import (
    flight_validation_rules,
    is_completed,
    parse_measures,
)
from flightmart.functions.parsing import parse_int, parse_number
from flightmart.functions.rules import holds
from flightmart.incremental.lookups import (
    find_newer_reports,
    lookup_by_keys,
    find_new_rows,
)
from flightmart.jobs.quarantine import REJECTED
from flightmart.operators.integrity import split_valid
from flightmart.operators.ranking import get_top_n_per_group
from flightmart.operators.running import with_min_following
from flightmart.plans.cleaning import filled_flights
from flightmart.plans.reports import (
    is_departure_report,
    select_keyed_reports,
    latest_reports,
)
from flightmart.schemas import FLIGHT_DDL, FLIGHT_KEY, FLIGHT_KEY_DDL, Table
from flightmart.session import run_concurrently
from flightmart.sources.warehouse import Release
from flightmart.streaming.runner import StreamJob

_REPORT_METADATA_DDL = "report_id bigint, reported_at timestamp_ntz"

LIVE_FLIGHTS = Table("live_flights", FLIGHT_DDL, "fl_date")
LIVE_REJECTED = Table("live_rejected_flights", REJECTED.ddl, "fl_date")
FLIGHT_STATUS = Table(
    "flight_status",
    f"{FLIGHT_KEY_DDL}, {_REPORT_METADATA_DDL}, status string, dep_delay int, arr_delay int",
    "fl_date",
)
FLIGHT_EVENTS = Table(
    "flight_events",
    f"{FLIGHT_KEY_DDL}, {_REPORT_METADATA_DDL}, departs boolean",
    "fl_date",
)
DEPARTURE_MATCHES = Table(
    "departure_matches",
    f"{_REPORT_METADATA_DDL}, {FLIGHT_KEY_DDL}, closing_report_id bigint, overdue boolean, "
    "closed_at timestamp_ntz",
    "fl_date",
)

OVERDUE_AFTER = "INTERVAL 24 HOURS"


def append_new_flights(batch: DataFrame, release: Release) -> None:
    """Split the batch into valid and rejected flights, and append the distinct new rows of each."""
    valid_df, rejected_df = split_valid(batch, flight_validation_rules())
    run_concurrently(
        batch.sparkSession,
        lambda: release.append(
            LIVE_FLIGHTS, find_new_rows(valid_df, release, LIVE_FLIGHTS)
        ),
        lambda: release.append(
            LIVE_REJECTED, find_new_rows(rejected_df, release, LIVE_REJECTED)
        ),
    )


def statuses(reports: DataFrame) -> DataFrame:
    """Derive the flight ``status`` and delays from each report."""
    status = (
        when(parse_number("cancelled") == 1, "cancelled")
        .when(parse_number("diverted") == 1, "diverted")
        .when(~holds(is_completed()), "unknown")
        .when(parse_int("arr_delay").isNotNull(), "arrived")
        .otherwise("departed")
    )
    return select_keyed_reports(
        reports, {"status": status, **parse_measures(["dep_delay", "arr_delay"])}
    )


def upsert_statuses(batch: DataFrame, release: Release) -> None:
    """Append each flight's latest status; an older report never supersedes a newer one."""
    release.append(FLIGHT_STATUS, find_newer_reports(batch, release, FLIGHT_STATUS))


def events(reports: DataFrame) -> DataFrame:
    """Classify each report with a valid flight key as a departure or a closing report."""
    return select_keyed_reports(reports, {"departs": is_departure_report()})


def match_departures(events_df: DataFrame) -> DataFrame:
    """Match each departure to its earliest closing report within 24 hours, or flag it ``overdue``."""
    join_keys = [*FLIGHT_KEY, "reported_at"]
    # Aggregate reports with the same timestamp first, so any number of ties is handled.
    per_timestamp_df = events_df.groupBy(*join_keys).agg(
        F.min(when(~col("departs"), col("report_id"))).alias("closer")
    )
    closing_report = when(col("closer").isNotNull(), struct("reported_at", "closer"))
    minute_bucket = date_format("reported_at", "yyyy-MM-dd HH:mm")
    next_closing_df = with_min_following(
        per_timestamp_df,
        "closing",
        closing_report,
        FLIGHT_KEY,
        "reported_at",
        minute_bucket,
    )
    is_within_deadline = col("closing.reported_at") <= col("reported_at") + expr(
        OVERDUE_AFTER
    )
    closed_df = next_closing_df.filter(is_within_deadline).selectExpr(
        *join_keys,
        "closing.closer AS closing_report_id",
        "closing.reported_at AS closed_at",
    )
    matched_df = events_df.filter("departs").join(closed_df, join_keys, "left")
    return matched_df.withColumn("overdue", isnull("closing_report_id"))


def rematch_flights(batch: DataFrame, release: Release) -> None:
    """Recompute matches for the batch's flights, since a late report can close an overdue one."""
    stored_events_df = lookup_by_keys(batch, release, FLIGHT_EVENTS)
    new_events_df = release.append(
        FLIGHT_EVENTS, batch.distinct().join(stored_events_df, "report_id", "anti")
    )
    stored_matches_df = lookup_by_keys(new_events_df, release, DEPARTURE_MATCHES)
    affected_events_df = stored_events_df.join(
        new_events_df, list(FLIGHT_KEY), "semi"
    ).unionByName(new_events_df)
    matches_df = match_departures(affected_events_df).select(*stored_matches_df.columns)
    release.append(DEPARTURE_MATCHES, matches_df.subtract(stored_matches_df))


def best_matches(matches: DataFrame) -> DataFrame:
    """Return each departure's current match. New reports can only move its closing time earlier."""
    order_by = [asc_nulls_last("closed_at"), asc("closing_report_id")]
    return get_top_n_per_group(matches, ["report_id"], order_by, 1).drop(
        "closed_at", "rank"
    )


INGEST_JOB = StreamJob(
    LIVE_FLIGHTS, filled_flights, append_new_flights, (LIVE_REJECTED,)
)
LATEST_STATUS_JOB = StreamJob(
    FLIGHT_STATUS, statuses, upsert_statuses, current=latest_reports
)
DEPARTURE_MATCH_JOB = StreamJob(
    DEPARTURE_MATCHES, events, rematch_flights, (FLIGHT_EVENTS,), current=best_matches
)
