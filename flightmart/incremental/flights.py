"""Incremental flight table updates that read and rewrite only the affected date partitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from flightmart.functions.flights import (
    flight_validation_rules,
    is_completed,
    parse_flight_key,
    parse_measures,
)
from flightmart.functions.parsing import parse_number
from flightmart.functions.rules import all_of, any_of
from flightmart.incremental.lookups import find_newer_reports
from flightmart.operators.joins import broadcast_if_small
from flightmart.operators.numbering import with_gapless_ids
from flightmart.plans.reports import select_keyed_reports, latest_reports
from flightmart.schemas import (
    FLIGHT_KEY,
    FLIGHT_KEY_DDL,
    FLIGHTS,
    MEASURES,
    REPORT_DDL,
    Table,
)
from flightmart.session import run_concurrently
from flightmart.sources.scratch import Workspace, workspace
from flightmart.sources.warehouse import Release, Warehouse, collect_distinct_dates

UNAPPLIED_REPORTS = Table("unapplied_reports", f"{REPORT_DDL}, reason string")
LATEST_REPORTS = Table(
    "merged_reports",
    f"{FLIGHT_KEY_DDL}, report_id bigint, reported_at timestamp_ntz, action string",
    date_column="fl_date",
)
DISPLACED_FLIGHTS = Table("displaced_flights", FLIGHTS.ddl, date_column="fl_date")


def highest_id(warehouse: Warehouse) -> int:
    """Return the highest flight id assigned so far. Scans the table only after a full reload."""
    high_water_mark = warehouse.properties(FLIGHTS).get("highest_id")
    return high_water_mark or max(
        warehouse.read(FLIGHTS).agg(F.max("id")).first()[0] or 0, 0
    )


def assign_new_ids(
    df: DataFrame, warehouse: Warehouse, release: Release, scratch: Workspace
) -> DataFrame:
    """Materialize ``df`` with previously unused flight ids and reserve them in ``release``."""
    max_id = highest_id(warehouse)
    with_ids = with_gapless_ids(df, max_id + 1, scratch.new_path())
    release.note(FLIGHTS, highest_id=max_id + with_ids.count())
    return with_ids


def merge_reports(reports: DataFrame, warehouse: Warehouse) -> None:
    """Merge the latest report for each flight into the flight table.

    A cancellation or diversion deletes the flight. A complete, valid report is upserted: it
    replaces all of the flight's stored rows with one that keeps their lowest id, or is inserted
    with a new id. Any other latest report leaves the flight as originally loaded and is
    quarantined in ``unapplied_reports``, as is every report with an incomplete key.

    Each flight's latest report and the original rows it displaced are kept as merge state. Apart
    from new ids, the result is therefore the same however reports are batched, ordered or
    redelivered. A full reload of the table resets this state.
    """
    spark = warehouse.spark
    warehouse.create_tables(FLIGHTS, UNAPPLIED_REPORTS)
    with workspace(spark) as scratch, warehouse.release() as release:
        if not release.properties(FLIGHTS).get("merged"):
            for table in (LATEST_REPORTS, DISPLACED_FLIGHTS):
                release.clear(table)
            release.note(FLIGHTS, merged=True)
        latest = scratch.store(_get_latest_actions(reports))
        new_reports = find_newer_reports(latest, release, LATEST_REPORTS)
        new_reports = assign_new_ids(new_reports, warehouse, release, scratch)
        changes = new_reports.filter(
            col("action").isNotNull() | col("superseded.action").isNotNull()
        )
        dates = collect_distinct_dates(changes, "fl_date")
        flights, displaced = _merge_changes(
            release.read(FLIGHTS, dates),
            release.read(DISPLACED_FLIGHTS, dates),
            changes,
        )
        invalid = new_reports.filter(col("action").isNull())
        unapplied = _get_unapplied_reports(
            reports, invalid, release.read(UNAPPLIED_REPORTS)
        )
        run_concurrently(
            spark,
            lambda: release.replace_days(FLIGHTS, flights, dates),
            lambda: release.replace_days(DISPLACED_FLIGHTS, displaced, dates),
            lambda: release.append(LATEST_REPORTS, new_reports),
            lambda: release.append(UNAPPLIED_REPORTS, unapplied),
        )


def _get_latest_actions(reports: DataFrame) -> DataFrame:
    is_cancelled_or_diverted = (parse_number("cancelled") == 1) | (
        parse_number("diverted") == 1
    )
    columns = {
        "withdrawn": is_cancelled_or_diverted,
        "completed": is_completed(),
        **parse_measures(),
    }
    not_null_checks = [col(name).isNotNull() for name in MEASURES]
    is_valid = all_of(
        [col("completed"), *not_null_checks, *flight_validation_rules().values()]
    )
    action = when(col("withdrawn"), "delete").when(is_valid, "upsert")
    return latest_reports(select_keyed_reports(reports, columns)).withColumn(
        "action", action
    )


def _merge_changes(
    existing: DataFrame, displaced: DataFrame, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply ``changes`` and return the updated flights and displaced original rows."""
    key = list(FLIGHT_KEY)
    existing_ids = (
        existing.union(displaced).groupBy(*key).agg(F.min("id").alias("known_id"))
    )
    upserts = changes.filter(col("action") == "upsert").join(existing_ids, key, "left")
    upserts = upserts.withColumn("id", coalesce("known_id", "id")).select(
        *existing.columns
    )
    reverts = changes.filter(col("action").isNull())
    first_changes = changes.filter(col("superseded.action").isNull())
    unchanged = existing.join(changes, key, "anti")
    restored = displaced.join(reverts, key, "semi")
    return (
        upserts.unionByName(unchanged).unionByName(restored),
        displaced.join(reverts, key, "anti").unionByName(
            existing.join(first_changes, key, "semi")
        ),
    )


def _get_unapplied_reports(
    reports: DataFrame, invalid: DataFrame, quarantined: DataFrame
) -> DataFrame:
    has_null_key = any_of(key_col.isNull() for key_col in parse_flight_key().values())
    reasons = invalid.select("report_id", lit("incomplete_or_invalid").alias("reason"))
    return (
        reports.join(broadcast_if_small(reasons), "report_id", "left")
        .withColumn(
            "reason", when(has_null_key, "no_flight_key").otherwise(col("reason"))
        )
        .dropna(subset="reason")
        .distinct()
        .join(quarantined, "report_id", "left_anti")
    )
