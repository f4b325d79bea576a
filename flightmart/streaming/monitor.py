"""Data quality metrics for the report stream, per day and carrier."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, to_date

from flightmart.functions.flights import parse_flight_key, parse_measures
from flightmart.functions.rules import any_of, holds
from flightmart.incremental.lookups import find_new_rows
from flightmart.operators.integrity import mark_orphans
from flightmart.schemas import AIRPORTS, CARRIER, NON_NEGATIVE_MEASURES, Table
from flightmart.sources.scratch import materialized
from flightmart.sources.warehouse import Release, collect_distinct_dates
from flightmart.streaming.runner import StreamJob

_GROUP_KEYS = ("report_date", CARRIER)
_COUNT_COLUMNS = (
    "deliveries",
    "reports",
    "broken_keys",
    "unknown_airports",
    "negative_measures",
)

REPORT_QUALITY = Table(
    "report_quality",
    f"report_date date, {CARRIER} string, "
    + ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS),
    "report_date",
)
PROCESSED_REPORTS = Table(
    "report_quality_reports", "report_date date, report_id bigint", "report_date"
)


def findings(reports: DataFrame) -> DataFrame:
    """Flag row-level quality issues in each delivered report."""
    has_negative_measure = any_of(
        value < 0 for value in parse_measures(NON_NEGATIVE_MEASURES).values()
    )
    return reports.select(
        to_date("reported_at").alias("report_date"),
        CARRIER,
        "report_id",
        "origin",
        "dest",
        any_of(key_col.isNull() for key_col in parse_flight_key().values()).alias(
            "broken_key"
        ),
        holds(has_negative_measure).alias("negative_measure"),
    )


def add_findings(batch: DataFrame, release: Release) -> None:
    """Add new reports to the daily counts, validating codes against the current airports table."""
    days = collect_distinct_dates(batch, "report_date")
    delivery_counts_df = batch.groupBy(*_GROUP_KEYS).agg(count("*").alias("deliveries"))
    with materialized(
        find_new_rows(batch, release, PROCESSED_REPORTS, ["report_id"])
    ) as new_df:
        release.append(PROCESSED_REPORTS, new_df)
        flagged_df = mark_orphans(
            new_df, ["origin", "dest"], release.read(AIRPORTS).select("id")
        )
        has_unknown_airport = col("origin_is_orphan") | col("dest_is_orphan")
        issue_counts_df = flagged_df.groupBy(*_GROUP_KEYS).agg(
            count("*").alias("reports"),
            count_if("broken_key").alias("broken_keys"),
            count_if(has_unknown_airport).alias("unknown_airports"),
            count_if("negative_measure").alias("negative_measures"),
        )
        increments_df = delivery_counts_df.unionByName(
            issue_counts_df, allowMissingColumns=True
        )
        combined_df = release.read(REPORT_QUALITY, days).unionByName(increments_df)
        totals_df = combined_df.groupBy(*_GROUP_KEYS).agg(
            *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
        )
        release.replace_days(REPORT_QUALITY, totals_df, days)


QUALITY_MONITOR_JOB = StreamJob(
    REPORT_QUALITY, findings, add_findings, (PROCESSED_REPORTS,)
)
