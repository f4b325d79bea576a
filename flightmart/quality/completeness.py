"""Completeness audits for missing and late-arriving data."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    lag,
    when,
)

from flightmart.functions.flights import parse_flight_key, parse_measures
from flightmart.operators.projection import select_once
from flightmart.plans.reports import select_keyed_reports, latest_reports
from flightmart.schemas import CARRIER, DEST, FLAGS, FLIGHT_KEY, MEASURES, ORIGIN
from flightmart.sources.warehouse import collect_distinct_dates


def reconcile_reports_with_file(reports: DataFrame, raw: DataFrame) -> DataFrame:
    """Find flights that are in only one source, or whose latest report matches no file record.

    Only dates present in both sources are compared, and that filter is pushed down to both scans.
    The sources are unioned and aggregated rather than joined, so hot keys are reduced map-side.
    """
    raw = _filter_by_dates(
        raw, collect_distinct_dates(select_keyed_reports(reports), "fl_date")
    )
    reports = _filter_by_dates(
        reports,
        collect_distinct_dates(
            select_once(raw, parse_flight_key()).dropna(), "fl_date"
        ),
    )

    value_cols = parse_measures([*FLAGS, *MEASURES])
    file_records = select_once(raw, {**parse_flight_key(), **value_cols}).dropna(
        subset=FLIGHT_KEY
    )
    combined = latest_reports(select_keyed_reports(reports, value_cols)).unionByName(
        file_records, True
    )
    in_reports = col("report_id").isNotNull()
    in_file = col("file_rows") > 0
    comparison = (
        combined.groupBy(*FLIGHT_KEY, *value_cols)
        .agg(
            F.max("report_id").alias("report_id"),
            count_if(~in_reports).alias("file_rows"),
        )
        .groupBy(*FLIGHT_KEY)
        .agg(
            bool_or(in_reports & in_file).alias("agrees"),
            F.max("report_id").alias("report_id"),
            F.sum("file_rows").alias("file_rows"),
        )
    )
    finding = (
        when(~in_file, "reports_only")
        .when(~in_reports, "file_only")
        .otherwise("differs")
    )
    return comparison.filter(~col("agrees")).select(
        *FLIGHT_KEY, finding.alias("finding"), "report_id", "file_rows"
    )


def reporting_lag(reports: DataFrame) -> DataFrame:
    """Count each carrier's flights by days until their last report, with the cumulative share."""
    lag_days = datediff(F.max("reported_at").cast("date"), "fl_date")
    flight_lags = (
        select_keyed_reports(reports)
        .groupBy(*FLIGHT_KEY)
        .agg(lag_days.alias("lag_days"))
    )
    lag_counts = flight_lags.groupBy(CARRIER, "lag_days").agg(
        count("*").alias("flights")
    )
    carrier_window = Window.partitionBy(CARRIER)
    cumulative_flights = F.sum("flights").over(carrier_window.orderBy("lag_days"))
    return lag_counts.withColumn(
        "settled_share", cumulative_flights / F.sum("flights").over(carrier_window)
    )


def service_gaps(flights: DataFrame, min_days: int = 7) -> DataFrame:
    """Find gaps of at least ``min_days`` days between consecutive flights on a carrier's route."""
    route_key = [CARRIER, ORIGIN, DEST]
    service_dates = flights.select(*route_key, "fl_date").dropna().distinct()
    previous_date = lag("fl_date").over(
        Window.partitionBy(*route_key).orderBy("fl_date")
    )
    gaps = service_dates.withColumn("previous", previous_date).select(
        *route_key,
        date_add("previous", 1).alias("gap_start"),
        date_sub("fl_date", 1).alias("gap_end"),
        (datediff("fl_date", "previous") - 1).alias("gap_days"),
    )
    return gaps.filter(col("gap_days") >= min_days)


def _filter_by_dates(df: DataFrame, dates: list[date]) -> DataFrame:
    return df.filter(col("fl_date").isin([day.isoformat() for day in dates]))
