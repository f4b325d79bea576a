"""Audits of primary, natural and foreign keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from flightmart.functions.flights import parse_flight_key, parse_measures
from flightmart.operators.integrity import key_violations, orphans
from flightmart.operators.projection import build_fingerprint_columns, select_once
from flightmart.plans.cleaning import extract_airports, filter_completed_records
from flightmart.schemas import (
    DEST,
    FLIGHT_COLUMNS,
    FLIGHT_KEY,
    ORIGIN,
    RAW_AIRPORT_COLUMNS,
    RAW_COLUMNS,
)
from flightmart.sources.scratch import materialize


def airport_key_violations(reports: DataFrame) -> DataFrame:
    """Return each name variant of a null or ambiguous airport code, with its occurrence count."""
    distinct_reports = (
        filter_completed_records(reports)
        .select("report_id", *RAW_AIRPORT_COLUMNS)
        .distinct()
    )
    variants = materialize(
        extract_airports(distinct_reports)
        .groupBy("id", "city", "state")
        .agg(count("*").alias("mentions"))
    )
    invalid_keys = key_violations(variants, ["id"]).toDF("broken_id", "variants")
    violation_type = when(col("id").isNull(), "null_key").otherwise("repeated_key")
    return variants.join(invalid_keys, col("id").eqNullSafe(col("broken_id"))).select(
        "id", "city", "state", violation_type.alias("violation"), "mentions", "variants"
    )


def repeated_flight_keys(raw: DataFrame) -> DataFrame:
    """Find duplicate flight keys and count their rows and distinct raw and typed versions.

    A flight with more than one typed version remains duplicated after deduplication. Counts are
    aggregated in stages, so a hot key's records stay distributed across tasks.
    """
    fingerprint_cols = build_fingerprint_columns(RAW_COLUMNS)
    parsed = select_once(
        raw, {**parse_flight_key(), **parse_measures(), **fingerprint_cols}
    )
    return (
        parsed.dropna(subset=FLIGHT_KEY)
        .groupBy(*FLIGHT_COLUMNS)
        .agg(
            count("*").alias("row_count"),
            count_distinct(*fingerprint_cols).alias("raw_versions"),
        )
        .groupBy(*FLIGHT_KEY)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("raw_versions").alias("raw_versions"),
            count("*").alias("typed_versions"),
        )
        .filter(col("row_count") > 1)
    )


def orphan_flights(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return one row per flight origin or destination that is missing from the airport dimension."""
    unmatched = orphans(
        flights.select("id", ORIGIN, DEST), [ORIGIN, DEST], airports.select("id")
    )
    return unmatched.withColumnRenamed("missing_key", "airport")
