"""Entry points that run the data quality audits on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from flightmart.plans.cleaning import clean_flights
from flightmart.quality import completeness, drift, keys, profiling, repairs, values
from flightmart.sources.datasets import load_table, load_stored_tables


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each carrier's raw records remaining after each cleaning stage."""
    return profiling.compute_cleaning_funnel(load_table(spark, data_dir, "raw_flights"))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null, distinct and unparseable counts, max length and mode per raw column."""
    return profiling.raw_column_profile(load_table(spark, data_dir, "raw_flights"))


def airport_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airport codes in the reports that are null or have conflicting names."""
    return keys.airport_key_violations(load_table(spark, data_dir, "flight_reports"))


def repeated_flight_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate flight keys, distinguishing harmless duplicates from conflicting versions."""
    return keys.repeated_flight_keys(load_table(spark, data_dir, "raw_flights"))


def orphan_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored flights whose origin or destination is not in the airport dimension."""
    return keys.orphan_flights(*load_stored_tables(spark, data_dir))


def check_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored flights with a negative duration, distance or delay cause."""
    return values.check_rule_violations(load_table(spark, data_dir, "stored_flights"))


def timing_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored flights with inconsistent durations and delays."""
    return values.find_timing_inconsistencies(
        load_table(spark, data_dir, "stored_flights")
    )


def air_time_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored flights whose air time is an outlier for their route."""
    return values.air_time_outliers(load_table(spark, data_dir, "stored_flights"))


def reconcile_reports_with_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights that differ between the latest carrier reports and the official file."""
    reports = load_table(spark, data_dir, "flight_reports")
    raw = load_table(spark, data_dir, "raw_flights")
    return completeness.reconcile_reports_with_file(reports, raw)


def reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days until flight records are final, which sets the reload lookback window."""
    return completeness.reporting_lag(load_table(spark, data_dir, "flight_reports"))


def service_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of a week or more on a carrier's route, from suspended service or missing data."""
    return completeness.service_gaps(load_table(spark, data_dir, "stored_flights"))


def discarded_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each carrier's calendar and clock columns contradict its dates and delays."""
    return values.discarded_column_audit(load_table(spark, data_dir, "raw_flights"))


def measure_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's distribution drift between the stored load and the new file."""
    new_flights = clean_flights(load_table(spark, data_dir, "raw_flights"))
    return drift.measure_drift(
        load_table(spark, data_dir, "stored_flights"), new_flights
    )


def airport_code_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unknown airport codes in the stored flights, with suggested corrections."""
    return repairs.airport_code_repairs(*load_stored_tables(spark, data_dir))


def recoverable_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover dropped records by deriving their one missing timing value from the others."""
    return repairs.recover_flights(load_table(spark, data_dir, "raw_flights"))
