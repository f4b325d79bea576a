"""Entry points that run the incremental jobs on a data directory.

Each function runs its job against a new warehouse in the shared directory and returns the output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from flightmart.incremental import airports, backfill, files, flights, hub_delays
from flightmart.plans.cleaning import clean_flights
from flightmart.schemas import AIRPORTS, FLIGHT_COLUMNS, FLIGHTS
from flightmart.sources.datasets import load_table, load_stored_tables
from flightmart.sources.warehouse import create_scratch_warehouse


def merge_flight_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the reports into a copy of the stored flights and return it with ``previous_id``."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.replace(
        FLIGHTS, load_table(spark, data_dir, "stored_flights"), by_date=True
    )
    is_existing = col("id") <= flights.highest_id(warehouse)
    flights.merge_reports(load_table(spark, data_dir, "flight_reports"), warehouse)
    previous_id = when(is_existing, col("id")).alias("previous_id")
    return warehouse.read(FLIGHTS).select("id", previous_id, *FLIGHT_COLUMNS)


def replace_flight_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load flights from the reports, backfill from the yearly file and return a daily summary."""
    warehouse = create_scratch_warehouse(spark)
    for source, table_name in (("reports", "flight_reports"), ("file", "raw_flights")):
        backfill.replace_days(
            load_table(spark, data_dir, table_name), source, warehouse
        )
    return backfill.summarize_by_day(warehouse)


def load_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first half of the files, rerun on all of them and return the processed-files log."""
    lines = load_table(spark, data_dir, "flight_csv_lines")
    warehouse = create_scratch_warehouse(spark)
    file_names = lines.select("file_name").distinct().orderBy("file_name")
    for (midpoint,) in file_names.offset(file_names.count() // 2).take(1):
        files.load_new_archived_files(
            lines.filter(col("file_name") < midpoint), warehouse
        )
    files.load_new_archived_files(lines, warehouse)
    return warehouse.read(files.PROCESSED_FILES)


def upsert_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the yearly file into a copy of the stored airports and return each code's outcome."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.replace(AIRPORTS, load_table(spark, data_dir, "stored_airports"))
    return airports.upsert_airports(
        load_table(spark, data_dir, "raw_flights"), warehouse
    )


def airport_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD type 2 history of each airport's city and state."""
    history = airports.build_name_history(load_table(spark, data_dir, "flight_reports"))
    return create_scratch_warehouse(spark).replace(airports.NAME_HISTORY, history)


def incremental_model_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the yearly file month by month and return the mean delay per airline at hubs."""
    (stored_flights, stored_airports), warehouse = load_stored_tables(
        spark, data_dir
    ), create_scratch_warehouse(spark)
    hub_delays.upsert_flight_totals(
        stored_flights, "stored", stored_airports, warehouse
    )
    hub_delays.upsert_monthly_totals(
        clean_flights(load_table(spark, data_dir, "raw_flights")),
        stored_airports,
        warehouse,
    )
    return warehouse.read(hub_delays.HUB_DELAYS)
