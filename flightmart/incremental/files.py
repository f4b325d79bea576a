"""Incremental file ingestion that loads each file and each flight exactly once.

New flights and the processed-files log are published atomically, so an interrupted run is either
fully committed or has no effect.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from flightmart.incremental.flights import assign_new_ids
from flightmart.incremental.lookups import find_new_rows
from flightmart.operators.joins import broadcast_if_small
from flightmart.plans.cleaning import get_valid_flights
from flightmart.schemas import FLIGHT_COLUMNS, FLIGHTS, Table
from flightmart.session import run_concurrently
from flightmart.sources.archive import read_archive
from flightmart.sources.deliveries import CsvFiles
from flightmart.sources.headers import Deliveries
from flightmart.sources.scratch import create_literal_df, workspace
from flightmart.sources.warehouse import Warehouse

PROCESSED_FILES = Table(
    "handled_files", "file_name string, status string, flights_added bigint"
)


def load_new_files(source: CsvFiles, warehouse: Warehouse) -> None:
    """Load the files in ``source`` not yet listed in ``handled_files``; no others are opened."""
    spark = warehouse.spark
    listing = create_literal_df(
        spark, [(name,) for name in source.uris(spark)], "file_name string"
    )
    pending = [
        row.file_name for row in _filter_unprocessed(listing, warehouse).collect()
    ]
    if pending:
        _load_deliveries(source.read(spark, pending), warehouse)


def load_new_archived_files(lines: DataFrame, warehouse: Warehouse) -> None:
    """Load the files not yet listed in ``handled_files`` from an archive of CSV lines."""
    _load_deliveries(read_archive(_filter_unprocessed(lines, warehouse)), warehouse)


def _filter_unprocessed(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    warehouse.create_tables(FLIGHTS, PROCESSED_FILES)
    processed = broadcast_if_small(warehouse.read(PROCESSED_FILES).select("file_name"))
    return df.join(processed, "file_name", "left_anti")


def _load_deliveries(deliveries: Deliveries, warehouse: Warehouse) -> None:
    flights = get_valid_flights(deliveries.records.filter("loadable"), "file_name")
    # File name order is treated as arrival order, so attribute each flight to its first file.
    deduped = flights.groupBy(*FLIGHT_COLUMNS).agg(
        F.min("file_name").alias("file_name")
    )
    with workspace(warehouse.spark) as scratch, warehouse.release() as release:
        new_flights = find_new_rows(scratch.store(deduped), release, FLIGHTS)
        inserts = assign_new_ids(new_flights, warehouse, release, scratch)
        counts = inserts.groupBy("file_name").count()
        file_log = deliveries.files.join(counts, "file_name", "left").select(
            "file_name",
            when(col("loadable"), "loaded").otherwise("refused").alias("status"),
            zeroifnull("count").alias("flights_added"),
        )
        run_concurrently(
            warehouse.spark,
            lambda: release.append(FLIGHTS, inserts),
            lambda: release.append(PROCESSED_FILES, file_log),
        )
