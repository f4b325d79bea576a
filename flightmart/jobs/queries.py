"""Entry points that run the batch jobs on a data directory.

Each function runs its job against a new warehouse in the shared directory and returns the output.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.errors import (
    AuditFailedError,
    MalformedRecordsError,
    LoadFailedError,
    NoInputDataError,
)
from flightmart.plans import cleaning, models, totals
from flightmart.schemas import AIRPORTS, CARRIER, FLIGHT_NUMBER, FLIGHTS, RAW_DDL, Table
from flightmart.sources.database import Database, get_configured_or_embedded_database
from flightmart.sources.datasets import load_table, load_stored_tables, get_table_path
from flightmart.sources.scratch import create_literal_df, temporary_path
from flightmart.sources.warehouse import create_scratch_warehouse

log = logging.getLogger(__name__)

RAW_RECORDS = Table("raw_records", f"file_name string, line_no bigint, {RAW_DDL}")

_COMBINED_MODEL_DDL = (
    "model string, id bigint, airport string, location string, airline string, "
    "flights_from bigint, flights_to bigint, average_departure_delay double, is_late int"
)


def _load_stored_sources(spark: SparkSession, data_dir: str) -> dict[Table, DataFrame]:
    return dict(zip((FLIGHTS, AIRPORTS), load_stored_tables(spark, data_dir)))
