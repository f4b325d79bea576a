"""Backfill a flight table by date, with one source per day (e.g. reports or the official file)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from flightmart.plans.cleaning import clean_flights
from flightmart.schemas import FLIGHT_DDL, Table
from flightmart.sources.scratch import materialized
from flightmart.sources.warehouse import Warehouse, collect_distinct_dates

FLIGHTS_BY_DAY = Table(
    "flights_by_day", f"{FLIGHT_DDL}, source string", date_column="fl_date"
)


def replace_days(raw: DataFrame, source: str, warehouse: Warehouse) -> None:
    """Overwrite each date partition for which ``raw`` has a valid flight; others are untouched."""
    flights = clean_flights(raw).withColumn("source", lit(source))
    with materialized(flights) as cleaned, warehouse.release() as release:
        release.replace_days(
            FLIGHTS_BY_DAY, cleaned, collect_distinct_dates(cleaned, "fl_date")
        )


def summarize_by_day(warehouse: Warehouse) -> DataFrame:
    """Return the source, flight count and total departure delay for each stored date."""
    return (
        warehouse.read(FLIGHTS_BY_DAY)
        .groupBy("fl_date", "source")
        .agg(count("*").alias("flights"), F.sum("dep_delay").alias("total_dep_delay"))
    )
