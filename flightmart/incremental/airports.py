"""The airport dimension as a slowly changing dimension: current state (type 1) or history (2)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from flightmart.functions.parsing import parse_date
from flightmart.operators.ranking import get_top_n_per_group
from flightmart.plans.cleaning import build_airport_dimension, extract_airports
from flightmart.schemas import AIRPORTS, RAW_AIRPORT_COLUMNS, Table
from flightmart.sources.scratch import materialize
from flightmart.sources.warehouse import Warehouse

NAME_HISTORY = Table(
    "airport_name_history",
    "id string, version int, city string, state string, valid_from date, valid_to date",
)


def upsert_airports(raw: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert airports from raw records and return every airport code with its ``outcome``.

    Airports are never deleted, since older flights may reference them. A code with multiple names
    in the input is a ``conflict``: it keeps its stored name, or is not inserted if it is new.
    """
    warehouse.create_tables(AIRPORTS)
    name = struct("city", "state")
    incoming = (
        build_airport_dimension(raw)
        .dropna(subset="id")
        .groupBy("id")
        .agg(count("*").alias("names"), F.min(name).alias("new"))
    )
    old, new = col("old"), col("new")
    outcome = (
        when(col("names") > 1, "conflict")
        .when(old.isNull(), "inserted")
        .when(new.isNull() | (new == old), "unchanged")
        .otherwise("updated")
    )
    with warehouse.release() as release:
        existing = warehouse.read(AIRPORTS).select("id", name.alias("old"))
        merged = materialize(
            existing.join(incoming, "id", "full").select(
                "id",
                when(col("names") == 1, new).otherwise(old).alias("name"),
                outcome.alias("outcome"),
            )
        )
        release.replace(AIRPORTS, merged.dropna(subset="name").select("id", "name.*"))
    return merged.select("id", "name.*", "outcome")


def build_name_history(reports: DataFrame) -> DataFrame:
    """Build the SCD type 2 history of airport names, using each day's most frequent name."""
    deduped = reports.select("report_id", "fl_date", *RAW_AIRPORT_COLUMNS).distinct()
    airport_names = extract_airports(
        deduped, parse_date("fl_date").alias("valid_from")
    ).dropna()
    name_counts = airport_names.groupBy(*airport_names.columns).count()
    order_by = [desc("count"), asc("city"), asc("state")]
    daily_names = get_top_n_per_group(name_counts, ["id", "valid_from"], order_by, 1)

    window = Window.partitionBy("id").orderBy("valid_from")
    name = struct("city", "state")
    flagged = daily_names.withColumn(
        "renamed", ~name.eqNullSafe(lag(name).over(window))
    )
    return flagged.filter("renamed").select(
        "id",
        row_number().over(window).alias("version"),
        "city",
        "state",
        "valid_from",
        lead("valid_from").over(window).alias("valid_to"),
    )
