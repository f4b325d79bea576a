"""Transform raw records into the flight table and the airport dimension.

The order of the steps affects the result. Records are cast before deduplication, so two that
differ only in a fractional part or a discarded column count as one flight. Incomplete records are
dropped before validation, so they never appear among the rejected records.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, isnull, struct

from flightmart.functions.flights import (
    flight_validation_rules,
    is_completed,
    parse_flight_key,
    parse_measures,
    parse_failure_conditions,
)
from flightmart.functions.parsing import parse_city
from flightmart.functions.rules import all_of, any_of, matching_condition_names
from flightmart.operators.integrity import split_valid
from flightmart.operators.projection import select_from_distinct, select_once
from flightmart.schemas import (
    CARRIER,
    FLIGHT_COLUMNS,
    FLIGHT_NUMBER,
    MEASURES,
    RAW_COLUMNS,
)

# Raw source columns of the flight table.
_FLIGHT_SOURCE_COLUMNS = (
    "fl_date",
    CARRIER,
    FLIGHT_NUMBER,
    "origin",
    "dest",
    *MEASURES,
)


def filter_completed_records(raw: DataFrame) -> DataFrame:
    """Return the raw records of flights that were neither cancelled nor diverted."""
    return raw.filter(is_completed())


def parse_flights(raw: DataFrame, *kept: str) -> DataFrame:
    """Parse completed records into the 18 flight columns, passing through the ``kept`` columns.

    Unparseable values become null.
    """
    return select_once(
        filter_completed_records(raw), {**parse_flight_key(), **parse_measures()}, *kept
    )


def filled_flights(raw: DataFrame, *kept: str) -> DataFrame:
    """Return parsed flights with no nulls in the 18 flight columns. Does not deduplicate."""
    return parse_flights(raw, *kept).dropna(subset=FLIGHT_COLUMNS)


def get_valid_flights(raw: DataFrame, *kept: str) -> DataFrame:
    """Return fully populated flights that pass every validation rule. Does not deduplicate."""
    return filled_flights(raw, *kept).filter(all_of(flight_validation_rules().values()))


def clean_flights(raw: DataFrame) -> DataFrame:
    """Return the deduplicated valid flights that make up the flight table, without ids."""
    return get_valid_flights(raw).distinct()


def get_rejected_flights(raw: DataFrame) -> DataFrame:
    """Return distinct, fully populated invalid flights, with ``is_valid`` and ``failed_rules``."""
    _, rejected = split_valid(filled_flights(raw).distinct(), flight_validation_rules())
    return rejected


def incomplete_records(raw: DataFrame) -> DataFrame:
    """Return completed records that cleaning drops, listing missing and unparseable columns."""
    parse_failures = dict(sorted(parse_failure_conditions().items()))
    flag_exprs = {
        f"unreadable_{name}": condition for name, condition in parse_failures.items()
    }
    records = select_once(filter_completed_records(raw), flag_exprs, *RAW_COLUMNS)
    missing_flags = {name: isnull(name) for name in sorted(_FLIGHT_SOURCE_COLUMNS)}
    unparseable_flags = dict(zip(parse_failures, map(col, flag_exprs)))
    return records.filter(
        any_of([*missing_flags.values(), *unparseable_flags.values()])
    ).select(
        *RAW_COLUMNS,
        matching_condition_names(missing_flags).alias("missing_columns"),
        matching_condition_names(unparseable_flags).alias("unreadable_columns"),
    )


def extract_airports(records: DataFrame, *kept: str | Column) -> DataFrame:
    """Explode raw records into origin and destination ``id``, ``city``, ``state`` in one scan."""
    airport_structs = [
        struct(
            col(endpoint).alias("id"),
            parse_city(f"{endpoint}_city_name").alias("city"),
            col(f"{endpoint}_state_nm").alias("state"),
        )
        for endpoint in ("origin", "dest")
    ]
    return records.select(inline(array(*airport_structs)), *kept)


def build_airport_dimension(raw: DataFrame) -> DataFrame:
    """Return the distinct airports of all completed records, including those cleaning drops later.

    A code with conflicting names keeps one row per name so that the key audit can report it.
    Resolving the conflict here would hide it.
    """
    return extract_airports(filter_completed_records(raw)).distinct()


def select_operated_flights(
    raw: DataFrame, columns: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Select ``columns`` from deduplicated completed records, for analyses that need clock times.

    Rows with a null in any selected column are dropped. ``by`` names the output columns to
    partition by; see ``select_from_distinct``.
    """
    return select_from_distinct(
        filter_completed_records(raw), RAW_COLUMNS, columns, by
    ).dropna()
