"""Column expressions that parse raw flight records and define completed, valid and late flights."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, greatest, lit, trunc, when

from flightmart.functions.parsing import (
    parse_date,
    parse_epoch_minute,
    parse_int,
    parse_number,
    parse_numeric_code,
)
from flightmart.schemas import (
    CARRIER,
    DEST,
    FLIGHT_NUMBER,
    MEASURES,
    NON_NEGATIVE_MEASURES,
    ORIGIN,
)


def is_completed() -> Column:
    """Check that a raw record is neither cancelled nor diverted; unparseable flags are null."""
    return (parse_number("cancelled") == 0) & (parse_number("diverted") == 0)


def parse_flight_key() -> dict[str, Column]:
    """Parse a raw record's flight key, keyed by cleaned column name. Codes aren't normalized."""
    return {
        "fl_date": parse_date("fl_date"),
        CARRIER: col(CARRIER),
        FLIGHT_NUMBER: parse_numeric_code(FLIGHT_NUMBER),
        ORIGIN: col("origin"),
        DEST: col("dest"),
    }


def parse_measures(names: Iterable[str] = MEASURES) -> dict[str, Column]:
    """Parse a raw record's measures as integers, keyed by column name."""
    return {name: parse_int(name) for name in names}


def parse_failure_conditions() -> dict[str, Column]:
    """Map each raw column that cleaning parses to a check for non-null, unparseable values."""
    parsed = {
        "fl_date": parse_date("fl_date"),
        **parse_measures([FLIGHT_NUMBER, *MEASURES]),
    }
    return {
        name: col(name).isNotNull() & value.isNull() for name, value in parsed.items()
    }


def scheduled_departure() -> Column:
    """Return a raw record's scheduled gate departure time, in minutes since the epoch."""
    return parse_epoch_minute("fl_date", "crs_dep_time")


def flight_validation_rules() -> dict[str, Column]:
    """Return the validation rules for a parsed flight, keyed by the measure each one checks."""
    return {name: col(name) >= 0 for name in NON_NEGATIVE_MEASURES}


def late_flag(threshold_minutes: int = 0) -> Column:
    """Return 1 if the departure delay exceeds ``threshold_minutes``, else 0 (also for null)."""
    return when(col("dep_delay") > threshold_minutes, 1).otherwise(0)


def positive_part(column: str) -> Column:
    """Replace null and negative values with 0, for sums that must ignore them."""
    return greatest(col(column), lit(0))


def month_start() -> Column:
    """Truncate the flight date to the first day of its month."""
    return trunc("fl_date", "month").alias("month_start")


def location() -> Column:
    """Format an airport's location as ``city, state``; null if either is null."""
    return concat("city", lit(", "), "state")
