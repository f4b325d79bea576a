"""Carrier reports: raw records that arrive individually, each with an id and a report timestamp.

Each flight is reported several times, and the same report can be delivered more than once.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from flightmart.functions.flights import is_completed, parse_flight_key
from flightmart.functions.rules import holds
from flightmart.operators.projection import select_once
from flightmart.operators.ranking import get_latest_per_key
from flightmart.schemas import FLIGHT_KEY


def select_keyed_reports(
    reports: DataFrame, columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Select the parsed flight key, ``columns``, id and timestamp of reports with a complete key."""
    parsed = select_once(
        reports, {**parse_flight_key(), **(columns or {})}, "report_id", "reported_at"
    )
    return parsed.dropna(subset=FLIGHT_KEY)


def latest_reports(keyed: DataFrame) -> DataFrame:
    """Return the latest report for each flight, breaking ties by the highest ``report_id``."""
    return get_latest_per_key(keyed, FLIGHT_KEY, ["reported_at", "report_id"])


def is_departure_report() -> Column:
    """Return a predicate for reports sent after take-off but before arrival data was available."""
    return holds(is_completed() & col("arr_delay").isNull())
