"""Delay propagation between consecutive legs of an aircraft rotation.

When records have no tail number, the flight date, carrier and flight number serve as a proxy for
the aircraft.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    nullif,
    stack,
    struct,
    trim,
    upper,
    when,
)

from flightmart.functions.flights import (
    scheduled_departure,
    parse_flight_key,
    parse_measures,
)
from flightmart.functions.parsing import minute_to_timestamp, parse_number
from flightmart.functions.rules import holds
from flightmart.operators.partitioning import is_in_skewed_partition
from flightmart.operators.projection import select_once
from flightmart.operators.ranking import get_latest_per_key
from flightmart.plans.cleaning import filter_completed_records, select_operated_flights
from flightmart.schemas import (
    CARRIER,
    DELAY_CAUSES,
    DEST,
    FLIGHT_KEY,
    FLIGHT_NUMBER,
    ORIGIN,
)
from flightmart.sources.scratch import materialize, workspace

_ROTATION_KEY = ("fl_date", CARRIER, FLIGHT_NUMBER)
_PRIMARY_CAUSES = tuple(
    cause for cause in DELAY_CAUSES if cause != "late_aircraft_delay"
)
_DETAIL_COLUMNS = (ORIGIN, DEST, "cause")
_LEG_COLUMNS = ("departs", "arr_delay", *_DETAIL_COLUMNS)
_MINUTES_PER_DAY = 24 * 60


def with_inbound_leg(legs: DataFrame, *detail_cols: str) -> DataFrame:
    """Add ``inbound``: the rotation's latest earlier leg that arrives at this leg's origin.

    It is a struct of ``departs``, ``arr_delay`` and ``detail_cols``, which break ties in that
    order, or null if there is no such leg. A window over each airport's arrivals and departures
    avoids a self-join.
    """
    arrival = struct("departs", "arr_delay", *detail_cols)
    events = stack(lit(2), col(DEST), arrival, col(ORIGIN), lit(None))
    airport_window = Window.partitionBy(*_ROTATION_KEY, "_airport").orderBy("departs")
    inbound = F.max("_arrival").over(
        airport_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    timeline = legs.select("*", events.alias("_airport", "_arrival")).withColumn(
        "inbound", inbound
    )
    return timeline.filter(col("_arrival").isNull()).drop("_airport", "_arrival")


def delay_carryover(raw_flights: DataFrame) -> DataFrame:
    """Return each airline's onward legs, late inbound legs and propagated delay minutes."""
    time_cols = {
        "departs": scheduled_departure(),
        **parse_measures(["dep_delay", "arr_delay"]),
    }
    columns = {**parse_flight_key(), **time_cols}
    is_skewed = is_in_skewed_partition(
        raw_flights, *[columns[name] for name in _ROTATION_KEY]
    )
    # A single shuffle on the rotation key serves both deduplication and the inbound leg lookup.
    non_skewed = select_operated_flights(
        raw_flights.filter(~is_skewed), columns, by=_ROTATION_KEY
    ).withColumn("legs", lit(1))
    # Pre-aggregate identical legs so that window partition size is bounded by the minutes in a day,
    # however skewed the key is.
    skewed_counts = (
        select_operated_flights(raw_flights.filter(is_skewed), columns)
        .groupBy(*FLIGHT_KEY, "departs", "dep_delay")
        .agg(count("*").alias("legs"), F.max("arr_delay").alias("arr_delay"))
    )
    legs = with_inbound_leg(non_skewed).unionByName(with_inbound_leg(skewed_counts))
    leg_count = col("legs")
    inbound_delay = col("inbound.arr_delay")
    propagated_delay = greatest(least(inbound_delay, "dep_delay"), lit(0))
    return (
        legs.dropna(subset="inbound")
        .groupBy(CARRIER)
        .agg(
            F.sum(leg_count).alias("onward_legs"),
            F.sum(when(inbound_delay > 0, leg_count).otherwise(0)).alias(
                "inbound_late"
            ),
            F.sum(when(propagated_delay > 0, leg_count).otherwise(0)).alias(
                "both_late"
            ),
            F.sum(leg_count * propagated_delay).alias("carried_minutes"),
        )
    )


def delay_chains(raw_flights: DataFrame) -> DataFrame:
    """Return each leg with late-aircraft delay and the ``root_`` leg where the delay originated.

    A chain follows late inbound legs for as long as they also report late-aircraft delay;
    ``legs_back`` is its length. ``root_cause`` is the root's largest delay cause, ``unattributed``
    if it reports none, or ``untraced`` if its aircraft arrived late from outside the rotation.
    Multiple versions of a leg are deduplicated to the most delayed one. Only the flight key and
    scheduled departure are required; null delay causes are treated as 0.
    """
    time_cols = {
        "departs": scheduled_departure(),
        **parse_measures(["arr_delay", *DELAY_CAUSES]),
    }
    versions = select_once(
        filter_completed_records(raw_flights), {**parse_flight_key(), **time_cols}
    )
    versions = versions.dropna(subset=[*FLIGHT_KEY, "departs"]).fillna(
        0, list(DELAY_CAUSES)
    )
    legs = get_latest_per_key(
        versions, [*FLIGHT_KEY, "departs"], ["arr_delay", *DELAY_CAUSES]
    )
    return _build_delay_chains(
        with_inbound_leg(legs.withColumn("cause", _dominant_cause()), *_DETAIL_COLUMNS),
        _ROTATION_KEY,
    )


def aircraft_delay_chains(records: DataFrame) -> DataFrame:
    """Compute ``delay_chains`` for raw records with ``tail_number`` and increasing ``record_id``.

    Chains follow the aircraft across flight numbers and days. The inbound leg is the aircraft's
    previous scheduled leg, provided it departs at most a day earlier and arrives at this leg's
    origin. A missing leg therefore ends the chain as ``untraced``, rather than attributing the
    delay to an earlier arrival at that airport. A diverted inbound leg counts as late and is a root
    with the cause ``diversion``.

    Tail numbers are trimmed and compared case-insensitively. The tail number, airports and
    scheduled departure are required. The latest record for each leg is used, even if it is a
    cancellation; null flags are treated as 0.
    """
    columns = {
        "tail_number": nullif(upper(trim("tail_number")), lit("")),
        ORIGIN: col("origin"),
        DEST: col("dest"),
        "departs": scheduled_departure(),
    }
    leg_key = list(columns)
    columns |= {
        flag: holds(parse_number(flag) == 1) for flag in ("cancelled", "diverted")
    }
    versions = select_once(
        records, columns | parse_measures(["arr_delay", *DELAY_CAUSES]), "record_id"
    )
    legs = get_latest_per_key(
        versions.dropna(subset=leg_key), leg_key, ["record_id"]
    ).filter("NOT cancelled")
    cause = when(col("diverted"), "diversion").otherwise(_dominant_cause())
    return _build_delay_chains(
        _with_previous_leg(legs.withColumn("cause", cause)), ["tail_number"]
    )


def _with_previous_leg(legs: DataFrame) -> DataFrame:
    """Add ``inbound``, limiting each window partition to two days of one aircraft's legs."""
    departure_day = floor(col("departs") / _MINUTES_PER_DAY)
    day_window = Window.partitionBy("tail_number", "day").orderBy("departs")
    previous_leg = F.max(struct(*_LEG_COLUMNS)).over(
        day_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    timeline = legs.withColumn("day", explode(array(departure_day, departure_day + 1)))
    with_previous = timeline.withColumn("previous", previous_leg).filter(
        col("day") == departure_day
    )
    is_within_day = col("departs") - col("previous.departs") <= _MINUTES_PER_DAY
    is_inbound = is_within_day & (col(f"previous.{DEST}") == col(ORIGIN))
    return with_previous.withColumn("inbound", when(is_inbound, col("previous")))


def _dominant_cause() -> Column:
    """Return a leg's largest delay cause, or ``untraced`` if it has late-aircraft delay."""
    max_delay = greatest(*_PRIMARY_CAUSES, lit(1))
    cause_labels = [when(col(cause) == max_delay, cause) for cause in _PRIMARY_CAUSES]
    untraced_label = when(col("late_aircraft_delay") > 0, "untraced")
    return coalesce(untraced_label, *cause_labels, lit("unattributed"))


def _build_delay_chains(legs: DataFrame, aircraft_key: Sequence[str]) -> DataFrame:
    """Trace each late-aircraft delay to its root leg using ``cause`` and ``inbound``."""
    is_inbound_late = (col("inbound.arr_delay") > 0) | (
        col("inbound.cause") == "diversion"
    )
    current_leg = struct(*_LEG_COLUMNS)
    links = legs.filter(col("late_aircraft_delay") > 0).select(
        *aircraft_key,
        current_leg.alias("leg"),
        "late_aircraft_delay",
        when(is_inbound_late, col("inbound")).otherwise(current_leg).alias("root"),
        when(is_inbound_late, 1).otherwise(0).alias("legs_back"),
        holds(is_inbound_late & (col("inbound.cause") == "untraced")).alias("open"),
    )
    return _resolve_roots(links, aircraft_key).select(
        *aircraft_key,
        f"leg.{ORIGIN}",
        f"leg.{DEST}",
        minute_to_timestamp(col("leg.departs")).alias("scheduled_departure"),
        "late_aircraft_delay",
        "legs_back",
        col(f"root.{ORIGIN}").alias("root_origin"),
        col(f"root.{DEST}").alias("root_dest"),
        minute_to_timestamp(col("root.departs")).alias("root_scheduled_departure"),
        col("root.arr_delay").alias("root_arr_delay"),
        col("root.cause").alias("root_cause"),
    )


def _resolve_roots(links: DataFrame, aircraft_key: Sequence[str]) -> DataFrame:
    """Apply pointer jumping until no link is ``open``. Each iteration writes only updated legs."""
    is_open = col("open")
    with workspace(links.sparkSession) as scratch:
        updated_links, resolved_batches = links, []
        while True:
            updated_links, metrics = scratch.store_and_measure(
                updated_links, open=count_if(is_open)
            )
            all_links = reduce(DataFrame.unionByName, resolved_batches, updated_links)
            if not metrics["open"]:
                return materialize(all_links)
            resolved_batches.append(updated_links.filter(~is_open))
            updated_links = _jump_pointers(
                updated_links.filter(is_open), all_links, aircraft_key
            )


def _jump_pointers(
    unresolved_links: DataFrame, links: DataFrame, aircraft_key: Sequence[str]
) -> DataFrame:
    """Replace each leg's root with that root's own root, halving every remaining chain."""
    parent_links = links.select(
        *aircraft_key,
        col("leg").alias("root"),
        col("root").alias("earlier_root"),
        col("legs_back").alias("more_legs"),
        "open",
    )
    return (
        unresolved_links.drop("open")
        .join(parent_links, [*aircraft_key, "root"])
        .select(
            *aircraft_key,
            "leg",
            "late_aircraft_delay",
            col("earlier_root").alias("root"),
            (col("legs_back") + col("more_legs")).alias("legs_back"),
            "open",
        )
    )
