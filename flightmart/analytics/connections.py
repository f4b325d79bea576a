"""Counts of scheduled connections and of those missed because of delays.

The number of connections at a hub grows quadratically with its traffic, so they are counted with
running sums instead of a self-join:

- Time is bucketed into blocks the length of the connection window. An arrival's window then opens
  at some offset in one block and closes just before the same offset in the next.
- A return flight to the arrival's origin is not a connection. To subtract these, each flight is
  counted in two groups: with sign +1 among all its airline's flights at the airport, and with sign
  -1 among those that also share its other endpoint.
- Flights are partitioned by airport, airline and a span of several blocks, and are exploded into
  their groups and blocks only after the shuffle. Only arrivals whose window crosses into the next
  span are shuffled twice.
- A skewed span, too large for one task, is partitioned by block instead, after pre-aggregating
  flights with the same route and times into weighted cells. Block size is then bounded by the
  number of distinct times and routes, regardless of traffic.
"""

from math import isqrt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    lit,
    sequence,
    when,
    zeroifnull,
)

from flightmart.functions.flights import scheduled_departure, parse_measures
from flightmart.operators.partitioning import is_in_skewed_partition, repartition_by_key
from flightmart.plans.cleaning import select_operated_flights
from flightmart.schemas import CARRIER

_SPAN_KEY = ("span", "airport", CARRIER)
_BLOCK_KEY = ("block", *_SPAN_KEY, "sign", "other_end")
# Longer spans duplicate fewer arrivals in the shuffle, but produce oversized partitions sooner.
_BLOCKS_PER_SPAN = 16


def missed_connections(
    raw_flights: DataFrame,
    min_layover: int = 45,
    max_layover: int = 120,
    min_transfer: int = 30,
) -> DataFrame:
    """Count scheduled ``connections`` and ``missed`` connections per airport and airline.

    A connection is an arrival paired with a departure scheduled ``min_layover`` to ``max_layover``
    minutes later. It is missed if the actual layover was less than ``min_transfer`` minutes.
    """
    width = max_layover - min_layover + 1
    columns = {name: col(name) for name in (CARRIER, "origin", "dest")}
    columns |= parse_measures(["crs_elapsed_time", "dep_delay", "arr_delay"])
    columns |= {"departs": scheduled_departure()}
    movements = _build_movements(
        select_operated_flights(raw_flights, columns), min_layover, min_transfer, width
    )

    # Detect skewed spans on the raw records, since deduplicating them first requires a shuffle.
    is_skewed = is_in_skewed_partition(
        _build_movements(
            raw_flights.withColumns(columns), min_layover, min_transfer, width
        ),
        *_SPAN_KEY,
    )
    non_skewed = repartition_by_key(
        movements.filter(~is_skewed), *_SPAN_KEY
    ).withColumn("flights", lit(1))
    skewed_counts = (
        movements.filter(is_skewed)
        .groupBy(*movements.columns)
        .agg(count("*").alias("flights"))
    )
    cells = _count_connections_per_cell(non_skewed, width).unionByName(
        _count_connections_per_cell(skewed_counts, width)
    )

    totals = cells.groupBy("airport", CARRIER).agg(
        *[
            F.sum(col("sign") * col(name)).alias(name)
            for name in ("connections", "missed")
        ]
    )
    return totals.filter(col("connections") > 0)


def _count_connections_per_cell(movements: DataFrame, width: int) -> DataFrame:
    """Return the cells with ``connections`` and ``missed`` counts for their arrivals."""
    offset_window = Window.partitionBy(*_BLOCK_KEY).orderBy("offset")
    block_window = offset_window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cells = _aggregate_cells(movements, width).withColumns(
        {
            "connections": _departures_in_windows(
                _sum_departures(block_window), _sum_departures(_before("offset"))
            ),
            "arrivals": F.sum(col("opening") + col("closing")).over(block_window),
        }
    )
    cells = cells.filter("connections > 0 OR (leaving > 0 AND arrivals > 0)")

    # To count departures with both an earlier ``moment`` *and* a lower offset, split the offset
    # into two digits: sum those with a lower first digit, then those with the same first digit and
    # a lower second digit.
    base = isqrt(width) + 1
    departed_window = _before("moment")
    cells = cells.withColumn("first_digit", floor(col("offset") / base)).withColumns(
        {
            "gone": _sum_departures(departed_window),
            "gone_lower": _sum_departures_below(
                col("first_digit"), base, departed_window
            ),
        }
    )
    departed_lower_second_digit = _sum_departures_below(
        col("offset") % base, base, _before("moment", "first_digit")
    )
    missed = _departures_in_windows(
        col("gone"), col("gone_lower") + departed_lower_second_digit
    )
    return cells.withColumn("missed", missed)


def _build_movements(
    flights: DataFrame, min_layover: int, min_transfer: int, width: int
) -> DataFrame:
    """Emit each departure in its ``span``, and each arrival in every span its window overlaps.

    For a departure, ``scheduled`` and ``moment`` are the scheduled and actual departure times. For
    an arrival, they are the start of its connection window and the earliest time its passengers
    could reach the next gate.
    """
    scheduled_arrival = col("departs") + col("crs_elapsed_time")
    flights = flights.filter(col("crs_elapsed_time") > 0).withColumns(
        {
            "opens": scheduled_arrival + min_layover,
            "ready": scheduled_arrival + col("arr_delay") + min_transfer,
        }
    )
    movements = flights.selectExpr(
        "*", "explode(array(true, false)) AS leaves"
    ).selectExpr(
        CARRIER,
        "leaves",
        "if(leaves, origin, dest) AS airport",
        "if(leaves, dest, origin) AS far_end",
        "if(leaves, departs, opens) AS scheduled",
        "if(leaves, departs + dep_delay, ready) AS moment",
    )
    span_width = width * _BLOCKS_PER_SPAN
    first_span = expr(f"floor(scheduled / {span_width})")
    last_span = expr(
        f"floor(if(leaves, scheduled, scheduled + {width}) / {span_width})"
    )
    return movements.withColumn("span", explode(sequence(first_span, last_span)))


def _aggregate_cells(movements: DataFrame, width: int) -> DataFrame:
    """Expand movements into weighted cells by block and ``offset``.

    ``leaving`` counts departures; ``opening`` and ``closing`` count connection window boundaries.
    """
    signed_movements = movements.selectExpr(
        "*",
        "stack(2, 1, '', -1, far_end) AS (sign, other_end)",
        f"floor(scheduled / {width}) AS own_block",
        f"pmod(scheduled, {width}) AS offset",
    )
    exploded = signed_movements.selectExpr(
        "*", "explode(if(leaves, array(0), array(0, 1))) AS ahead"
    )
    return exploded.filter(
        f"floor((own_block + ahead) / {_BLOCKS_PER_SPAN}) = span"
    ).selectExpr(
        "own_block + ahead AS block",
        *_BLOCK_KEY[1:],
        "offset",
        "moment",
        "if(leaves, flights, 0) AS leaving",
        "if(NOT leaves AND ahead = 0, flights, 0) AS opening",
        "if(ahead = 1, flights, 0) AS closing",
    )


def _departures_in_windows(block_total: Column, prefix_sum: Column) -> Column:
    """Count the departures in the connection windows of a cell's arrivals.

    ``block_total`` counts departures in the whole block, and ``prefix_sum`` those at lower offsets.
    """
    return col("opening") * (block_total - prefix_sum) + col("closing") * prefix_sum


def _before(order_col: str, *partition_cols: str) -> WindowSpec:
    """Return a window of cells with a strictly lower ``order_col``.

    The window is partitioned by the block key and ``partition_cols``.
    """
    window = Window.partitionBy(*_BLOCK_KEY, *partition_cols).orderBy(order_col)
    return window.rangeBetween(Window.unboundedPreceding, -1)


def _sum_departures(window: WindowSpec) -> Column:
    return zeroifnull(F.sum("leaving").over(window))


def _sum_departures_below(digit: Column, base: int, window: WindowSpec) -> Column:
    """Sum the departures in ``window`` whose ``digit`` is lower than the current row's."""
    prefix_sums = [
        F.sum(when(digit < limit, col("leaving"))).over(window)
        for limit in range(1, base)
    ]
    return zeroifnull(get(array(*prefix_sums), digit.cast("int") - 1))
