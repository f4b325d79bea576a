"""Incrementally update the mean delay per airline at hubs, without rescanning earlier flights."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, trunc

from flightmart.plans.totals import (
    TOTALS_DDL,
    get_airline_delays_at_hubs,
    compute_delay_totals,
)
from flightmart.schemas import Table
from flightmart.session import run_concurrently
from flightmart.sources.scratch import materialized
from flightmart.sources.warehouse import Warehouse

DELAY_TOTALS = Table("delay_totals", f"label string, {TOTALS_DDL}")
HUB_DELAYS = Table(
    "hub_delay_per_airline",
    "airline_code string, flights bigint, average_departure_delay double",
)


def upsert_flight_totals(
    flights: DataFrame, label: str, airports: DataFrame, warehouse: Warehouse
) -> None:
    """Add the totals for ``flights`` to the model, replacing any with the same ``label``."""
    _publish_totals(compute_delay_totals(flights), label, airports, warehouse)


def upsert_monthly_totals(
    flights: DataFrame, airports: DataFrame, warehouse: Warehouse
) -> None:
    """Update the model one month at a time, scanning ``flights`` only once.

    Pass complete months: a previously loaded month is overwritten, so only its latest load counts.
    """
    month = coalesce(trunc("fl_date", "month").cast("string"), lit("undated"))
    with materialized(compute_delay_totals(flights, month.alias("label"))) as monthly:
        for (label,) in sorted(monthly.select("label").distinct().collect()):
            _publish_totals(
                monthly.filter(col("label") == label), label, airports, warehouse
            )


def _publish_totals(
    totals: DataFrame, label: str, airports: DataFrame, warehouse: Warehouse
) -> None:
    """Atomically publish the totals for ``label`` and the model recomputed from all totals."""
    with warehouse.release() as release:
        other_totals = release.read(DELAY_TOTALS).filter(col("label") != label)
        combined = other_totals.unionByName(totals.withColumn("label", lit(label)))
        run_concurrently(
            warehouse.spark,
            lambda: release.replace(DELAY_TOTALS, combined.hint("rebalance")),
            lambda: release.replace(
                HUB_DELAYS, get_airline_delays_at_hubs(combined, airports)
            ),
        )
