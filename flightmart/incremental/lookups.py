"""Compare a batch with a stored table, at a cost that scales with the batch.

Only the batch's date partitions are read. They are filtered by the batch's keys during the scan,
so non-matching rows are never shuffled or written. Batches are read several times, so materialize
them first.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from flightmart.operators.joins import broadcast_if_small
from flightmart.plans.reports import latest_reports
from flightmart.schemas import FLIGHT_KEY, Table
from flightmart.sources.warehouse import Release, collect_distinct_dates


def lookup_by_keys(
    batch: DataFrame, release: Release, table: Table, key: Sequence[str] = FLIGHT_KEY
) -> DataFrame:
    """Return the rows of ``table`` whose ``key`` appears in the batch."""
    partitions = release.read(table, collect_distinct_dates(batch, table.date_column))
    return partitions.join(broadcast_if_small(batch.select(*key)), list(key), "semi")


def find_new_rows(
    batch: DataFrame, release: Release, table: Table, key: Sequence[str] = FLIGHT_KEY
) -> DataFrame:
    """Return the distinct batch rows not in ``table``, comparing on their common columns."""
    existing = lookup_by_keys(batch, release, table, key)
    common_cols = [name for name in batch.columns if name in existing.columns]
    return batch.distinct().join(existing, common_cols, "anti")


def find_newer_reports(batch: DataFrame, release: Release, table: Table) -> DataFrame:
    """Return each flight's latest report in the batch, if it is newer than any in ``table``.

    The ``superseded`` column holds the flight's previous latest report, or null if there is none.
    """
    existing = latest_reports(lookup_by_keys(batch, release, table))
    previous = existing.select(
        *FLIGHT_KEY, struct(*existing.columns).alias("superseded")
    )
    sort_key = struct("reported_at", "report_id")
    is_newer = sort_key > struct("superseded.reported_at", "superseded.report_id")
    joined = latest_reports(batch).join(previous, list(FLIGHT_KEY), "left")
    return joined.filter(col("superseded").isNull() | is_newer)
