"""Tests that publishing is atomic and that overwriting some dates leaves the others unchanged."""

from datetime import date

import pytest

from flightmart.errors import ConfigurationError, PublishConflictError, SourceError
from flightmart.schemas import AIRPORTS, FLIGHTS
from flightmart.sources.scratch import materialize, materialized, shared_folder
from flightmart.sources.warehouse import Warehouse
from tests.samples import create_airport_df, flight, create_flight_df, collect_values

NEW_YEAR = date(2024, 1, 1)
NEXT_DAY = date(2024, 1, 2)
NEXT_MONTH = date(2024, 2, 1)


def create_dated_flights_df(spark, dates_by_id: dict[int, date | None]):
    return create_flight_df(
        spark,
        [flight(flight_id, fl_date=day) for flight_id, day in dates_by_id.items()],
    )


def test_failed_release_publishes_no_changes(spark, warehouse):
    warehouse.replace(AIRPORTS, create_airport_df(spark, "OLD"))
    with pytest.raises(InterruptedError), warehouse.release() as release:
        release.replace(AIRPORTS, create_airport_df(spark, "NEW"))
        release.replace(FLIGHTS, create_flight_df(spark, [flight(1)]))
        raise InterruptedError
    reader = Warehouse(spark, warehouse.root)
    assert collect_values(reader.read(AIRPORTS), "id") == ["OLD"]
    with pytest.raises(SourceError):
        reader.read(FLIGHTS)


def test_old_snapshot_stays_readable_and_is_listed_as_unused(spark, warehouse):
    snapshot_df = warehouse.replace(AIRPORTS, create_airport_df(spark, "OLD"))
    warehouse.replace(AIRPORTS, create_airport_df(spark, "NEW"))
    assert collect_values(snapshot_df, "id") == ["OLD"]
    (unused_folder,) = warehouse.unused_folders()
    assert unused_folder.removeprefix("file:") in snapshot_df.inputFiles()[0]


def test_concurrent_writes_to_same_table_reject_later_commit(spark, warehouse):
    other_writer = Warehouse(spark, warehouse.root)
    with warehouse.release() as release:
        release.replace(AIRPORTS, create_airport_df(spark, "ONE"))
        other_writer.create_tables(FLIGHTS)
    with pytest.raises(PublishConflictError), warehouse.release() as release:
        release.replace(AIRPORTS, create_airport_df(spark, "TWO"))
        other_writer.replace(AIRPORTS, create_airport_df(spark, "WON"))
    assert collect_values(warehouse.read(AIRPORTS), "id") == ["WON"]
    assert warehouse.read(FLIGHTS).schema == FLIGHTS.schema


def test_replace_days_does_not_rewrite_other_partitions(spark, warehouse):
    dates_by_id = {1: NEW_YEAR, 2: NEXT_DAY, 3: NEXT_MONTH, 4: None}
    warehouse.replace(
        FLIGHTS, create_dated_flights_df(spark, dates_by_id), by_date=True
    )
    original_files = warehouse.read(FLIGHTS, [NEXT_MONTH]).inputFiles()
    with warehouse.release() as release:
        release.replace_days(
            FLIGHTS, create_dated_flights_df(spark, {5: NEW_YEAR}), [NEW_YEAR]
        )
    assert collect_values(warehouse.read(FLIGHTS), "id") == [2, 3, 4, 5]
    assert collect_values(warehouse.read(FLIGHTS, [NEW_YEAR]), "id") == [5]
    assert warehouse.read(FLIGHTS, [NEXT_MONTH]).inputFiles() == original_files


def test_compaction_merges_appends_and_preserves_rows_and_properties(spark, warehouse):
    for dates_by_id in ({1: NEW_YEAR, 2: NEXT_DAY}, {3: NEW_YEAR}):
        with warehouse.release() as release:
            release.append(FLIGHTS, create_dated_flights_df(spark, dates_by_id))
            release.note(FLIGHTS, highest_id=max(dates_by_id))
    warehouse.compact(FLIGHTS)
    assert len(warehouse.read(FLIGHTS).inputFiles()) == 2
    assert collect_values(warehouse.read(FLIGHTS), "id") == [1, 2, 3]
    assert warehouse.properties(FLIGHTS) == {"highest_id": 3}


def test_catalog_reflects_create_replace_and_append(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's here"), namespace="mart")
    warehouse.create_tables(FLIGHTS)
    assert spark.table("mart.silver_table").schema == FLIGHTS.schema
    assert spark.table("mart.silver_table").isEmpty()
    warehouse.replace(FLIGHTS, create_dated_flights_df(spark, {1: NEW_YEAR}))
    assert collect_values(spark.table("mart.silver_table"), "id") == [1]
    with warehouse.release() as release:
        release.append(
            FLIGHTS, create_dated_flights_df(spark, {2: NEXT_DAY, 3: NEXT_MONTH})
        )
    assert spark.table("mart.silver_table").schema == FLIGHTS.schema
    assert collect_values(spark.table("mart.silver_table"), "id") == [1, 2, 3]
    warehouse.replace(FLIGHTS, create_dated_flights_df(spark, {4: NEW_YEAR}))
    assert collect_values(spark.table("mart.silver_table"), "id") == [4]


def test_intermediate_results_are_written_to_checkpoint_dir(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spark.conf, "get", lambda name, default: str(tmp_path))
    materialized_df = materialize(spark.range(3))
    with materialized(materialized_df) as temp_df:
        assert temp_df.count() == 3
        assert len(list(tmp_path.iterdir())) == 2
    assert len(list(tmp_path.iterdir())) == 1
    assert materialized_df.count() == 3


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        shared_folder(spark)
