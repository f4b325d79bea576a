"""Tests that jobs clean up the shared scratch directory, keeping only what their results read."""

import pytest

from flightmart.incremental.flights import merge_reports
from flightmart.registry import QUERIES
from flightmart.sources import scratch

ITERATIVE_QUERIES = [
    "airport_communities",
    "airport_pagerank",
    "carrier_network_components",
    "fewest_legs_between_airports",
    "earliest_arrival_from_hub",
    "aircraft_rotation_delay_chains",
]


@pytest.fixture
def shared(tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path / "shared"))
    return tmp_path / "shared"


@pytest.mark.parametrize("name", ITERATIVE_QUERIES)
def test_iterative_query_retains_only_final_state(spark, data_root, shared, name):
    result_df = QUERIES[name](spark, str(data_root / "sf0.001"))
    input_dirs = {file.split("/")[-2] for file in result_df.inputFiles()}
    assert {folder.name for folder in shared.iterdir()} == input_dirs


def test_failed_job_cleans_up_workspace_and_restores_conf(spark, shared):
    original_conf = spark.conf.getAll
    with pytest.raises(InterruptedError), scratch.workspace(spark) as workspace:
        workspace.store(spark.range(3))
        raise InterruptedError
    assert not list(shared.iterdir())
    assert spark.conf.getAll.items() >= original_conf.items()
