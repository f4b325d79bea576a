"""Tests that queries with a reference SQL statement match it on sample, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from flightmart.registry import QUERIES
from flightmart.statements import SQL_FILES
from tests.awkward import generate_edge_case_tables, write_tables
from tests.compare import assert_matches_sql

QUERIES_WITH_SQL = [name for name in QUERIES if name in SQL_FILES]


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, spark, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(request.getfixturevalue("data_root") / "sf0.01")
    tables = generate_edge_case_tables() if request.param == "awkward" else {}
    return write_tables(spark, tmp_path_factory.mktemp(request.param), tables)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future per selected query. They run concurrently, as one query leaves cores idle."""
    test_items = [
        item for item in request.session.items if item.module is request.module
    ]
    selected_queries = dict.fromkeys(
        item.callspec.params["name"] for item in test_items
    )

    def run_query(name: str):
        return QUERIES[name](spark.newSession(), data_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_query, name) for name in selected_queries}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(name, results, data_dir):
    assert_matches_sql(results[name].result(), name, data_dir)
