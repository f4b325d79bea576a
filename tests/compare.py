"""Compare Spark results with reference SQL queries run in DuckDB."""

from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa

from flightmart.sources.datasets import get_table_path
from flightmart.statements import load_sql
from tests.awkward import INPUT_TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in an in-process DuckDB with the input tables in ``data_dir`` as views."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(get_table_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual: pa.Table, name: str, data_dir: str) -> None:
    """Assert that ``actual`` has the same columns, types and rows as the reference SQL result.

    An ``id`` column that the reference query omits only has to be unique and non-null.
    """
    expected = run_sql(load_sql(name), data_dir)
    if "id" in actual.column_names and "id" not in expected.column_names:
        ids = actual["id"].to_pylist()
        assert len(set(ids) - {None}) == len(ids), "ids repeat or are null"
        actual = actual.drop_columns("id")
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("<")[0]) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*[column.to_pylist() for column in table.columns])
    return sorted(
        rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
