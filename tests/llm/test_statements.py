"""Tests that the corpus queries match their reference SQL on the columns the SQL selects."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flightmart.llm import queries
from flightmart.statements import load_sql
from tests.llm.corpus import EDGE_CASE_TEXTS

QUERIES_WITH_SQL = {
    "text_measures": queries.quality_rules,
    "unigram_scores": queries.language_model_scores,
    "near_duplicates": queries.near_duplicates,
    "repeated_lines": queries.repeated_lines,
}


@pytest.fixture(scope="module")
def data_dir(data_root, tmp_path_factory):
    sample = pq.read_table(data_root / "sf0.001" / "documents.parquet")
    edge_case_rows = [
        {"doc_id": -1 - n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents = pa.concat_tables(
        [sample, pa.Table.from_pylist(edge_case_rows, sample.schema)]
    )
    pq.write_table(documents, corpus_dir / "documents.parquet")
    return corpus_dir


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    with duckdb.connect() as connection:
        connection.read_parquet(str(data_dir / "documents.parquet")).to_view(
            "documents"
        )
        expected = connection.sql(load_sql(name)).to_arrow_table().sort_by("doc_id")
    actual = QUERIES_WITH_SQL[name](spark, str(data_dir)).toArrow().sort_by("doc_id")
    assert actual.column_names[: expected.num_columns] == expected.column_names
    for field in expected.schema:
        expected_values = expected[field.name].to_pylist()
        expected_values = (
            pytest.approx(expected_values, rel=1e-9)
            if field.type == pa.float64()
            else expected_values
        )
        assert actual[field.name].to_pylist() == expected_values, field.name
        assert actual[field.name].type.id == field.type.id, field.name
