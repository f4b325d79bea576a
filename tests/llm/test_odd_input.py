"""Tests for the shared operator contract: every row is preserved, whatever its values or schema."""

from collections import Counter
from random import Random

import pytest

from flightmart.llm.decontamination import find_contamination
from flightmart.llm.language_model import (
    TrainingConfig,
    score_documents,
    train_language_model,
)
from flightmart.llm.licenses import scan_licenses
from flightmart.llm.line_windows import remove_repeated_lines
from flightmart.llm.mixing import mix_sources, round_robin_weights
from flightmart.llm.near_duplicates import group_near_duplicates
from flightmart.llm.quality import apply_quality_rules
from flightmart.llm.repeated_rows import deduplicate_texts
from flightmart.llm.sharding import assign_shards
from flightmart.llm.substrings import remove_repeated_substrings
from flightmart.sources.scratch import workspace
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, generate_prose


def _train_and_score(docs):
    return score_documents(
        docs, train_language_model(docs, TrainingConfig(n_averagings=1))
    )


def _run_contamination_search(docs):
    benchmark_items = create_df(
        docs.sparkSession, enumerate(EDGE_CASE_TEXTS), "item_id bigint, text string"
    )
    return find_contamination(docs, benchmark_items)


OPERATORS = {
    "quality": (apply_quality_rules, "kept"),
    "licenses": (scan_licenses, "licenses"),
    "language_model": (_train_and_score, "score"),
    "substrings": (remove_repeated_substrings, "n_removed"),
    "near_duplicates": (group_near_duplicates, "kept"),
    "sharding": (lambda docs: assign_shards(docs, 4), "shard"),
    "mixing": (lambda docs: mix_sources(docs, round_robin_weights([2, 1])), "taken"),
    "lines": (remove_repeated_lines, "n_removed"),
    "contamination": (_run_contamination_search, "contaminated"),
}

# Names the operators use for intermediate or output columns, plus some that require quoting.
CONFLICTING_COLUMNS = (
    "_input0",
    "_input1",
    "id",
    "version",
    "rank",
    "slice",
    "offset",
    "content",
    "bytes",
    "lines",
    "words",
    "found",
    "measures",
    "sentences",
    "component",
    "part",
    "spans",
    "weight",
    "a.b",
    "a b",
    "KEPT",
    "licenses",
    "score",
    "n_removed",
    "shard",
    "taken",
    "size",
    "clean_text",
)
DOCS_DDL = "doc_id bigint, text string, source string"
DDL = ", ".join([DOCS_DDL, *[f"`{name}` string" for name in CONFLICTING_COLUMNS]])


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_edge_case_rows_and_conflicting_column_names(spark, name):
    operator, result_column = OPERATORS[name]
    long_text = generate_prose(Random(1), 4000)
    short_text = generate_prose(Random(2), 6)
    rows = [
        (n, text, None if n % 2 else "web")
        for n, text in enumerate([*EDGE_CASE_TEXTS, long_text])
    ]
    rows += [(20, short_text, "web")] * 2 + [
        (20, "other text", ""),
        (-(2**63), short_text, "web"),
    ]
    rows += [
        (None, short_text, "web"),
        (None, None, None),
        (2**63 - 1, short_text, "web"),
    ]
    result = operator(
        create_df(spark, [(*row, *CONFLICTING_COLUMNS) for row in rows], DDL)
    )

    assert len({column.lower() for column in result.columns}) == len(result.columns)
    actual = result.collect()
    assert Counter((row.doc_id, row.text, row.source) for row in actual) == Counter(
        rows
    )
    assert all(
        row[result_column] not in (None, result_column, "KEPT") for row in actual
    )
    assert all(
        row[column] == column for row in actual for column in CONFLICTING_COLUMNS[:20]
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, name):
    operator, result_column = OPERATORS[name]
    result = operator(create_df(spark, [], DOCS_DDL))
    assert result_column in result.columns
    assert result.collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_input_with_only_null_or_empty_text(spark, name):
    operator, result_column = OPERATORS[name]
    docs = create_df(spark, [(1, None, None), (2, "", None)], DOCS_DDL)
    assert [row[result_column] is None for row in operator(docs).collect()] == [
        False,
        False,
    ]


@pytest.mark.parametrize("name", ["mixing", "lines", "licenses"])
def test_native_operator_plans_have_no_python_udfs_or_cross_joins(spark, name):
    docs = create_df(spark, [(1, "a\nb\nc", "web")], DOCS_DDL)
    plan = OPERATORS[name][0](docs)._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("Python", "Arrow", "Pandas", "Cartesian", "Nested")
    )


def test_deduplicates_heavily_repeated_row(spark):
    distinct_rows = [(1, 10, "a"), (1, 11, "b"), (2, 10, "a")]
    texts = create_df(
        spark,
        distinct_rows + distinct_rows[:1] * 500,
        "doc_id bigint, version int, text string",
    )
    with workspace(spark) as scratch:
        assert sorted(deduplicate_texts(texts, scratch).collect()) == distinct_rows
