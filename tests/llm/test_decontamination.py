"""Test that injected benchmark items are found at the target recall and agree with brute force."""

from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flightmart.llm import queries
from flightmart.llm.cgk import WindowHasher, find_best_match
from flightmart.llm.decontamination import SearchConfig, find_contamination
from tests.llm.corpus import (
    collect_by_doc_id,
    apply_random_edits,
    create_df,
    random_words,
)

ITEMS_DDL = "item_id bigint, text string"


def _reference_edit_distance(pattern: list, text: list) -> tuple[int, int]:
    """Return the minimum edit distance to any substring of ``text`` and its earliest end offset."""
    column = list(range(len(pattern) + 1))
    best = len(pattern), 0
    for end, text_symbol in enumerate(text, 1):
        prev_column, column = column, [0]
        for i, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    prev_column[i] + (pattern_symbol != text_symbol),
                    prev_column[i + 1] + 1,
                    column[i] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=90), st.lists(st.integers(0, 3))
)
def test_bit_parallel_distance_matches_dynamic_programming(pattern, text):
    assert find_best_match(pattern, text) == _reference_edit_distance(pattern, text)


def test_embedding_is_similar_for_shifted_windows_and_differs_for_unrelated_ones():
    symbols = np.random.default_rng(0).integers(2**64, size=200, dtype=np.uint64)
    embeddings = WindowHasher(60, n_walks=200, seed=0).embed(
        symbols, np.array([0, 1, 100])
    )
    assert np.mean(embeddings[..., 0] == embeddings[..., 1]) > 0.7
    assert np.mean(embeddings[..., 0] == embeddings[..., 2]) < 0.05


@pytest.mark.parametrize("percent", [15, 30])
def test_recall_against_brute_force_at_max_edit_distance(spark, percent):
    rng = Random(percent)
    items = [random_words(rng, size) for size in [*range(8, 70, 2), 150]]
    texts, expected = [], {}
    for doc_id in range(8 * len(items)):
        item = items[doc_id % len(items)]
        prefix, suffix = (random_words(rng, rng.choice([0, 30])) for _ in range(2))
        texts.append(
            prefix + apply_random_edits(rng, item, percent * len(item) // 100) + suffix
        )
        expected[doc_id] = [
            (doc_id % len(items), *_reference_edit_distance(item, texts[-1]))
        ]
    docs_df = create_df(spark, enumerate(map(" ".join, texts)))
    benchmark_df = create_df(spark, enumerate(map(" ".join, items)), ITEMS_DDL)
    result = collect_by_doc_id(
        find_contamination(docs_df, benchmark_df, SearchConfig(percent)).filter(
            "contaminated"
        )
    )
    assert all(
        list(map(tuple, row.matches)) == expected[doc_id]
        for doc_id, row in result.items()
    )
    assert len(result) >= 0.97 * len(expected)


@pytest.mark.parametrize("batch_bytes", [60, 2**20])
def test_finds_expected_matches_regardless_of_batch_size(spark, batch_bytes):
    # Synthetic benchmark questions.
    item = "Which river flows through the old town of Élan, and how long is it?"
    items = [
        (1, item),
        (1, item),
        (2, "Name the blue moon"),
        (None, "unnamed item"),
        (3, None),
    ]
    cases = {
        f"Quiz. {item} Name the blue moon.": [(1, 0, 15), (2, 0, 19)],
        "“WHICH river flows\nthrough the old-town of élan”—and how long is it": [
            (1, 0, 14)
        ],
        "Which river runs through the town of Élan, and how long is it?": [(1, 2, 13)],
        "Which canal runs through the town of Élan, and how long is it?": [],
        "Which river flows through the old town": [],
        "of Élan, and how long is it?": [],
        "Name the red moon": [],
        "an unnamed item": [(None, 0, 3)],
    }
    docs_df = create_df(spark, enumerate(cases)).coalesce(1)
    benchmark_df = create_df(spark, items, ITEMS_DDL)
    result = find_contamination(
        docs_df, benchmark_df, SearchConfig(batch_bytes=batch_bytes)
    ).collect()
    assert {row.text: list(map(tuple, row.matches)) for row in result} == cases


@pytest.mark.parametrize("items", [[], [(1, " ?! ")]])
def test_benchmark_without_words_matches_nothing(spark, items):
    row = find_contamination(
        create_df(spark, [(1, "a ?! b")]), create_df(spark, items, ITEMS_DDL)
    ).first()
    assert (row.contaminated, row.matches) == (False, [])


def test_query_flags_sample_documents_containing_benchmark_items(spark, data_root):
    data_dir = data_root / "sf0.01"
    docs = pq.read_table(data_dir / "documents.parquet").to_pylist()
    items = pq.read_table(data_dir / "benchmark.parquet").to_pylist()
    expected = {
        doc["doc_id"]
        for doc in docs
        if any(item["text"] in doc["text"] for item in items)
    }
    flagged_df = queries.benchmark_contamination(spark, str(data_dir)).filter(
        "contaminated"
    )
    assert collect_by_doc_id(flagged_df).keys() == expected != set()
