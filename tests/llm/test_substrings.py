"""Tests for substring deduplication and suffix array merging against brute-force references."""

from collections import Counter
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from flightmart.llm import queries, substrings
from flightmart.llm.bwt import build_merged_suffix_array
from flightmart.llm.substrings import remove_repeated_substrings
from tests.llm.corpus import (
    collect_by_doc_id,
    apply_random_edits,
    create_df,
    generate_prose,
    random_words,
)


def _brute_force_deduplicate(
    rows, width: int
) -> dict[int, tuple[bytes, list[tuple[int, int]]]]:
    """Return the kept bytes and removed spans for each document."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        windows = [
            data[start : start + width] for start in range(len(data) - width + 1)
        ]
        duplicate_mask = np.zeros(len(data), bool)
        for start, window in enumerate(windows):
            if window in seen:
                duplicate_mask[start : start + width] = True
        seen.update(windows)
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        kept_bytes = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        result[doc_id] = kept_bytes, [(run[0], run[-1] + 1) for run in runs]
    return result


def _assert_matches_brute_force(spark, rows, width: int = 50, **options):
    result = collect_by_doc_id(
        remove_repeated_substrings(create_df(spark, rows), width, **options)
    )
    actual = {
        doc_id: (bytes(r.kept_bytes), list(map(tuple, r.removed_spans)))
        for doc_id, r in result.items()
    }
    assert actual == _brute_force_deduplicate(rows, width)
    assert all(
        row.n_removed == row.n_bytes - len(row.kept_bytes) for row in result.values()
    )


@pytest.mark.parametrize("alphabet", [[0], [0, 255], list(range(256))])
@pytest.mark.parametrize("depth", [1, 7, 50, 300])
def test_bwt_merge_returns_sorted_rotations_and_lcp_array(alphabet, depth):
    rng = Random(depth)
    cyclic_texts = [bytes(rng.choices(alphabet, k=size)) for size in (1, 2, 90, 300)]
    cyclic_texts.append(cyclic_texts[3][100:] + cyclic_texts[2])
    rotations = [
        (text * (depth + 1))[i : i + depth]
        for text in cyclic_texts
        for i in range(len(text))
    ]
    suffix_array, lcp = build_merged_suffix_array(
        [np.frombuffer(t, np.uint8) for t in cyclic_texts], depth
    )
    ordered = [rotations[i] for i in suffix_array]
    assert sorted(suffix_array) == list(range(len(rotations))) and ordered == sorted(
        rotations
    )
    assert lcp.tolist() == [
        0,
        *[len(commonprefix(pair)) for pair in zip(ordered, ordered[1:])],
    ]


def test_matches_brute_force_on_duplicates_shared_passages_and_edge_cases(spark):
    rng = Random(21)
    long_text = generate_prose(rng, 900)
    base = random_words(rng, 300)
    short_text = generate_prose(rng, 3)
    window = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMN"
    texts = [
        long_text,
        long_text[16_000:40_000],
        "new " + long_text,
        short_text + short_text,
        short_text[:40],
        short_text[40:80],
    ]
    texts += [" ".join(apply_random_edits(rng, base, 6)) for _ in range(20)]
    texts += [
        f"<{window}>",
        f"({window})",
        f"[{window[1:]}]",
        window,
        window * 2,
        "a" * 500,
        "a" * 70,
    ]
    texts += [f"é{window[:49]}ä", f"©{window[:49]}ö", None, ""]
    _assert_matches_brute_force(
        spark, list(zip(rng.sample(range(-100, 100), len(texts)), texts))
    )


@pytest.mark.parametrize("width", [1, 5, 12])
def test_matches_brute_force_with_short_windows_and_small_alphabet(spark, width):
    rng = Random(width)
    rows = [(n, "".join(rng.choices("ab", k=rng.randint(0, 80)))) for n in range(80)]
    _assert_matches_brute_force(spark, rows, width, max_group_bytes=400)


def test_skewed_group_from_shared_line_is_split(spark, monkeypatch):
    rng, max_group_sizes = Random(22), []
    shared_line = generate_prose(rng, 1)
    rows = [
        (n, f"{generate_prose(rng, 1)}{shared_line}{generate_prose(rng, 1)}")
        for n in range(1500)
    ]
    original_split_off_copies = substrings._split_off_copies

    def split_and_record_size(passages, scratch):
        first_occurrences, duplicates = original_split_off_copies(passages, scratch)
        sizes = first_occurrences.groupBy("group").agg(
            F.sum(length("bytes")).alias("size")
        )
        max_group_sizes.append(sizes.agg(F.max("size")).first()[0])
        return first_occurrences, duplicates

    monkeypatch.setattr(substrings, "_split_off_copies", split_and_record_size)
    _assert_matches_brute_force(spark, rows, max_group_bytes=10_000)
    assert max_group_sizes[0] > 50_000 and max_group_sizes[1] < 10_000


def test_handles_duplicate_and_null_doc_ids(spark):
    text = generate_prose(Random(23), 2)
    rows = [
        (None, text),
        (3, text),
        (3, text),
        (3, f"{text}!"),
        (4, f"{text}?"),
        (4, f"{text}?"),
    ]
    result = remove_repeated_substrings(create_df(spark, rows)).collect()
    expected = Counter([*rows[:4], (4, "?"), (4, "?")])
    assert Counter((row.doc_id, row.clean_text) for row in result) == expected


def test_query_matches_brute_force_on_sample_data(spark, data_root):
    sample = pq.read_table(data_root / "sf0.001" / "documents.parquet").to_pylist()
    expected = _brute_force_deduplicate(
        [(row["doc_id"], row["text"]) for row in sample], 50
    )
    result = collect_by_doc_id(
        queries.repeated_substrings(spark, str(data_root / "sf0.001"))
    )
    assert {
        doc_id: (row.kept_sha256, row.n_spans) for doc_id, row in result.items()
    } == {
        doc_id: (sha256(kept_bytes).hexdigest(), len(spans))
        for doc_id, (kept_bytes, spans) in expected.items()
    }
