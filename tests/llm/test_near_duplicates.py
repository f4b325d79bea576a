"""Tests for near-duplicate clustering against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from flightmart.llm import near_duplicates
from flightmart.llm.components import contract_to_stars, merge_stars
from flightmart.llm.minhash import CirculantMinHash
from flightmart.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from flightmart.sources.scratch import workspace
from tests.llm.corpus import (
    collect_by_doc_id,
    apply_random_edits,
    create_df,
    lowered_words,
    random_words,
)


def _reference_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(members) for node, members in components.items()}


def _brute_force_clusters(texts: list[str]) -> dict[int, tuple[int, int]]:
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}
        for words in map(lowered_words, texts)
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 75 * len(shingle_sets[a] | shingle_sets[b])
    ]
    components = _reference_components(range(len(shingle_sets)), edges)
    return {
        doc_id: (len(shingles), components[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    }


def _cluster_texts(spark, texts: list[str]) -> dict[int, tuple[int, int]]:
    result = collect_by_doc_id(
        group_near_duplicates(create_df(spark, enumerate(texts)))
    )
    assert all(
        row.kept == (row.component_id == doc_id) for doc_id, row in result.items()
    )
    return {
        doc_id: (row.n_shingles, row.component_id) for doc_id, row in result.items()
    }


@pytest.fixture(scope="module")
def tangled() -> list[str]:
    """Return near-threshold variants, overlapping windows, shared-passage texts and short texts."""
    rng = Random(11)
    base, chain_words, passage = (random_words(rng, count) for count in (150, 400, 60))
    texts = [apply_random_edits(rng, base, rng.randint(2, 5)) for _ in range(120)]
    texts += [chain_words[start : start + 80] for start in range(0, 320, 8)]
    texts += [passage + random_words(rng, rng.randint(5, 25)) for _ in range(60)]
    texts = [" ".join(words) for words in texts]
    texts += [
        "A b",
        "a\tB ",
        "É b",
        "é b",
        "a b c",
        "",
        "",
        "1 2 3 4 5 6 7",
        "1 2 3 4 5 6 7 8",
    ]
    texts += texts[:15]
    rng.shuffle(texts)
    return texts


def test_clusters_match_brute_force(spark, tangled):
    assert _cluster_texts(spark, tangled) == _brute_force_clusters(tangled)


def test_prefix_filter_finds_edges_missed_by_center_pairs(spark, tangled, monkeypatch):
    original_pairs_with_centre = near_duplicates._pairs_with_centre
    monkeypatch.setattr(
        near_duplicates,
        "_pairs_with_centre",
        lambda df: original_pairs_with_centre(df.filter("n_members = 2")),
    )
    assert _cluster_texts(spark, tangled) == _brute_force_clusters(tangled)


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record how many candidate pairs each step verifies against their full shingle sets."""
    counts = []
    original_confirmed = near_duplicates._confirmed

    def count_and_verify(pairs, *args):
        counts.append(pairs.count())
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_and_verify)
    return counts


def test_comparison_count_is_linear_for_large_clusters(spark, compared):
    rng = Random(12)
    base = random_words(rng, 200)
    passage = random_words(rng, 80)
    texts = [apply_random_edits(rng, base, 2) for _ in range(1000)]
    texts += [passage + random_words(rng, 30) for _ in range(1000)]
    result = _cluster_texts(spark, [" ".join(words) for words in texts])
    assert [result[n][1] for n in range(2000)] == [0] * 1000 + list(range(1000, 2000))
    assert sum(compared) < 5 * len(texts)


def test_similar_clusters_avoid_all_pairs_comparison(spark, compared):
    rng = Random(14)
    template = random_words(rng, 160)
    originals = [template + random_words(rng, 40) for _ in range(3)]
    texts = [
        apply_random_edits(rng, words, min(n, 1))
        for words in originals
        for n in range(500)
    ]
    result = _cluster_texts(spark, [" ".join(words) for words in texts])
    assert [result[n][1] for n in range(1500)] == [0] * 500 + [500] * 500 + [1000] * 500
    assert sum(compared) < 5 * len(texts)


def test_handles_duplicate_and_null_doc_ids(spark):
    rows = [
        (1, "a"),
        (5, "a"),
        (5, "b"),
        (5, "b"),
        (7, "b"),
        (None, "a"),
        (9, "c"),
        (9, "c"),
    ]
    result = group_near_duplicates(create_df(spark, rows)).collect()
    expected = {
        (1, 1, True),
        (5, 1, False),
        (7, 1, False),
        (None, None, True),
        (9, 9, True),
    }
    assert len(result) == len(rows)
    assert {(row.doc_id, row.component_id, row.kept) for row in result} == expected
    deduplicated = drop_near_duplicates(create_df(spark, rows)).collect()
    assert Counter(deduplicated) == Counter([(1, "a"), (None, "a"), (9, "c")])


def test_minhash_estimates_jaccard_and_lsh_bands_collide_at_threshold():
    config = SimilarityConfig()
    rng = np.random.default_rng(0)
    minhash = CirculantMinHash(config.n_bands, config.band_width, config.seed)
    unions = [rng.integers(2**62, size=size) for size in [8, 80, 1600] * 300]
    pairs = [(union[len(union) // 8 :], union[: -len(union) // 8]) for union in unions]
    signature_matches = [minhash.signature(a) == minhash.signature(b) for a, b in pairs]
    band_matches = np.array(
        [minhash.buckets(a) == minhash.buckets(b) for a, b in pairs]
    )
    assert np.mean(signature_matches) == pytest.approx(0.75, abs=0.01)
    assert band_matches.mean() == pytest.approx(0.75**config.band_width, abs=0.01)
    assert band_matches.any(axis=1).all()


def test_connected_components_on_long_path_and_random_edges(spark):
    rng = Random(13)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *[rng.sample(range(200, 500), 2) for _ in range(170)],
    ]
    edges_df = create_df(
        spark, [(max(edge), min(edge)) for edge in edges], "high bigint, low bigint"
    )
    with workspace(spark) as scratch:
        stars = dict(contract_to_stars(edges_df, scratch).collect())
    expected = _reference_components(range(500), edges)
    assert stars == {node: root for node, root in expected.items() if root != node}


def test_merge_stars_relabels_all_nodes_of_connected_stars(spark):
    stars = create_df(
        spark, [(5, 1), (6, 2), (7, 2), (8, 3), (9, 0)], "high bigint, low bigint"
    )
    edges = create_df(
        spark, [(3, 2), (3, 2), (4, 3), (4, 1)], "high bigint, low bigint"
    )
    with workspace(spark) as scratch:
        merged = sorted(merge_stars(stars, edges, scratch).collect())
    assert merged == [*[(node, 1) for node in range(2, 9)], (9, 0)]
