"""Tests for source mixing: target allocation, shard quotas and text sampling."""

from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from flightmart.llm.apportionment import sainte_lague_quotas, with_capped_targets
from flightmart.llm.mixing import (
    MixConfig,
    mix_sources,
    extract_mixed_texts,
    weights_by_source,
    round_robin_weights,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, generate_prose, split_words

DOCS_DDL = "doc_id bigint, text string, source string"


def _reference_allocation(weights, caps, budget):
    targets = {}
    while remaining := [
        name for name in weights if name not in targets and weights[name]
    ]:
        scale = (budget - sum(targets.values())) / sum(
            weights[name] for name in remaining
        )
        capped = {
            name: caps[name] for name in remaining if weights[name] * scale > caps[name]
        }
        targets |= capped or {name: weights[name] * scale for name in remaining}
    return {name: targets.get(name, 0) for name in weights}


@pytest.mark.parametrize("budget", [0, 500, 6000, 10**6])
def test_capped_targets_match_iterative_redistribution(spark, budget):
    rng, caps = Random(budget), [0, 50, 400, 900]
    rows = [(f"s{n}", float(rng.randint(0, 3)), rng.choice(caps)) for n in range(30)]
    sources = create_df(spark, rows, "source_key string, weight double, cap bigint")
    result = with_capped_targets(sources, lit(budget), col("cap")).collect()
    expected = _reference_allocation(
        {r[0]: r[1] for r in rows}, {r[0]: r[2] for r in rows}, budget
    )
    assert {row.source_key: row.target for row in result} == pytest.approx(expected)


@pytest.mark.parametrize(
    "targets", [[530, 240, 230], [70] * 7, [9000, *[6] * 40], [3], [0, 95]]
)
def test_quotas_match_sequential_sainte_lague_allocation(spark, targets):
    source_targets = {f"s{n:02}": float(target) for n, target in enumerate(targets)}
    n_blocks = int(sum(targets) / 10 + 0.5)
    allocated = Counter()
    expected = Counter()
    for block in range(1, n_blocks + 1):
        winner = max(
            source_targets,
            key=lambda name: source_targets[name] / (2 * allocated[name] + 1),
        )
        allocated[winner] += 1
        expected[
            winner, next(s for s in range(4) if block <= n_blocks * (s + 1) // 4)
        ] += 1
    sources = create_df(
        spark, source_targets.items(), "source_key string, target double"
    )
    quotas = (
        sainte_lague_quotas(sources, block_size=10, n_shards=4)
        .filter("quota != 0")
        .collect()
    )
    assert {(row.source_key, row.shard): row.quota for row in quotas} == expected


@pytest.fixture(scope="module")
def docs(spark):
    rng = Random(5)
    source_names = ["web"] * 12 + ["Books", "code", "code", "é", "", None]
    rows = [
        (n, "word " * rng.randint(0, 200), rng.choice(source_names)) for n in range(600)
    ]
    return create_df(spark, [*rows, *rows[:20], (600, None, "silent")], DOCS_DDL)


def test_sources_reach_targets_and_shards_are_balanced(docs):
    config = MixConfig(block_words=16, n_shards=4)
    rows = mix_sources(docs, round_robin_weights([3, 1, 2]), config).collect()
    sizes = Counter()
    sampled_words = Counter()
    shard_sizes = Counter()
    partial_docs = Counter()
    repeat_counts = defaultdict(set)
    for row in rows:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
        partial_docs[row.source] += row.taken != row.copies * row.size
        position_counts = Counter(
            p.first_word + i for p in row.pieces for i in range(p.n_words)
        )
        assert position_counts.total() == row.taken and position_counts.keys() <= set(
            range(row.size)
        )
        repeat_counts[row.source] |= {position_counts[i] for i in range(row.size)}
        for piece in row.pieces:
            shard_sizes[piece.shard] += piece.n_words

    weights = dict(
        zip(["", "Books", "code", "silent", "web", "é", None], [3, 1, 2] * 3)
    )
    targets = _reference_allocation(
        weights, {name: 2 * sizes[name] for name in weights}, 1.5 * sizes.total()
    )
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert {row.source: row.source_size for row in rows} == dict(sizes)
    assert dict(sampled_words) == pytest.approx(targets, abs=2 * config.block_words)
    assert all(
        max(counts) <= min(2, min(counts) + 1)
        for counts in repeat_counts.values()
        if counts
    )
    assert max(partial_docs.values()) <= 2
    assert (
        len(shard_sizes) == 4
        and max(shard_sizes.values()) - min(shard_sizes.values())
        <= 4 * config.block_words
    )


def test_sampling_depends_on_seed_but_not_partitioning(docs):
    def collect_sample(df, seed):
        mixed = mix_sources(
            df, weights_by_source({"web": 2, None: 1}), MixConfig(budget=0.2, seed=seed)
        )
        return Counter(
            mixed.filter("taken > 0").select("doc_id", "source", "taken").collect()
        )

    sample = collect_sample(docs, 1)
    assert {row.source for row in sample} == {"web", None}
    assert sample == collect_sample(docs.repartition(7), 1) != collect_sample(docs, 2)


def test_extracted_texts_match_sampled_word_ranges(spark):
    rng = Random(6)
    texts = [*EDGE_CASE_TEXTS, *[f" {generate_prose(rng, 5)}\n" for _ in range(30)]]
    docs = create_df(
        spark, [(n, text, "ab"[n % 2]) for n, text in enumerate(texts)], DOCS_DDL
    )
    mixed = mix_sources(
        docs, round_robin_weights([3, 2]), MixConfig(block_words=16, n_shards=4)
    )
    pieces = extract_mixed_texts(mixed).collect()
    for piece in pieces:
        full_text = texts[piece.doc_id]
        assert (
            split_words(piece.text)
            == split_words(full_text)[piece.first_word :][: piece.n_words]
        )
        assert piece.text in full_text
        assert (piece.text == full_text) == (
            piece.n_words == len(split_words(full_text))
        )
    assert {piece.first_word > 0 for piece in pieces} == {True, False}
    n_sampled_words = mixed.agg(F.sum("taken")).first()[0]
    assert sum(len(split_words(piece.text)) for piece in pieces) == n_sampled_words
