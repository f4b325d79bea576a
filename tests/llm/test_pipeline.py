"""Tests that each corpus pipeline stage is applied and handles edge-case input."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, generate_prose

DDL = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint, "
    "kept string, row string, copies string, contaminated string"
)
EXTRA_VALUES = ("a", "b", "c", "d")
BENCHMARK_ITEM = generate_prose(Random(51), 2)


def _folder(spark, path, rows) -> str:
    create_df(spark, rows, DDL).write.parquet(str(path / "documents.parquet"))
    benchmark_items = create_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    )
    benchmark_items.write.parquet(str(path / "benchmark.parquet"))
    return str(path)


def test_shards_contain_only_clean_deduplicated_uncontaminated_documents(
    spark, tmp_path
):
    rng = Random(52)
    clean_texts = [generate_prose(rng, 10) for _ in range(40)]
    texts = [
        f"Home | News | Shop\n{clean_texts[0]}",
        *clean_texts[1:],
        clean_texts[1],
        clean_texts[2] + " One more.",
    ]
    texts += [
        f"{generate_prose(rng, 9)} {BENCHMARK_ITEM}",
        generate_prose(rng, 9).replace(" ", " | "),
        *EDGE_CASE_TEXTS,
    ]
    sources = ["books", None]
    rows = [
        (n, text, None, sources[n % 2], None, *EXTRA_VALUES)
        for n, text in enumerate(texts)
    ]
    result = corpus_pipeline.run(
        spark, _folder(spark, tmp_path, rows + rows[:4])
    ).collect()

    # Weights of 3:1 would upsample books 2.25x. The cap is 2x, which leaves 1x for the rest.
    assert Counter(row.doc_id for row in result) == {n: 2 - n % 2 for n in range(40)}
    assert all(
        (row.text, row.n_chars) == (clean_texts[row.doc_id], len(row.text))
        for row in result
    )
    assert all(row[5:9] == EXTRA_VALUES for row in result)
    assert len({(row.shard, row.slot) for row in result}) == len(result)
    assert {row.shard for row in result} == set(range(16))


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_schema_and_keeps_clean_edge_case_rows(spark, tmp_path, name):
    long_text = generate_prose(Random(53), 3000)
    short_text = generate_prose(Random(54), 8)
    rows = [
        (n, text, None, None, None, *EXTRA_VALUES)
        for n, text in enumerate([*EDGE_CASE_TEXTS, long_text])
    ]
    rows += [(50, short_text, "en", None, 1, *EXTRA_VALUES)] * 2 + [
        (None, short_text[::-1] + ".", *[None] * 7)
    ]
    data_dir = _folder(spark, tmp_path, rows)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    assert result.dtypes == docs.dtypes
    assert {long_text, short_text} <= {row.text for row in result.collect()}


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    assert corpus_pipeline.run(spark, _folder(spark, tmp_path, [])).collect() == []
