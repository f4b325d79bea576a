"""Tests that token files round-trip the tokenizer's IDs in order and use a compact index."""

import shutil
from collections import Counter
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from flightmart.llm import queries, token_files, tokenizing
from flightmart.llm.elias_fano import EliasFano, encode_sequence
from flightmart.llm.token_files import read_token_files, write_token_files
from flightmart.llm.token_format import TokenFile
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, generate_prose


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir) -> str:
    return str(tokenizer_dir / queries.TOKENIZER)


def _reference_encode(tokenizer_file: str, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50), max_size=300))
def test_elias_fano_round_trips_sorted_sequences(values):
    sequence = EliasFano(encode_sequence(np.array(sorted(values), np.uint64)))
    assert sequence.take(np.arange(len(sequence))[::-1]).tolist() == sorted(
        values, reverse=True
    )


def test_encoded_offsets_size_is_near_entropy_bound():
    lengths = np.random.default_rng(0).integers(1, 2000, 50_000)
    lengths[777] = 5_000_000
    encoded = encode_sequence(end_offsets := np.cumsum(lengths))
    assert 8 * len(encoded) / len(end_offsets) < np.log2(lengths.mean()) + 2.2
    assert np.array_equal(
        EliasFano(encoded).take(np.arange(len(end_offsets))), end_offsets
    )
    with pytest.raises(IndexError):
        EliasFano(encoded).take([len(end_offsets)])
    with pytest.raises(ValueError):
        encode_sequence(np.array([2, 1]))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_encoding_matches_full_text_encoding(
    tokenizer_dir, name, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 30_000)
    whitespace = "  \n\n\t\r\x1c\x85\xa0\u1680\u2003\u3000"
    fragments = [*whitespace, *".,'!<é漢🙂9sA", "'s", "'ll", "the", "<|endoftext|>"]
    rng = Random(31)
    encoder = tokenizing.create_encoder((tokenizer_dir / name).read_text())
    assert isinstance(encoder, tokenizing.PiecewiseEncoder) == name.startswith("byte")
    for _ in range(8):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 20))) for _ in range(500)
        ]
        token_ids, offsets = encoder.encode(pa.array(texts))
        actual = [
            doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
        ]
        assert actual == _reference_encode(str(tokenizer_dir / name), texts)


@pytest.mark.parametrize("end_id", [0, 70_000])
def test_edge_case_rows_round_trip_across_multiple_files(
    spark, tmp_path, tokenizer_file, end_id
):
    rng, path = Random(32), str(tmp_path / "a folder")
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 2000),
        *[generate_prose(rng, 2) for _ in range(300)],
    ]
    rows = list(zip(rng.sample(range(-(10**6), 10**6), len(texts)), texts))
    rows += [
        (None, "no id"),
        (None, None),
        (-(2**63), "a"),
        (2**63 - 1, "z"),
        *[(5, "twice")] * 2,
    ]
    conflicting_schema = "doc_id bigint, text string, file string, ids string"
    docs = create_df(spark, [(*row, "x", "y") for row in rows], conflicting_schema)
    write_token_files(docs, path, tokenizer_file, end_id, ids_per_file=1000)

    result = sorted(read_token_files(spark, path).collect(), key=lambda row: row.start)
    token_ids = [tuple(np.frombuffer(row.ids, "<u4").tolist()) for row in result]
    expected = zip(rows, _reference_encode(tokenizer_file, [text for _, text in rows]))
    assert Counter(zip([row.doc_id for row in result], token_ids)) == Counter(
        (doc_id, (*doc_tokens, end_id)) for (doc_id, _), doc_tokens in expected
    )
    non_null_doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in result] == [None, None, *non_null_doc_ids]
    assert [row.start for row in result] == [
        0,
        *np.cumsum([row.n_tokens for row in result])[:-1],
    ]
    files = [
        TokenFile(pa.OSFile(str(file))) for file in sorted(tmp_path.glob("*/*.tokens"))
    ]
    assert len(files) > 20
    assert [
        tuple(file[n].tolist()) for file in files for n in range(len(file))
    ] == token_ids


def test_ignores_orphaned_files_and_rejects_overwrites_and_truncated_files(
    spark, tmp_path, tokenizer_file
):
    docs = create_df(spark, [(1, "some text")])
    path = tmp_path / "corpus"
    write_token_files(docs, str(path), tokenizer_file)
    shutil.copy(next(path.glob("*.tokens")), path / "00000000-00000000-0.tokens")
    assert read_token_files(spark, str(path)).count() == 1
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(path), tokenizer_file)
    with pytest.raises(ValueError, match="complete"):
        TokenFile(pa.BufferReader(next(path.glob("*.tokens")).read_bytes()[:-1]))


def test_task_retries_do_not_duplicate_documents(
    spark, tmp_path, tokenizer_file, monkeypatch
):
    original_write_partition = token_files._write_partition

    def write_then_fail_first_attempt(*args):
        yield from original_write_partition(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor was lost")

    monkeypatch.setattr(token_files, "_write_partition", write_then_fail_first_attempt)
    path = tmp_path / "corpus"
    write_token_files(
        create_df(spark, [(n, "a") for n in range(20)]), str(path), tokenizer_file
    )
    result = read_token_files(spark, str(path)).select("doc_id", "start")
    assert sorted(result.collect()) == [(n, 2 * n) for n in range(20)]
    assert (
        len(list(path.glob("*.tokens")))
        == 2 * pq.read_table(path / "manifest").num_rows
    )


def test_empty_input_writes_empty_corpus(spark, tmp_path, tokenizer_file):
    write_token_files(create_df(spark, []), str(tmp_path / "corpus"), tokenizer_file)
    assert read_token_files(spark, str(tmp_path / "corpus")).collect() == []


def test_query_matches_reference_tokenizer_on_sample_data(
    spark, data_root, tokenizer_file
):
    sample = (
        pq.read_table(data_root / "sf0.001/documents.parquet")
        .sort_by("doc_id")
        .to_pydict()
    )
    expected, start = [], 0
    for doc_id, token_ids in zip(
        sample["doc_id"], _reference_encode(tokenizer_file, sample["text"])
    ):
        expected.append(
            (doc_id, start, len(token_ids) + 1, crc32(np.array([*token_ids, 0], "<u4")))
        )
        start += len(token_ids) + 1
    assert (
        sorted(queries.token_files(spark, str(data_root / "sf0.001")).collect())
        == expected
    )
