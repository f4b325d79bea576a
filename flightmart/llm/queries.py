"""Queries that apply the corpus operators to the ``documents`` table of a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, sha2, size

from flightmart.llm.columns import text_or_empty
from flightmart.llm.decontamination import find_contamination
from flightmart.llm.language_model import score_documents, train_language_model
from flightmart.llm.licenses import scan_licenses
from flightmart.llm.line_windows import remove_repeated_lines
from flightmart.llm.mixing import mix_sources, round_robin_weights
from flightmart.llm.near_duplicates import group_near_duplicates
from flightmart.llm.quality import apply_quality_rules
from flightmart.llm.sharding import assign_shards
from flightmart.llm.substrings import remove_repeated_substrings
from flightmart.llm.token_files import read_token_files, write_token_files
from flightmart.sources.datasets import load_table
from flightmart.sources.scratch import new_scratch_path

N_SHARDS = 16
SOURCE_WEIGHTS = (3, 1, 2)
TOKENIZER = "byte_bpe_50k.json"


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed line counts and ``kept`` flag."""
    evaluated = apply_quality_rules(_load_texts(spark, sf_dir))
    base_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    base_failed = ~col("kept") & (col("rejected_as") != "lost_too_much")
    detail_cols = evaluated.drop("doc_id", "text", "kept", *base_cols).columns
    return evaluated.select(
        "doc_id", *base_cols, base_failed.alias("base_failed"), "kept", *detail_cols
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licences that each document declares, with the matching sentences."""
    return scan_licenses(_load_texts(spark, sf_dir)).drop("text")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a language model trained on a 6/7 split of the corpus."""
    is_holdout = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    docs = _load_texts(spark, sf_dir).withColumn("held_out", is_holdout)
    model = train_language_model(docs.filter(~col("held_out")))
    train_tokens = lit(model.n_tokens).cast("bigint").alias("train_tokens")
    count_cols = ["n_tokens", "n_known", train_tokens]
    score_cols = ["base_score", "score", "perplexity"]
    return score_documents(docs, model).select(
        "doc_id", "held_out", *count_cols, *score_cols
    )


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus to token files and read back each document's offset and checksum.

    The tokenizer is loaded from the directory in the ``TOKENIZER_DIR`` environment variable.
    """
    path = new_scratch_path(spark)
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    write_token_files(_load_texts(spark, sf_dir), path, tokenizer_path)
    checksum = crc32("ids").alias("ids_crc32")
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", checksum)


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the spans removed by deduplicating 50-byte substrings against earlier documents."""
    return remove_repeated_substrings(_load_texts(spark, sf_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        "removed_spans",
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and ``kept`` flag."""
    return group_near_duplicates(_load_texts(spark, sf_dir)).drop("text")


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot. Shards are balanced by bytes and can't be extended."""
    docs = _load_texts(spark, sf_dir).withColumn("text_crc32", crc32(text_or_empty()))
    return assign_shards(docs, N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix 1.5 times the corpus size."""
    mixed = mix_sources(
        load_table(spark, sf_dir, "documents"), round_robin_weights(SOURCE_WEIGHTS)
    )
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "pieces"
    )


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove the three-line windows that already occurred earlier in the corpus."""
    return remove_repeated_lines(_load_texts(spark, sf_dir)).drop("text")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the benchmark items that each document contains as exact or near matches."""
    benchmark = load_table(spark, sf_dir, "benchmark")
    return find_contamination(_load_texts(spark, sf_dir), benchmark).drop("text")


def _load_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_table(spark, sf_dir, "documents").select("doc_id", "text")
