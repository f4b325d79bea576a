"""Build training shards from raw documents: clean, deduplicate, decontaminate, mix and shard.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUTPUT

``DATA`` contains the ``documents`` and ``benchmark`` tables. Each stage takes the previous stage's
output, including any extra columns, and all but the last preserve the input columns regardless of
their names. Every stage processes the full text, accepts nulls in any column, and returns an empty
DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, inline, length, struct

from flightmart.llm.decontamination import find_contamination
from flightmart.llm.mixing import mix_sources, round_robin_weights
from flightmart.llm.near_duplicates import drop_near_duplicates
from flightmart.llm.quality import apply_quality_rules
from flightmart.llm.queries import N_SHARDS, SOURCE_WEIGHTS
from flightmart.llm.sharding import assign_shards, write_shards
from flightmart.session import get_session
from flightmart.sources.datasets import load_table
from flightmart.sources.scratch import materialize, workspace


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the lines and documents that fail the quality rules.

    Null, empty and short texts are dropped. Duplicate rows get the same result. ``n_chars``, if
    present, is updated to the length of the cleaned text.
    """
    valid_docs = apply_quality_rules(_wrap_input_row(docs)).filter("kept")
    row = col("row").withField("text", col("clean_text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", length("clean_text").cast(docs.schema["n_chars"].dataType)
        )
    return valid_docs.select(row.alias("row")).select("row.*")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster: the document with the smallest id.

    Texts with no words and rows with a null id are never treated as near-duplicates. Duplicate rows
    are reduced to one.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or near match of a benchmark item.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    flagged_docs = find_contamination(
        _wrap_input_row(docs), load_table(spark, sf_dir, "benchmark")
    )
    return flagged_docs.filter(~col("contaminated")).select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting zero, one or two rows for each.

    A null source is treated as a separate source. Texts with no words are dropped, and duplicate
    rows are sampled separately.
    """
    mixed_docs = mix_sources(
        _wrap_input_row(docs, "source"), round_robin_weights(SOURCE_WEIGHTS)
    )
    return mixed_docs.select(inline(array_repeat("row", "copies")))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, plus the ``size`` and ``n_tokens`` used to assign them.

    These overwrite input columns with the same names. Null and empty texts have size 1, and each
    duplicate row gets its own slot.
    """
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("quality_rules", clean),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, persisting intermediate results until the run ends."""
    docs = load_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with workspace(spark) as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _wrap_input_row(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select operator inputs and nest the full row in ``row`` to avoid column name collisions."""
    return docs.select("doc_id", "text", *extra_cols, struct("*").alias("row"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    arguments = parser.parse_args()
    write_shards(run(get_session(), arguments.data), arguments.output)
