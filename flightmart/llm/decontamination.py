"""Detect benchmark contamination in documents using fuzzy word-level matching."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    lit,
    make_valid_utf8,
    octet_length,
    sort_array,
    xxhash64,
)

from flightmart.llm.arrays import to_list_array, iter_text_blocks
from flightmart.llm.batches import use_small_batches
from flightmart.llm.benchmark_index import BenchmarkIndex, Match
from flightmart.llm.columns import (
    stash_input_columns,
    text_or_empty,
    text_fingerprint,
    restore_input_columns,
)
from flightmart.llm.shuffled_order import (
    compute_slice_offsets,
    with_offsets,
    with_slices,
)
from flightmart.operators.joins import broadcast_if_small
from flightmart.sources.scratch import (
    Workspace,
    create_literal_df,
    materialize,
    workspace,
)

_TEXT_KEY = ["id", "version"]
_MATCH_TYPE = "struct<item_id: bigint, edits: bigint, end_word: bigint>"


@dataclass(frozen=True)
class SearchConfig:
    """Edit distance threshold, target recall and benchmark batch size for the search.

    ``recall`` is the target for matches at the maximum edit distance. Closer matches have higher
    recall, and exact matches are always found.
    """

    edit_percent: int = 15
    recall: float = 0.98
    batch_bytes: int = 2 * 2**20
    seed: int = 0

    def __post_init__(self):
        if not (0 <= self.edit_percent <= 30 and 0 < self.recall < 1):
            raise ValueError(
                "edit_percent must be from 0 to 30, and recall between 0 and 1"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Add a ``contaminated`` flag and each document's ``matches`` against ``benchmark``.

    An item (``item_id``, ``text``) matches if some span of the document differs from it by
    inserting, deleting or substituting at most ``edit_percent`` of its words, ignoring case and
    punctuation. Each match holds the ``item_id`` and the closest span's ``edits`` and ``end_word``.

    Sliding windows of the item lengths are CGK-embedded and looked up in bit-sampling LSH tables.
    Each candidate is verified by exact edit distance, so there are no false positives. At most
    ``batch_bytes`` of the benchmark, plus one item, are indexed and broadcast at a time, and each
    batch requires one scan of the documents.

    Null or empty texts and items never match, but single-word items can. Items are deduplicated.
    IDs may be null or duplicated on either side. Long texts are not truncated, and ties between
    spans go to the earliest. Empty ``docs`` produces no rows, and an empty ``benchmark`` produces
    no matches. A result column replaces an input column of the same name.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    valid_text = make_valid_utf8(text_or_empty())
    stashed_df = stash_input_columns(
        docs,
        id=coalesce("doc_id", lit(0)),
        version=text_fingerprint(),
        words=valid_text,
    )
    with workspace(spark) as scratch:
        matches_df = create_literal_df(
            spark, [], f"id bigint, version bigint, match {_MATCH_TYPE}"
        )
        for items in _iter_benchmark_batches(benchmark, config.batch_bytes, scratch):
            index_broadcast = _broadcast_index(spark, items, config)
            searched_df = stashed_df.withColumn(
                "found", _find_matches(col("words"), index_broadcast)
            )
            matches_df = matches_df.union(
                scratch.store(searched_df.select(*_TEXT_KEY, explode("found")))
            )
            index_broadcast.destroy()
        sorted_matches = sort_array(collect_set("match")).alias("found")
        matches_df = broadcast_if_small(
            materialize(matches_df.groupBy(*_TEXT_KEY).agg(sorted_matches))
        )
    result_cols = [
        col("found").isNotNull().alias("contaminated"),
        coalesce("found", array()).alias("matches"),
    ]
    return restore_input_columns(
        docs, stashed_df.join(matches_df, _TEXT_KEY, "left"), result_cols
    )


def _iter_benchmark_batches(
    benchmark: DataFrame, batch_bytes: int, scratch: Workspace
) -> Iterator[pa.Table]:
    text = make_valid_utf8("text").alias("text")
    items = (
        benchmark.select(col("item_id").cast("bigint"), text)
        .filter("text != ''")
        .distinct()
    )
    order_cols = {"all": lit(0), "rank": xxhash64("item_id", "text")}
    sliced_df = with_slices(items.withColumns(order_cols))
    text_bytes = octet_length("text")
    offsets_df = with_offsets(
        sliced_df,
        compute_slice_offsets(sliced_df, "all", text_bytes),
        "all",
        text_bytes,
    )
    batch_col = floor(col("offset") / batch_bytes).alias("batch")
    batched_df, metrics = scratch.store_and_measure(
        offsets_df.select("item_id", "text", batch_col), batches=collect_set("batch")
    )
    for batch_id in sorted(metrics["batches"]):
        yield batched_df.filter(col("batch") == batch_id).toArrow()


def _broadcast_index(
    spark: SparkSession, items: pa.Table, config: SearchConfig
) -> Broadcast:
    item_ids, item_texts = (
        items[name].combine_chunks() for name in ("item_id", "text")
    )
    index = BenchmarkIndex.of(
        item_texts, config.edit_percent, config.recall, config.seed
    )
    return spark.sparkContext.broadcast((item_ids, tuple(index)))


def _find_matches(text: Column, index_broadcast: Broadcast) -> Column:
    @arrow_udf(f"array<{_MATCH_TYPE}>")
    def search_udf(texts: pa.Array) -> pa.Array:
        item_ids, index_fields = index_broadcast.value
        blocks = (texts[block_slice] for block_slice in iter_text_blocks(texts))
        match_lists = [
            _to_match_lists(
                BenchmarkIndex(*index_fields).search(block), len(block), item_ids
            )
            for block in blocks
        ]
        return pa.concat_arrays(match_lists)

    # Mark the UDF nondeterministic, or Spark would re-evaluate it for every filter on its output.
    return search_udf.asNondeterministic()(text)


def _to_match_lists(matches: list[Match], n_texts: int, item_ids: pa.Array) -> pa.Array:
    row, item, edits, end_word = (
        np.array(matches, np.int64).reshape(-1, len(Match._fields)).T
    )
    batch = pa.record_batch(
        {"item_id": item_ids.take(item), "edits": edits, "end_word": end_word}
    )
    return to_list_array(
        batch.to_struct_array(), np.searchsorted(row, np.arange(n_texts + 1))
    )
