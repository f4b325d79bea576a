"""Exact substring deduplication: remove long byte sequences found in an earlier document."""

from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
)

from flightmart.llm.arrays import (
    lengths_to_bounds,
    to_binary_array,
    to_ragged_bytes,
    changes,
    to_list_array,
    bounds_to_row_indices,
    row_sums,
    iter_chunk_slices,
    iter_text_blocks,
)
from flightmart.llm.batches import use_small_batches
from flightmart.llm.bwt import build_merged_suffix_array
from flightmart.llm.columns import (
    digest,
    prepare_for_skewed_join,
    disable_broadcast,
    stash_input_columns,
    text_or_empty,
    text_fingerprint,
    restore_input_columns,
)
from flightmart.llm.passages import RoutingConfig, find_candidate_passages
from flightmart.llm.repeated_rows import deduplicate_texts
from flightmart.sources.scratch import Workspace, materialize, workspace

_TEXT_KEY = ["doc_id", "version"]
_SPAN_SCHEMA = "doc_id bigint, version bigint, start bigint, end bigint"
_REMOVAL_RESULT_SCHEMA = (
    "kept_bytes binary, removed_spans array<struct<start: bigint, end: bigint>>"
)

_MIN_BYTES_LIMIT = 2**12
_CHUNK_WINDOWS = 2**14
_FINE_CHUNK_WINDOWS = 64
_SHARD_BYTES = 2**15
_MERGE_BYTES = 2**17


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 50, max_group_bytes: int = 2**18
) -> DataFrame:
    """Remove every ``min_bytes``-byte window that also occurs in a row with a smaller ``doc_id``.

    Texts are compared as UTF-8 bytes. Matches never cross document boundaries and are always
    computed against the original input. Adds ``n_bytes``, ``n_removed``, the maximal
    ``removed_spans`` (``start`` and exclusive ``end``), ``kept_bytes`` and ``clean_text``, which is
    ``kept_bytes`` decoded with U+FFFD wherever a character was split.

    The result is exact. Candidate passages are partitioned so that all occurrences of a substring
    land in the same group, and identical passages are deduplicated before the search. Groups are
    packed into shards, whose Burrows-Wheeler transforms are merged to find the suffix array
    intervals of equal substrings. A skewed group larger than ``max_group_bytes``, such as one for a
    boilerplate line, is repartitioned by full window into groups of bounded size.

    Null, empty and short texts have nothing removed. Repeats within a document, or across rows with
    the same id, are kept. Rows with a null id are never matched against other rows. Long texts are
    not truncated, empty input gives empty output, and output columns overwrite input columns of the
    same name.
    """
    if not 1 <= min_bytes <= _MIN_BYTES_LIMIT:
        raise ValueError(f"min_bytes must be from 1 to {_MIN_BYTES_LIMIT}")
    use_small_batches(docs.sparkSession)
    rows = stash_input_columns(
        docs,
        doc_id=col("doc_id").cast("bigint"),
        version=text_fingerprint(),
        bytes=text_or_empty().cast("binary"),
    )
    texts = rows.filter("doc_id IS NOT NULL").select(
        *_TEXT_KEY, lit(0).alias("offset"), "bytes"
    )
    with workspace(docs.sparkSession) as work:
        texts = deduplicate_texts(texts, work)
        spans = _find_repeated_spans(texts, min_bytes, max_group_bytes, work)
        sorted_spans = sort_array(collect_set(struct("start", "end"))).alias("spans")
        spans = materialize(spans.groupBy(*_TEXT_KEY).agg(sorted_spans))

    remove_spans_udf = arrow_udf(
        _remove_spans, _REMOVAL_RESULT_SCHEMA
    ).asNondeterministic()
    rows_with_spans = rows.join(disable_broadcast(spans), _TEXT_KEY, "left")
    cleaned = rows_with_spans.withColumn("cut", remove_spans_udf("bytes", "spans"))
    n_bytes = octet_length("bytes").cast("bigint")
    output_columns = [
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("cut.kept_bytes")).alias("n_removed"),
        "cut.removed_spans",
        "cut.kept_bytes",
        make_valid_utf8(col("cut.kept_bytes").cast("string")).alias("clean_text"),
    ]
    return restore_input_columns(docs, cleaned, output_columns)


def _find_repeated_spans(
    texts: DataFrame, min_bytes: int, max_group_bytes: int, work: Workspace
) -> DataFrame:
    total_bytes = texts.agg(F.sum(octet_length("bytes"))).first()[0] or 0
    coarse_config = RoutingConfig(min_bytes, ceil(0.64 * min_bytes), _CHUNK_WINDOWS)
    originals, duplicate_spans = _split_off_copies(
        find_candidate_passages(texts, total_bytes, coarse_config), work
    )

    byte_length = octet_length("bytes")
    group_sizes = originals.groupBy("group").agg(
        F.sum(byte_length).alias("group_bytes")
    )
    skewed_groups, metrics = work.store_and_measure(
        group_sizes.filter(col("group_bytes") > max_group_bytes),
        size=F.sum("group_bytes"),
    )
    if metrics["size"]:
        fine_config = RoutingConfig(min_bytes, min_bytes, _FINE_CHUNK_WINDOWS)
        regrouped = find_candidate_passages(
            originals.join(skewed_groups, "group", "semi"), metrics["size"], fine_config
        )
        fine_originals, fine_duplicate_spans = _split_off_copies(regrouped, work)
        originals = originals.join(skewed_groups, "group", "anti").unionByName(
            fine_originals
        )
        duplicate_spans = duplicate_spans.union(fine_duplicate_spans)

    def search_bucket(passages: pa.Table) -> pa.Table:
        return _find_later_occurrences(passages, min_bytes)

    n_buckets = ceil((originals.agg(F.sum(byte_length)).first()[0] or 1) / _MERGE_BYTES)
    buckets = originals.withColumn("merge", pmod("group", lit(n_buckets))).groupBy(
        "merge"
    )
    return buckets.applyInArrow(search_bucket, _SPAN_SCHEMA).union(duplicate_spans)


def _split_off_copies(
    passages: DataFrame, work: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the passages with no exact duplicate in an earlier document, and spans of the rest."""
    hashed = work.store(passages.withColumn("content", digest(col("bytes"))))
    min_doc_ids = hashed.groupBy("content").agg(F.min("doc_id").alias("earliest"))
    flagged = work.store(
        hashed.join(prepare_for_skewed_join(min_doc_ids), "content").select(
            *_TEXT_KEY,
            "group",
            "offset",
            (col("offset") + octet_length("bytes")).alias("end"),
            when(col("doc_id") == col("earliest"), col("bytes")).alias("bytes"),
        )
    )
    duplicate_spans = flagged.filter("bytes IS NULL").select(
        *_TEXT_KEY, col("offset").alias("start"), "end"
    )
    return flagged.filter("bytes IS NOT NULL").drop("end"), duplicate_spans


def _find_later_occurrences(passages: pa.Table, min_bytes: int) -> pa.Table:
    """Return the spans of substrings that also occur in a passage with a smaller ``doc_id``."""
    data, bounds = to_ragged_bytes(passages["bytes"])
    shard_ends = [
        bounds[rows.stop] for rows in iter_chunk_slices(np.diff(bounds), _SHARD_BYTES)
    ]
    shards = [data[start:end] for start, end in pairwise([0, *shard_ends])]
    positions, lcp = build_merged_suffix_array(shards, min_bytes)

    passage_by_position = bounds_to_row_indices(bounds)
    within_passage = positions + min_bytes <= bounds[passage_by_position[positions] + 1]
    positions = positions[within_passage]
    interval_ids = np.cumsum(lcp < min_bytes)[within_passage]
    doc_ids = passages["doc_id"].to_numpy()[passage_by_position[positions]]
    is_interval_start = changes(interval_ids)
    min_doc_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_interval_start))[
        np.cumsum(is_interval_start) - 1
    ]
    duplicates = np.sort(positions[doc_ids > min_doc_ids])

    run_starts = np.flatnonzero(
        changes(duplicates - np.arange(len(duplicates)))
        | changes(passage_by_position[duplicates])
    )
    passage_indices = passage_by_position[duplicates[run_starts]]
    starts = (
        passages["offset"].to_numpy()[passage_indices]
        + duplicates[run_starts]
        - bounds[passage_indices]
    )
    ends = starts + np.diff(run_starts, append=len(duplicates)) + min_bytes - 1
    keys = {name: passages[name].take(passage_indices) for name in _TEXT_KEY}
    return pa.table({**keys, "start": starts, "end": ends})


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _remove_spans_in_block(texts[rows], spans[rows])
            for rows in iter_text_blocks(texts)
        ]
    )


def _remove_spans_in_block(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
    """Merge overlapping or adjacent spans and remove their bytes. Spans must be sorted per text."""
    data, bounds = to_ragged_bytes(texts)
    row_indices = bounds_to_row_indices(
        lengths_to_bounds(pc.list_value_length(spans).fill_null(0).to_numpy())
    )
    starts, ends = (
        bounds[row_indices] + offsets.to_numpy()
        for offsets in spans.flatten().flatten()
    )
    ends = np.maximum.accumulate(ends)
    is_new_span = changes(row_indices) | (starts > np.roll(ends, 1))
    row_indices, starts, ends = (
        row_indices[is_new_span],
        starts[is_new_span],
        ends[np.roll(is_new_span, -1)],
    )

    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    kept_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    span_bounds = np.searchsorted(row_indices, np.arange(len(bounds)))
    kept_bounds = bounds - lengths_to_bounds(row_sums(ends - starts, span_bounds))
    merged_spans = pa.record_batch(
        {"start": starts - bounds[row_indices], "end": ends - bounds[row_indices]}
    )
    columns = {
        "kept_bytes": to_binary_array(kept_bytes, kept_bounds),
        "removed_spans": to_list_array(merged_spans.to_struct_array(), span_bounds),
    }
    return pa.record_batch(columns).to_struct_array()
