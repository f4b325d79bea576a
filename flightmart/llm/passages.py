"""Route all occurrences of each repeated byte window to the same small group of passages.

A window's *anchor* is its minimizer: the minimum hash of its fixed-length substrings. Equal windows
have equal anchors, and adjacent windows usually share one. A window whose anchor occurs in only one
text chunk can't be a duplicate. Every other anchor takes the minimum label of its chunks as its
group id. Consecutive windows in the same group are emitted as one passage, so a copied span stays
contiguous and is grouped with its original. Hash collisions only cause false positives, never
false negatives.

Chunks are partitioned into *blocks* and anchors into *buckets*. Each block sends one packed row per
bucket with at most two records per anchor, so frequent anchors add little shuffle volume.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    substr,
    xxhash64,
)

from flightmart.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_bounds,
    to_binary_array,
    to_ragged_bytes,
    changes,
    concat_ranges,
    bounds_to_row_indices,
    row_sums,
    mix64,
    iter_chunk_slices,
)

_MESSAGE_SCHEMA = "block bigint, bucket bigint, records binary"
_PASSAGE_SCHEMA = (
    "doc_id bigint, version bigint, offset bigint, bytes binary, group bigint"
)

_ANCHORS_PER_BLOCK = 600_000
_HASH_BLOCK_BYTES = 2**15
_HALF = np.uint64(32)
_LOW_HALF = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class RoutingConfig:
    """Window and anchor lengths in bytes, and the maximum number of windows per chunk."""

    window_bytes: int
    anchor_bytes: int
    chunk_windows: int


def find_candidate_passages(
    passages: DataFrame, n_windows: int, routing: RoutingConfig
) -> DataFrame:
    """Return the spans of ``passages`` that may contain a repeated window, with their ``group``.

    Input and output both have ``doc_id``, ``version``, ``bytes`` and the ``offset`` of those bytes
    in the text. ``n_windows`` is the approximate number of windows in the input.
    """
    anchors_per_window = 2 / (routing.window_bytes - routing.anchor_bytes + 2)
    n_blocks = max(
        ceil(n_windows * anchors_per_window / _ANCHORS_PER_BLOCK),
        passages.sparkSession.sparkContext.defaultParallelism,
    )

    def emit_anchors(chunks: pa.Table) -> pa.Table:
        return _ChunkBlock(chunks, routing, n_blocks).offers()

    def extract_passages(chunks: pa.Table, responses: pa.Table) -> pa.Table:
        return _ChunkBlock(chunks, routing, n_blocks).passages(responses)

    chunk_hash = xxhash64("doc_id", "version", "offset")
    routing_cols = {
        "label": shiftrightunsigned(chunk_hash, 32),
        "block": pmod(chunk_hash, lit(n_blocks)),
    }
    blocks = _chunks(passages, routing).withColumns(routing_cols).groupBy("block")
    responses = (
        blocks.applyInArrow(emit_anchors, _MESSAGE_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_resolve_min_labels, _MESSAGE_SCHEMA)
    )
    return blocks.cogroup(responses.groupBy("block")).applyInArrow(
        extract_passages, _PASSAGE_SCHEMA
    )


def _chunks(passages: DataFrame, routing: RoutingConfig) -> DataFrame:
    """Split passages into overlapping chunks so that each window lies in exactly one chunk."""
    last_start = octet_length("bytes") - routing.window_bytes
    starts = sequence(lit(0), last_start, lit(routing.chunk_windows))
    chunk_length = lit(routing.chunk_windows + routing.window_bytes - 1)
    exploded = passages.filter(last_start >= 0).withColumn("start", explode(starts))
    return exploded.select(
        "doc_id",
        "version",
        (col("offset") + col("start")).cast("bigint").alias("offset"),
        substr("bytes", col("start") + 1, chunk_length).alias("bytes"),
    )


class _ChunkBlock:
    """Concatenated chunks, indexed as runs of consecutive windows with the same anchor.

    A run's *key* packs its anchor's bucket with the low 32 bits of the anchor hash. A *record*
    packs those 32 bits with a chunk label.
    """

    def __init__(self, chunks: pa.Table, routing: RoutingConfig, n_buckets: int):
        self._chunks = chunks.sort_by("label")
        self._routing = routing
        self._data, self._bounds = to_ragged_bytes(self._chunks["bytes"])
        chunk_slices = iter_chunk_slices(np.diff(self._bounds), _HASH_BLOCK_BYTES)
        self._starts, self._ends, anchors = map(
            np.concatenate, zip(*map(self._runs, chunk_slices))
        )
        self._chunk = bounds_to_row_indices(np.searchsorted(self._starts, self._bounds))
        anchors = mix64(anchors)
        buckets = (anchors >> _HALF) * np.uint64(n_buckets) >> _HALF
        self._keys = buckets << _HALF | anchors & _LOW_HALF

    def offers(self) -> pa.Table:
        """Return records for up to two lowest-labelled chunks per anchor, packed by bucket."""
        order = np.argsort(self._keys, kind="stable")
        keys = self._keys[order]
        chunk_idx = self._chunk[order]
        is_distinct = changes(keys) | changes(chunk_idx)
        keys = keys[is_distinct]
        chunk_idx = chunk_idx[is_distinct]
        in_first_two = np.ones(len(keys), bool)
        in_first_two[2:] = keys[2:] != keys[:-2]
        keys = keys[in_first_two]
        labels = (
            self._chunks["label"].to_numpy().astype(np.uint64)[chunk_idx[in_first_two]]
        )
        buckets = (keys >> _HALF).view(np.int64)
        bucket_starts = np.flatnonzero(changes(buckets))
        return pa.table(
            {
                "block": pa.repeat(self._chunks["block"][0], len(bucket_starts)),
                "bucket": buckets[bucket_starts],
                "records": to_binary_array(
                    keys << _HALF | labels, np.append(bucket_starts, len(keys))
                ),
            }
        )

    def passages(self, responses: pa.Table) -> pa.Table:
        """Extract the runs with shared anchors, merging adjacent runs in the same group."""
        records, bounds = _decode_records(responses)
        buckets = (
            responses["bucket"]
            .to_numpy()
            .astype(np.uint64)[bounds_to_row_indices(bounds)]
        )
        shared_keys = pa.array(buckets << _HALF | records >> _HALF)
        record_idx = pc.index_in(self._keys, shared_keys).fill_null(-1).to_numpy()
        groups = np.append((records & _LOW_HALF).view(np.int64), -1)[record_idx]
        first_runs = np.flatnonzero(changes(groups) | changes(self._chunk))
        last_runs = np.append(first_runs[1:], len(groups)) - 1
        first_runs, last_runs = (
            first_runs[groups[first_runs] >= 0],
            last_runs[groups[first_runs] >= 0],
        )

        starts = self._starts[first_runs]
        chunk_idx = self._chunk[first_runs]
        ends = self._ends[last_runs] + self._routing.window_bytes - 1
        data = self._data.tobytes()
        passage_bytes = [
            data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return pa.table(
            {
                "doc_id": self._chunks["doc_id"].take(chunk_idx),
                "version": self._chunks["version"].take(chunk_idx),
                "offset": self._chunks["offset"].to_numpy()[chunk_idx]
                + starts
                - self._bounds[chunk_idx],
                "bytes": pa.array(passage_bytes, pa.binary()),
                "group": groups[first_runs],
            }
        )

    def _runs(self, chunk_slice: slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each run's start window, end window (exclusive) and anchor."""
        bounds = self._bounds[chunk_slice.start : chunk_slice.stop + 1]
        anchors = _compute_anchors(
            self._data[bounds[0] : bounds[-1]], self._routing
        ) | np.uint64(1)
        n_cross_chunk = np.full(len(bounds) - 2, self._routing.window_bytes - 1)
        anchors[
            concat_ranges(bounds[1:-1] - bounds[0] - n_cross_chunk, n_cross_chunk)
        ] = 0
        is_run_start = changes(anchors)
        is_run_start[bounds[:-1] - bounds[0]] = True
        run_bounds = np.append(np.flatnonzero(is_run_start), len(anchors))
        valid_runs = np.flatnonzero(anchors[run_bounds[:-1]])
        return (
            bounds[0] + run_bounds[valid_runs],
            bounds[0] + run_bounds[valid_runs + 1],
            anchors[run_bounds[valid_runs]],
        )


def _resolve_min_labels(offers: pa.Table) -> pa.Table:
    """Keep the records whose anchor occurs in multiple chunks, relabelled with its minimum label."""
    records, bounds = _decode_records(offers)
    order = np.argsort(records)
    sorted_records = records[order]
    anchor_starts = np.flatnonzero(changes(sorted_records >> _HALF))
    counts = np.diff(anchor_starts, append=len(records))
    min_records = np.empty_like(records)
    is_shared = np.empty(len(records), bool)
    min_records[order] = np.repeat(sorted_records[anchor_starts], counts)
    is_shared[order] = np.repeat(counts > 1, counts)
    lengths = row_sums(is_shared, bounds)
    packed_records = to_binary_array(min_records[is_shared], lengths_to_bounds(lengths))
    return (
        offers.drop_columns("records")
        .append_column("records", packed_records)
        .filter(lengths > 0)
    )


def _decode_records(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = to_ragged_bytes(messages["records"])
    return data.view(np.uint64), bounds // 8


def _compute_anchors(data: np.ndarray, routing: RoutingConfig) -> np.ndarray:
    """Compute every window's anchor, using doubling for both the hashes and the sliding minimum."""
    values = data.astype(np.uint64)
    for step in _doubling_steps(routing.anchor_bytes):
        mixed = values * GOLDEN_RATIO_64
        mixed ^= mixed >> _HALF
        values = mixed[:-step] + values[step:]
    values *= GOLDEN_RATIO_64
    for step in _doubling_steps(routing.window_bytes - routing.anchor_bytes + 1):
        values = np.minimum(values[:-step], values[step:])
    return values


def _doubling_steps(width: int) -> list[int]:
    """Return the shifts that grow a sliding aggregate's window from 1 to ``width`` by doubling."""
    return [
        min(2**power, width - 2**power) for power in range((width - 1).bit_length())
    ]
