"""Partition a corpus into shards balanced by bytes, tokens and row count."""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from flightmart.llm.columns import (
    digest,
    stash_input_columns,
    text_or_empty,
    restore_input_columns,
    word_count,
)
from flightmart.llm.shuffled_order import (
    seeded_rank,
    compute_slice_offsets,
    with_offsets,
    with_slices,
)
from flightmart.operators.joins import broadcast_if_small
from flightmart.sources.scratch import Workspace, materialize, workspace

_DIMENSIONS = ("size", "n_tokens", "n_rows")
# Prioritize bytes when there are too few groups to balance every dimension.
_WEIGHTS = (16, 4, 1)
_GROUP_KEY = ["content", "part"]
_ROW_KEY = ["content", "rank"]
_PLACEMENT_SCHEMA = "content binary, part bigint, shard int"

# Groups using at least this fraction of a shard are large. There are at most 3 * 256 per shard.
_LARGE_GROUP_LOAD = 1 / 256
# Oversized groups are split into parts of this fraction of a shard, subject to a minimum row count.
_PART_LOAD = 1 / 32
_MIN_PART_ROWS = 16
# Place a group while the average shard's residual capacity is at least this multiple of its size.
_HEADROOM_FACTOR = 32


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    tokens: Column | None = None,
    seed: int = 0,
    groups_per_lane: int = 20_000,
) -> DataFrame:
    """Add each document's ``shard``, ``slot`` (position in the shard), ``size`` and ``n_tokens``.

    ``size`` is the text's UTF-8 byte length plus one for a separator. ``tokens`` defaults to the
    word count, and nulls count as 0. Slots are contiguous from 0, in seeded random order.

    Identical texts form a group and are co-located in one shard. Balance takes priority, so a group
    that exceeds a shard's capacity is split into parts. Each group is assigned to the shard whose
    residual capacity has the highest dot product with its demand. The few large groups are packed
    together on the driver. The rest are hash-partitioned into lanes of about ``groups_per_lane``
    groups, which are packed in parallel, each into its own share of the remaining capacity.

    Null and empty texts form one group. Ids may be null. Duplicate rows get separate slots in the
    same shard. A text is never split, regardless of length. Ties between shards are broken
    deterministically. Some shards stay empty if there are fewer groups than shards, and empty input
    gives empty output. Result columns overwrite input columns of the same name.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    rows = stash_input_columns(
        docs,
        content=digest(text_or_empty()),
        rank=seeded_rank(seed),
        size=octet_length(text_or_empty()).cast("bigint") + 1,
        n_tokens=(
            word_count() if tokens is None else coalesce(tokens.cast("bigint"), lit(0))
        ),
        n_rows=lit(1).cast("bigint"),
    )
    with workspace(docs.sparkSession) as work:
        sum_exprs = {name: F.sum(name) for name in _DIMENSIONS}
        demands, totals = work.store_and_measure(
            rows.select(*_ROW_KEY, *_DIMENSIONS), **sum_exprs
        )
        capacity = np.array(
            [max(totals[name] or 0, 1) / n_shards for name in _DIMENSIONS]
        )
        split_demands = _split_large_groups(demands, capacity, work)
        placements = _pack_groups(
            _sum_demands(split_demands, _GROUP_KEY),
            capacity,
            n_shards,
            groups_per_lane,
            work,
        )
        row_counts = split_demands.groupBy(*_GROUP_KEY, "rank").agg(
            count("*").alias("n_alike")
        )
        assignments = materialize(
            with_slices(row_counts.join(placements, _GROUP_KEY).drop("part"))
        )
    slice_offsets = broadcast_if_small(
        materialize(compute_slice_offsets(assignments, "shard", col("n_alike")))
    )
    with_slots = with_offsets(
        rows.join(assignments, _ROW_KEY), slice_offsets, "shard", col("n_rows")
    )
    return restore_input_columns(
        docs, with_slots, ["shard", col("offset").alias("slot"), "size", "n_tokens"]
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write Parquet partitioned by ``shard``. Reading a shard's files by name gives slot order."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def place_by_dot_product(demands: np.ndarray, residual: np.ndarray) -> np.ndarray:
    """Return the bin for each row of ``demands``, updating the ``residual`` capacities in place.

    Large items are placed first, in descending size. Every other item is placed at a random point
    while there is still enough headroom for it. Sorting strictly by size would leave only items
    with similar demand ratios at the end, so a bin that needs a different ratio would stay
    unbalanced.
    """
    sizes = np.linalg.norm(demands, axis=1)
    mean_residual = np.linalg.norm(residual.mean(axis=0))
    jitter = np.random.default_rng(0).random(len(sizes)) * np.maximum(
        mean_residual - _HEADROOM_FACTOR * sizes, 0
    )
    bins = np.empty(len(demands), np.int32)
    weighted_demands = demands * _WEIGHTS
    for item in np.argsort(jitter - sizes, kind="stable"):
        bins[item] = best_bin = np.argmax(residual @ weighted_demands[item])
        residual[best_bin] -= demands[item]
    return bins


def _sum_demands(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in _DIMENSIONS])


def _dominant_share(capacity: np.ndarray) -> Column:
    """Return the largest fraction of a shard's capacity that a group needs in any dimension."""
    return greatest(
        *[col(name) / float(limit) for name, limit in zip(_DIMENSIONS, capacity)]
    )


def _split_large_groups(
    demands: DataFrame, capacity: np.ndarray, work: Workspace
) -> DataFrame:
    load = _dominant_share(capacity)
    n_parts = F.ceil(least(load / _PART_LOAD, col("n_rows") / _MIN_PART_ROWS))
    oversized_groups = _sum_demands(demands, ["content"]).filter(load > 1)
    # Safe to broadcast: in each dimension, there are fewer oversized groups than shards.
    part_counts = broadcast(
        work.store(oversized_groups.select("content", n_parts.alias("n_parts")))
    )
    part = pmod("rank", coalesce("n_parts", lit(1)))
    return demands.join(part_counts, "content", "left").withColumn("part", part)


def _pack_groups(
    groups: DataFrame,
    capacity: np.ndarray,
    n_shards: int,
    groups_per_lane: int,
    work: Workspace,
) -> DataFrame:
    is_large = _dominant_share(capacity) >= _LARGE_GROUP_LOAD
    groups, counts = work.store_and_measure(groups, small=count_if(~is_large))
    residual = np.ones((n_shards, len(_DIMENSIONS)))
    large_placements = _place_groups(
        groups.filter(is_large).toArrow(), capacity, residual
    )
    residual = np.maximum(residual, 1e-9)
    residual_share = residual / residual.sum(axis=0)

    def pack_lane(key: tuple[pa.Scalar], lane_groups: pa.Table) -> pa.Table:
        # Rotate the tie-breaker per lane, or shard 0 would get every lane's largest group.
        tie_breaker = 1 + 1e-9 * np.roll(np.arange(n_shards), key[0].as_py())
        lane_residual = (
            residual_share
            * _normalized_demands(lane_groups, capacity).sum(axis=0)
            * tie_breaker[:, None]
        )
        return _place_groups(lane_groups, capacity, lane_residual)

    lane_id = pmod(
        xxhash64(*_GROUP_KEY), lit(max(ceil(counts["small"] / groups_per_lane), 1))
    )
    lanes = groups.filter(~is_large).withColumn("lane", lane_id).groupBy("lane")
    small_placements = lanes.applyInArrow(pack_lane, _PLACEMENT_SCHEMA)
    return small_placements.unionByName(
        groups.sparkSession.createDataFrame(large_placements, _PLACEMENT_SCHEMA)
    )


def _normalized_demands(groups: pa.Table, capacity: np.ndarray) -> np.ndarray:
    return np.column_stack([groups[name].to_numpy() for name in _DIMENSIONS]) / capacity


def _place_groups(
    groups: pa.Table, capacity: np.ndarray, residual: np.ndarray
) -> pa.Table:
    groups = groups.sort_by([(name, "ascending") for name in _GROUP_KEY])
    shards = place_by_dot_product(_normalized_demands(groups, capacity), residual)
    return groups.select(_GROUP_KEY).append_column("shard", pa.array(shards))
