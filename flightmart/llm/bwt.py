"""Build suffix and LCP arrays by merging per-shard Burrows-Wheeler transforms (BWTs).

The merge uses the interleave refinement of Holt and McMillan (2014), and longest common prefix
(LCP) lengths are computed as in Egidi and Manzini (2017). Each shard is treated as cyclic, so no
byte value is reserved as a sentinel; callers ignore suffixes that cross a text boundary.
"""

from collections.abc import Sequence

import numpy as np

from flightmart.llm.arrays import lengths_to_bounds, changes


def build_merged_suffix_array(
    shards: Sequence[np.ndarray], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of the concatenated shards, sorted by the first ``depth`` bytes.

    Also returns the LCP array: each suffix's LCP length with its predecessor, capped at ``depth``.
    """
    orders = [sort_rotations(shard, depth) for shard in shards]
    bwts = [shard[order - 1] for shard, order in zip(shards, orders)]
    interleave, lcp = refine_interleave(bwts, depth)
    starts = lengths_to_bounds([len(shard) for shard in shards])
    positions = np.concatenate([start + order for start, order in zip(starts, orders)])
    return _apply_interleave(positions, interleave), lcp


def sort_rotations(shard: np.ndarray, depth: int) -> np.ndarray:
    """Argsort the rotations of a shard (up to 2 MiB) by at least their first ``depth`` bytes.

    This generalizes prefix doubling: each pass sorts keys that pack the ranks of several
    consecutive substrings, which multiplies the prefix length that the ranks represent.
    """
    index_bits = max(len(shard) - 1, 1).bit_length()
    if 3 * index_bits > 64:
        raise ValueError("a shard must not be longer than 2 MiB")
    indexes = np.arange(len(shard), dtype=np.uint64)
    ranks = shard.astype(np.uint64)
    rank_bits = 8
    prefix_len = 1
    while True:
        n_ranks = (64 - index_bits) // rank_bits
        keys = np.zeros(len(shard), np.uint64)
        for i in range(n_ranks):
            keys = keys << np.uint64(rank_bits) | np.roll(ranks, -i * prefix_len)
        keys = np.sort(keys << np.uint64(index_bits) | indexes)
        order = (keys & np.uint64(2**index_bits - 1)).view(np.int64)
        prefix_len *= n_ranks
        if prefix_len >= depth:
            return order
        ranks[order] = (
            np.cumsum(changes(keys >> np.uint64(index_bits)), dtype=np.uint64) - 1
        )
        rank_bits = index_bits


def refine_interleave(
    bwts: Sequence[np.ndarray], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the source shard of each row in the merged BWT, and the LCP array.

    No suffixes are compared directly. Each pass reads the BWTs in the current interleave order and
    stable-sorts the rows by byte, which extends the sorted prefix by one byte. Adjacent rows stay
    in the same equal-prefix interval if they come from the same interval and have the same byte.
    """
    symbols = np.concatenate(bwts)
    shard_ids = np.arange(len(bwts), dtype=np.min_scalar_type(len(bwts)))
    interleave = np.repeat(shard_ids, [len(bwt) for bwt in bwts])
    is_bucket_start = changes(np.sort(symbols, kind="stable"))
    interval_ids = np.zeros(len(symbols), np.int32)
    lcp = np.full(len(symbols), depth, np.min_scalar_type(depth))
    for _ in range(depth):
        order = np.argsort(_apply_interleave(symbols, interleave), kind="stable")
        interleave = interleave.take(order)
        is_interval_start = changes(interval_ids.take(order)) | is_bucket_start
        interval_ids = np.cumsum(is_interval_start, dtype=np.int32)
        lcp -= is_interval_start
    return interleave, lcp


def _apply_interleave(values: np.ndarray, interleave: np.ndarray) -> np.ndarray:
    """Merge concatenated per-shard values in interleave order, preserving order within shards."""
    merged = np.empty_like(values)
    merged[np.argsort(interleave, kind="stable")] = values
    return merged
