"""Arrow and NumPy helpers for vectorized text processing on executors.

A ragged array is a flat array of values with row offsets called ``bounds``: row ``i`` is
``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text is processed in blocks of this size to bound task memory and improve CPU cache locality.
BLOCK_BYTES = 2**20

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finalizer.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array bounds."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to 0, and booleans are summed as integers."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    sums = np.zeros(len(bounds) - 1, dtype)
    non_empty = np.diff(bounds) > 0
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=dtype)
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from their predecessor. The first is always True."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def iter_chunk_slices(lengths: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows totaling ``chunk_size`` values, to within one row."""
    starts = np.flatnonzero(
        changes(lengths_to_bounds(lengths)[:-1] // chunk_size)
    ).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(lengths)]))


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield slices that split non-null texts into blocks of about ``block_bytes`` bytes."""
    return iter_chunk_slices(pc.binary_length(texts).to_numpy(), block_bytes)


def to_ragged_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert non-null string or binary values to a ragged array of bytes."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array holding each row's raw bytes."""
    offsets = (bounds * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(values).view("u1")),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_numpy_mask(mask: pa.Array) -> np.ndarray:
    """Convert an Arrow boolean array to a NumPy boolean array."""
    return mask.to_numpy(zero_copy_only=False)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split non-null texts on ASCII whitespace into a ragged array of words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), word_lists.offsets.to_numpy().astype(np.int64)


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as zero-based integer codes in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string that is stable across processes."""
    data, bounds = to_ragged_bytes(strings)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    n_chunks = (np.diff(bounds) + 7) // 8
    chunk_bounds = lengths_to_bounds(n_chunks)
    starts = np.repeat(bounds[:-1] - 8 * chunk_bounds[:-1], n_chunks)
    starts += 8 * np.arange(len(starts))
    remaining = np.repeat(bounds[1:], n_chunks) - starts
    chunks = uint64_view[starts] << (8 * np.maximum(8 - remaining, 0)).astype(np.uint64)
    return row_sums(
        mix64(chunks + remaining.astype(np.uint64) * GOLDEN_RATIO_64), chunk_bounds
    )


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)
