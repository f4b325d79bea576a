"""Shingle sets and their circulant MinHash signatures (Li and Li, "C-MinHash", 2022)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from flightmart.llm.arrays import (
    changes,
    hash_strings,
    hash_windows,
    concat_ranges,
    mix64,
    split_words,
    iter_text_blocks,
)

_UNIVERSE_SIZE = 2**20
_SHINGLES_PER_BATCH = 512


def iter_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct, ASCII-lowercased word shingles as sorted 64-bit hashes.

    A text with fewer than ``shingle_size`` words has one shingle, and a text with no words has none.
    """
    for block in iter_text_blocks(texts):
        words, bounds = split_words(pc.ascii_lower(texts[block]))
        lengths = np.diff(bounds)
        starts = bounds + (shingle_size - 1) * np.arange(len(bounds))
        padded_hashes = np.zeros(starts[-1], np.uint64)
        padded_hashes[concat_ranges(starts[:-1], lengths)] = hash_strings(words)
        shingles = hash_windows(padded_hashes, shingle_size).view(np.int64)
        shingle_counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
        for start, count in zip(starts.tolist(), shingle_counts.tolist()):
            sorted_shingles = np.sort(shingles[start : start + count])
            yield sorted_shingles[changes(sorted_shingles)]


class CirculantMinHash:
    """MinHash that uses two permutations in total instead of one per signature coordinate.

    The first permutation randomises a set's positions in the universe. Coordinate ``k`` is the
    set's minimum under the second permutation, circularly shifted by ``k``. An element's values for
    all coordinates are therefore contiguous in one table, and are looked up rather than computed.
    """

    def __init__(self, n_bands: int, band_width: int, seed: int):
        rng = np.random.default_rng(seed)
        self._scatter = rng.permutation(_UNIVERSE_SIZE).astype(np.uint32)
        permutation = rng.permutation(_UNIVERSE_SIZE).astype(np.uint32)
        n_hashes = n_bands * band_width
        self._shifts = sliding_window_view(
            np.append(permutation, permutation[: n_hashes - 1]), n_hashes
        )
        self._salts = rng.integers(2**64, size=(n_bands, band_width), dtype=np.uint64)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature of a shingle set.

        The fraction of coordinates on which two signatures match estimates the Jaccard similarity.
        """
        indices = self._scatter[shingles & (_UNIVERSE_SIZE - 1)]
        min_hashes = np.full(self._salts.size, _UNIVERSE_SIZE, np.uint32)
        for start in range(0, len(indices), _SHINGLES_PER_BATCH):
            hashes = self._shifts[indices[start : start + _SHINGLES_PER_BATCH]]
            np.minimum(min_hashes, hashes.min(axis=0), out=min_hashes)
        return min_hashes

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one 64-bit LSH bucket key per band of the signature."""
        bands = self.signature(shingles).reshape(self._salts.shape)
        return mix64(bands + self._salts).sum(axis=1).view(np.int64)
