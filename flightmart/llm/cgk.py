"""Locality-sensitive hashing (LSH) for edit distance, with exact verification of candidates.

The CGK embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a sequence. Each
step emits the current symbol, then advances or stays based on a random bit derived from the step
and the symbol. Walks over similar sequences resynchronize soon after each edit, so their outputs
are close in Hamming distance and a few sampled positions are likely to agree. Symbols are 64-bit
hashes.
"""

from typing import NamedTuple

import numpy as np

_TABLES_PER_WALK = 8
_SAMPLES_PER_TABLE = 4
_NUM_TRIALS = 400


class WindowHasher(NamedTuple):
    """Computes LSH keys for windows of ``width`` symbols from ``n_walks`` CGK embeddings."""

    width: int
    n_walks: int
    seed: int

    def embed(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return embeddings indexed by (step, walk, window), zero-padded past the window's end."""
        windows = np.zeros((len(starts), self.width + 1), np.uint64)
        windows[:, :-1] = symbols.take(
            starts[:, None] + np.arange(self.width), mode="clip"
        )
        positions = np.tile(
            (self.width + 1) * np.arange(len(starts)), (self.n_walks, 1)
        )
        # A walk advances with probability 1/2, so it crosses the window in 2 * width expected steps.
        multipliers = self._odd_numbers(0, (2 * self.width, self.n_walks, 1))
        outputs = np.empty((len(multipliers), *positions.shape), np.uint64)
        for step, multiplier in enumerate(multipliers):
            outputs[step] = windows.take(positions)
            positions += (outputs[step] * multiplier >> np.uint64(63)).view(np.int64)
        return outputs

    def keys(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return LSH keys indexed by (window, table). Samples are stratified across the walk."""
        shape = self.n_walks, _TABLES_PER_WALK, _SAMPLES_PER_TABLE
        fractions = (
            np.arange(_SAMPLES_PER_TABLE) + self._random(1).random(shape)
        ) / shape[-1]
        steps = (2 * self.width * fractions).astype(np.int64)
        sampled = self.embed(symbols, starts)[
            steps, np.arange(self.n_walks)[:, None, None]
        ]
        keys = ((sampled + np.uint64(1)) * self._odd_numbers(2, (*shape, 1))).sum(
            axis=2
        )
        return keys.reshape(-1, len(starts)).T

    def _random(self, stream_id: int) -> np.random.Generator:
        return np.random.default_rng([self.seed, self.width, stream_id])

    def _odd_numbers(self, stream_id: int, shape: tuple[int, ...]) -> np.ndarray:
        return self._random(stream_id).integers(
            2**64, size=shape, dtype=np.uint64
        ) | np.uint64(1)


def build_hasher_for_recall(
    width: int, edits: int, recall: float, seed: int
) -> WindowHasher:
    """Build a hasher, adding walks until it reaches ``recall`` on randomly edited trial windows."""
    rng = np.random.default_rng([seed, width, edits])
    originals = rng.integers(2**64, size=(_NUM_TRIALS, width + edits), dtype=np.uint64)
    mutated = originals
    positions = np.arange(width + edits)
    for _ in range(edits):
        edit_pos = rng.integers(width, size=(_NUM_TRIALS, 1))
        # A shift of 1 is a deletion, 0 a substitution and -1 an insertion.
        shift = rng.integers(-1, 2, size=(_NUM_TRIALS, 1))
        source_idx = np.clip(
            positions + shift * (positions >= edit_pos), 0, len(positions) - 1
        )
        new_symbols = rng.integers(2**64, size=(_NUM_TRIALS, 1), dtype=np.uint64)
        mutated = np.where(
            (positions == edit_pos) & (shift < 1),
            new_symbols,
            np.take_along_axis(mutated, source_idx, 1),
        )

    starts = len(positions) * np.arange(_NUM_TRIALS)
    hasher = WindowHasher(width, 1, seed)
    while True:
        collisions = hasher.keys(originals.ravel(), starts) == hasher.keys(
            mutated.ravel(), starts
        )
        if collisions.any(axis=1).mean() >= recall:
            return hasher
        hasher = WindowHasher(width, hasher.n_walks * 3 // 2 + 1, seed)


def find_best_match(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of ``pattern`` in ``text``.

    Uses the bit-parallel algorithm of Myers (1999). The bit vectors ``vp`` and ``vn`` hold the
    positive and negative vertical deltas of a column of the distance matrix, and ``hp`` and ``hn``
    the horizontal deltas.
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = 2 ** len(pattern) - 1
    high_bit = 2 ** (len(pattern) - 1)
    vp, vn, distance = full_mask, 0, len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diagonal = ((match_mask & vp) + vp ^ vp) | match_mask | vn
        hp, hn = vn | ~(diagonal | vp), vp & diagonal
        distance += bool(hp & high_bit) - bool(hn & high_bit)
        best = min(best, (distance, end))
        vp = (hn << 1 | ~(diagonal | hp << 1)) & full_mask
        vn = hp << 1 & diagonal & full_mask
    return best
