"""LSH index over a batch of benchmark items, used by each task to search its documents."""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flightmart.llm.arrays import (
    to_binary_array,
    to_ragged_bytes,
    changes,
    hash_strings,
    hash_windows,
    concat_ranges,
    split_words,
)
from flightmart.llm.cgk import WindowHasher, find_best_match, build_hasher_for_recall

_ASCII_PUNCTUATION = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Unicode ranges for Latin, general and CJK punctuation and spaces.
_UNICODE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"

# CGK walks diverge permanently on long sequences, so longer items are indexed in segments. Any
# near-duplicate of the whole item has a segment that is at least as similar.
_MAX_WINDOW_WORDS = 96
# Items whose lengths agree in this many leading bits share a window width.
_WIDTH_BITS = 4
_NGRAM_SIZE = 3
_WALK_STEPS_PER_BATCH = 2**21


class Match(NamedTuple):
    """A match of ``item`` in text ``row`` at distance ``edits``, ending before ``end_word``."""

    row: int
    item: int
    edits: int
    end_word: int


def hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts, strip punctuation and return their word hashes as a ragged array."""
    lowercased = pc.utf8_lower(texts)
    data, bounds = to_ragged_bytes(
        pc.replace_substring_regex(lowercased, _UNICODE_PUNCTUATION, " ")
    )
    normalized = np.frombuffer(data.tobytes().translate(_ASCII_PUNCTUATION), np.uint8)
    words, bounds = split_words(to_binary_array(normalized, bounds).view(pa.string()))
    return hash_strings(words), bounds


class BenchmarkIndex(NamedTuple):
    """Word hashes of the benchmark items and their LSH keys for each window width.

    ``widths`` holds the hasher fields and maximum edit distance for each width. ``grams`` maps a
    trigram hash to a bitmask of the widths that have an item containing it. It acts as a prefilter:
    a window with too few matching trigrams provably cannot match any item, and is not embedded.
    """

    symbols: np.ndarray
    bounds: np.ndarray
    edit_percent: int
    widths: list[tuple[tuple, int]]
    grams: np.ndarray
    keys: np.ndarray
    key_items: np.ndarray
    key_offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, edit_percent: int, recall: float, seed: int
    ) -> "BenchmarkIndex":
        """Build an index that achieves ``recall`` for matches at the maximum edit distance."""
        symbols, bounds = hash_normalized_words(texts)
        items, offsets, lengths = _split_items(np.diff(bounds))
        dropped_bits = np.maximum(np.frexp(lengths)[1] - _WIDTH_BITS, 0)
        segment_widths = lengths >> dropped_bits << dropped_bits
        grams = np.zeros(2 ** (8 * len(symbols)).bit_length(), np.uint64)
        slots = _ngram_slots(symbols, grams)

        widths, keys, key_segments = (
            [],
            [np.empty(0, np.uint64)],
            [np.empty(0, np.int64)],
        )
        for width_idx, width in enumerate(np.unique(segment_widths).tolist()):
            segment_ids = np.flatnonzero(segment_widths == width)
            starts = bounds[items[segment_ids]] + offsets[segment_ids]
            max_edits = edit_percent * int(lengths[segment_ids].max()) // 100
            hasher = build_hasher_for_recall(width, max_edits, recall, seed)
            widths.append((tuple(hasher), max_edits))
            n_grams = np.full(len(segment_ids), max(width - _NGRAM_SIZE + 1, 0))
            grams[slots[concat_ranges(starts, n_grams)]] |= np.uint64(1 << width_idx)
            for window_ids, batch_keys in _keys(hasher, symbols, starts):
                keys.append(batch_keys)
                key_segments.append(segment_ids[window_ids])
        keys, key_segments = np.concatenate(keys), np.concatenate(key_segments)
        order = np.argsort(keys)
        entries = (
            column[key_segments[order]].astype(np.int32) for column in (items, offsets)
        )
        return cls(symbols, bounds, edit_percent, widths, grams, keys[order], *entries)

    def search(self, texts: pa.Array) -> list[Match]:
        """Return the best match within the edit threshold for each text and item, sorted."""
        symbols, bounds = hash_normalized_words(texts)
        best_matches: dict[tuple[int, int], Match] = {}
        for row, item, first_start, last_start in self._candidate_regions(
            symbols, bounds
        ):
            pattern = self.symbols[self.bounds[item] : self.bounds[item + 1]].tolist()
            max_edits = self.edit_percent * len(pattern) // 100
            start = max(first_start - 2 * max_edits, bounds[row])
            stop = min(last_start + len(pattern) + 2 * max_edits, bounds[row + 1])
            edits, end = find_best_match(pattern, symbols[start:stop].tolist())
            if edits <= max_edits:
                match = Match(row, item, edits, int(start + end - bounds[row]))
                best_matches[row, item] = min(
                    match, best_matches.get((row, item), match)
                )
        return sorted(best_matches.values())

    def _candidate_regions(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> list[list[int]]:
        """Merge nearby LSH hits into ``[row, item, first_start, last_start]`` regions."""
        width_masks = self.grams[_ngram_slots(symbols, self.grams)]
        gram_hits = np.flatnonzero(width_masks)
        hits = [np.empty((0, 3), np.int64)]
        for width_idx, (hasher_fields, max_edits) in enumerate(self.widths):
            hasher = WindowHasher(*hasher_fields)
            width_gram_hits = gram_hits[
                width_masks[gram_hits] & np.uint64(1 << width_idx) > 0
            ]
            starts = _find_candidate_starts(
                width_gram_hits, len(symbols), hasher.width, max_edits
            )
            for window_ids, keys in _keys(hasher, symbols, starts):
                lows, highs = (
                    np.searchsorted(self.keys, keys, side) for side in ("left", "right")
                )
                entries = concat_ranges(lows, highs - lows)
                positions = np.repeat(starts[window_ids], highs - lows)
                row = np.searchsorted(bounds, positions, "right") - 1
                hit_columns = [
                    row,
                    self.key_items[entries],
                    positions - self.key_offsets[entries],
                ]
                hits.append(_distinct_rows(np.column_stack(hit_columns)))
        row, item, start = _distinct_rows(np.concatenate(hits)).T
        has_gap = start - np.roll(start, 1) > np.diff(self.bounds)[item]
        is_first = changes(row) | changes(item) | has_gap
        regions = (
            row[is_first],
            item[is_first],
            start[is_first],
            start[np.roll(is_first, -1)],
        )
        return np.column_stack(regions).tolist()


def _split_items(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's item, offset and length. Most items have one; empty ones have none."""
    n_segments = -(-lengths // _MAX_WINDOW_WORDS)
    items = np.repeat(np.arange(len(lengths)), n_segments)
    segment_idx = concat_ranges(np.zeros_like(n_segments), n_segments)
    starts, stops = (
        i * lengths[items] // n_segments[items] for i in (segment_idx, segment_idx + 1)
    )
    return items, starts, stops - starts


def _ngram_slots(symbols: np.ndarray, grams: np.ndarray) -> np.ndarray:
    return (hash_windows(symbols, _NGRAM_SIZE) & np.uint64(len(grams) - 1)).view(
        np.int64
    )


def _find_candidate_starts(
    gram_hits: np.ndarray, n_words: int, width: int, max_edits: int
) -> np.ndarray:
    """Return the starts of windows with enough trigram hits to match within ``max_edits``."""
    n_grams = width - _NGRAM_SIZE + 1
    min_hits = n_grams - _NGRAM_SIZE * max_edits
    if min_hits < 1:
        return np.arange(n_words)
    earliest = np.maximum(gram_hits[min_hits - 1 :] - n_grams + 1, 0)
    latest = gram_hits[: len(earliest)]
    earliest[1:] = np.maximum(earliest[1:], latest[:-1] + 1)
    return concat_ranges(earliest, np.maximum(latest - earliest + 1, 0))


def _keys(
    hasher: WindowHasher, symbols: np.ndarray, starts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield parallel arrays of window indices and LSH keys in bounded batches."""
    batch_size = max(_WALK_STEPS_PER_BATCH // (2 * hasher.width * hasher.n_walks), 1)
    for offset in range(0, len(starts), batch_size):
        keys = hasher.keys(symbols, starts[offset : offset + batch_size])
        yield np.repeat(offset + np.arange(len(keys)), keys.shape[1]), keys.ravel()


def _distinct_rows(rows: np.ndarray) -> np.ndarray:
    sorted_rows = rows[np.lexsort(rows.T[::-1])]
    return sorted_rows[np.any([changes(column) for column in sorted_rows.T], axis=0)]
