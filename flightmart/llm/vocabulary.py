"""Corpus word counts and the mapping from words to language model symbols.

Symbol 0 marks the end of a text and pads the context before its first word. The most frequent words
each have a dedicated symbol; all others are hashed by suffix into shared class symbols.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, octet_length

from flightmart.llm.arrays import (
    lengths_to_bounds,
    hash_strings,
    concat_ranges,
    split_words,
    iter_text_blocks,
)

# End-of-text is counted as the empty string, which cannot collide with a real word.
END_TOKEN = ""

_SUFFIX_BYTES = 3
_BYTES_PER_ENTRY = 32
_COUNT_BATCH_BYTES = 8 * 2**20


class Tokens(NamedTuple):
    """Words and (context, target) examples for a batch of texts, as two ragged arrays.

    Each text has one example per word, plus one for end-of-text.
    """

    words: pa.Array
    word_bounds: np.ndarray
    entries: np.ndarray
    contexts: np.ndarray
    targets: np.ndarray
    bounds: np.ndarray


class Lexicon(NamedTuple):
    """Vocabulary data needed by tasks: frequent words by descending count, and symbol totals."""

    words: pa.Array
    counts: np.ndarray
    symbols: np.ndarray
    n_classes: int
    symbol_counts: np.ndarray
    class_sizes: np.ndarray

    def look_up(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the words of ``texts``, their bounds and their lexicon indices (-1 if absent)."""
        words, bounds = split_words(pc.ascii_lower(texts))
        return words, bounds, pc.index_in(words, self.words).fill_null(-1).to_numpy()

    def tokens(self, texts: pa.Array) -> Tokens:
        """Return each symbol in ``texts``, including end-of-text, with its two-symbol context."""
        words, word_bounds, entries = self.look_up(texts)
        symbols = np.append(self.symbols, 0)[entries]
        symbols[entries < 0] = compute_class_symbols(
            words.filter(entries < 0), self.n_classes
        )
        lengths = np.diff(word_bounds)
        starts = word_bounds + 2 * np.arange(1, len(word_bounds) + 1)
        padded = np.zeros(starts[-1], np.int64)
        padded[concat_ranges(starts[:-1], lengths)] = symbols
        positions = concat_ranges(starts[:-1], lengths + 1)
        contexts = np.column_stack([padded[positions - 2], padded[positions - 1]])
        return Tokens(
            words,
            word_bounds,
            entries,
            contexts,
            padded[positions],
            lengths_to_bounds(lengths + 1),
        )

    def frequencies(self) -> np.ndarray:
        """Return each symbol's relative frequency, with additive smoothing to avoid zeros."""
        smoothed = self.symbol_counts + 0.1
        return smoothed / smoothed.sum()


def compute_class_symbols(words: pa.Array, n_classes: int) -> np.ndarray:
    """Hash each word's suffix to a class symbol from 1 to ``n_classes``."""
    suffixes = pc.binary_slice(words.cast(pa.large_binary()), -_SUFFIX_BYTES)
    return 1 + (hash_strings(suffixes) % np.uint64(n_classes)).astype(np.int64)


def count_words(texts: DataFrame, n_classes: int) -> DataFrame:
    """Return each distinct ``word`` in the texts with its ``count`` and class ``symbol``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"word": [END_TOKEN], "symbol": [0], "count": [batch.num_rows]}
            )
            for rows in iter_text_blocks(batch["text"], _COUNT_BATCH_BYTES):
                words, _ = split_words(pc.ascii_lower(batch["text"][rows]))
                words, counts = pc.value_counts(words.cast(pa.string())).flatten()
                symbols = compute_class_symbols(words, n_classes)
                yield pa.record_batch(
                    {"word": words, "symbol": symbols, "count": counts}
                )

    partial_counts = texts.mapInArrow(
        count_partition, "word string, symbol bigint, count bigint"
    )
    return partial_counts.groupBy("word", "symbol").agg(F.sum("count").alias("count"))


def collect_lexicon(
    counts: DataFrame, n_own: int, n_classes: int, max_common: int
) -> Lexicon:
    """Collect the words with a relative frequency of at least ``1 / max_common`` to the driver.

    At most ``max_common`` words qualify. The threshold scales with word length in 32-byte units,
    which caps the collected words at ``32 * max_common`` bytes while still including long words
    found in most texts, such as a URL or a separator line.
    """
    totals = counts.groupBy("symbol").agg(F.sum("count"), count("*")).collect()
    symbol_counts, class_sizes = np.zeros((2, 1 + n_classes), np.int64)
    for symbol, n_tokens, n_words in totals:
        symbol_counts[symbol], class_sizes[symbol] = n_tokens, n_words

    n_entries = ceil(octet_length("word") / _BYTES_PER_ENTRY)
    is_common = col("count") >= n_entries * (int(symbol_counts.sum()) / max_common)
    common_words = counts.filter(is_common & (col("word") != END_TOKEN))
    common_words = common_words.toArrow().sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    word_counts, symbols = (
        common_words[name].to_numpy().copy() for name in ("count", "symbol")
    )

    top_slice = slice(min(n_own, len(symbols)))
    np.subtract.at(symbol_counts, symbols[top_slice], word_counts[top_slice])
    np.subtract.at(class_sizes, symbols[top_slice], 1)
    symbols[top_slice] = 1 + n_classes + np.arange(top_slice.stop)
    symbol_counts = np.append(symbol_counts, word_counts[top_slice])
    words = common_words["word"].combine_chunks()
    return Lexicon(words, word_counts, symbols, n_classes, symbol_counts, class_sizes)
