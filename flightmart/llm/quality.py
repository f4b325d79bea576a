"""Line-first cleaning: drop the lines that break a rule, then the documents that lost too much."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, when

from flightmart.llm.arrays import (
    lengths_to_bounds,
    to_ragged_bytes,
    factorize,
    to_numpy_mask,
    to_list_array,
    bounds_to_row_indices,
    row_sums,
    split_words,
    iter_text_blocks,
)
from flightmart.llm.batches import use_small_batches
from flightmart.llm.columns import (
    stash_input_columns,
    text_or_empty,
    restore_input_columns,
)

# Characters that are rare in prose and common in markup and spam.
SYMBOLS = "#*$%&|<>"

# Whole lines that are a link or a button.
MENU_PHRASES = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "search",
    "sign in",
    "sign up",
    "site map",
    "skip to content",
)

# What notices and banners say.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "cookie policy",
    "enable javascript",
    "javascript is disabled",
    "lorem ipsum",
    "privacy policy",
    "share on facebook",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

_SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]*(\s|$)|[。！？]"""
_MENU_SEPARATOR = r"\||\s[>»›•·/]\s"

_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, n_lines bigint, n_navigation_lines bigint, "
    "n_boilerplate_lines bigint, n_punctuation_lines bigint, lost_chars bigint, clean_text string"
)


@dataclass(frozen=True)
class QualityRules:
    """The limits for lines and for whole documents. Shares count the characters in words."""

    max_symbol_share: float = 0.1
    tolerated_symbols: int = 3
    max_words_per_menu_entry: int = 4
    max_notice_words: int = 40
    menu_phrases: tuple[str, ...] = MENU_PHRASES
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_lost_share: float = 0.4
    min_words: int = 50
    max_repeated_percent: int = 50


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Clean each text line by line and judge the document, in one pass without a shuffle.

    A line with a word is removed by the first of these rules that it breaks:

    - *navigation*: it is a row of short entries between separators, or just a menu phrase;
    - *boilerplate*: it is a short notice with a stock phrase, or equals an earlier line;
    - *punctuation*: no sentence ends in it, or it is thick with symbols and exclamation marks.

    Adds ``clean_text``, the lines that each rule removed (``n_navigation_lines`` and so on) out of
    ``n_lines``, and ``lost_chars``. Measured on the input are ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``, the words in three-word windows that the
    text has more than once. ``rejected_as`` is ``too_short``, ``repetitive``, ``lost_too_much`` or,
    if the document is ``kept``, null.

    Rows are judged alone, so ids may be null or repeat. A null or empty text is too short, and its
    ``clean_text`` is empty. A value exactly at a limit passes. Texts of any length are judged
    whole, no rows give no rows, and a result replaces an input column of its name.
    """
    use_small_batches(docs.sparkSession)

    @arrow_udf(_METRICS_SCHEMA)
    def clean(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_clean_texts(texts[rows], rules) for rows in iter_text_blocks(texts)]
        )

    # A deterministic function would be run once more for every filter on its results.
    measured = stash_input_columns(
        docs, measures=clean.asNondeterministic()(text_or_empty())
    )
    reason = _rejection_reason(col("measures"), rules)
    results = ["measures.*", reason.alias("rejected_as"), reason.isNull().alias("kept")]
    return restore_input_columns(docs, measured, results)


def _rejection_reason(measures: Column, rules: QualityRules) -> Column:
    repetitive = (
        100 * measures.n_repeat_words > rules.max_repeated_percent * measures.n_words
    )
    return (
        when(measures.n_words < rules.min_words, "too_short")
        .when(repetitive, "repetitive")
        .when(
            measures.lost_chars > rules.max_lost_share * measures.word_chars,
            "lost_too_much",
        )
    )


def _clean_texts(texts: pa.Array, rules: QualityRules) -> pa.StructArray:
    split = pc.split_pattern(texts, "\n")
    lines = split.flatten()
    line_bounds = split.offsets.to_numpy()
    words, word_bounds = split_words(lines)
    n_words = np.diff(word_bounds)
    chars = row_sums(pc.utf8_length(words).to_numpy().astype(np.int64), word_bounds)
    symbols = _count_characters(lines, SYMBOLS)
    written = n_words > 0
    repeated = written & _is_duplicate_line(lines, line_bounds)

    navigation = written & _is_navigation(lines, n_words, rules)
    boilerplate = (
        written & ~navigation & (repeated | _is_boilerplate(lines, n_words, rules))
    )
    punctuation = written & ~navigation & ~boilerplate
    punctuation &= _is_badly_punctuated(lines, symbols, chars, rules)
    removed = navigation | boilerplate | punctuation

    remaining = to_list_array(
        lines.filter(~removed), lengths_to_bounds(row_sums(~removed, line_bounds))
    )
    measures = {
        "n_words": row_sums(n_words, line_bounds),
        "word_chars": row_sums(chars, line_bounds),
        "n_symbols": row_sums(symbols, line_bounds),
        "n_dup_lines": row_sums(repeated, line_bounds),
        "n_repeat_words": _count_repeated_words(words, word_bounds[line_bounds]),
        "n_lines": row_sums(written, line_bounds),
        "n_navigation_lines": row_sums(navigation, line_bounds),
        "n_boilerplate_lines": row_sums(boilerplate, line_bounds),
        "n_punctuation_lines": row_sums(punctuation, line_bounds),
        "lost_chars": row_sums(chars * removed, line_bounds),
        "clean_text": pc.binary_join(remaining, pa.scalar("\n", lines.type)),
    }
    return pa.record_batch(measures).to_struct_array()


def _is_navigation(
    lines: pa.Array, n_words: np.ndarray, rules: QualityRules
) -> np.ndarray:
    separators = pc.count_substring_regex(lines, _MENU_SEPARATOR).to_numpy()
    short_entries = n_words - separators <= rules.max_words_per_menu_entry * (
        separators + 1
    )
    is_phrase = _matches_regex(
        lines, rf"^[^\pL\pN]*({_phrases_to_regex(rules.menu_phrases)})[^\pL\pN]*$"
    )
    return (separators >= 2) & short_entries | is_phrase


def _is_boilerplate(
    lines: pa.Array, n_words: np.ndarray, rules: QualityRules
) -> np.ndarray:
    return (n_words <= rules.max_notice_words) & _matches_regex(
        lines, _phrases_to_regex(rules.boilerplate_phrases)
    )


def _is_badly_punctuated(
    lines: pa.Array, symbols: np.ndarray, chars: np.ndarray, rules: QualityRules
) -> np.ndarray:
    noise = symbols + _count_characters(lines, "!")
    noisy = noise > np.maximum(rules.tolerated_symbols, rules.max_symbol_share * chars)
    return noisy | ~_matches_regex(lines, _SENTENCE_END)


def _is_duplicate_line(lines: pa.Array, bounds: np.ndarray) -> np.ndarray:
    codes = factorize(bounds_to_row_indices(bounds) * len(lines) + factorize(lines))
    # Codes are handed out in order, so a line is new exactly if it raises their maximum.
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def _count_repeated_words(words: pa.Array, bounds: np.ndarray) -> np.ndarray:
    # Each text has its own word codes, so a window that spans two texts equals no other.
    base = len(words)
    own = factorize(bounds_to_row_indices(bounds) * base + factorize(words))
    windows = factorize(factorize(own[:-2] * base + own[1:-1]) * base + own[2:])
    starts = np.flatnonzero(np.bincount(windows)[windows] > 1)
    covered = np.zeros(len(words), bool)
    covered[starts[:, None] + np.arange(3)] = True
    return row_sums(covered, bounds)


def _count_characters(lines: pa.Array, ascii_characters: str) -> np.ndarray:
    data, bounds = to_ragged_bytes(lines)
    wanted = bytes(byte in ascii_characters.encode() for byte in range(256))
    found = np.flatnonzero(np.frombuffer(data.tobytes().translate(wanted), bool))
    return np.diff(np.searchsorted(found, bounds))


def _phrases_to_regex(phrases: tuple[str, ...]) -> str:
    return "|".join(map(re.escape, phrases)) or r"[^\s\S]"


def _matches_regex(lines: pa.Array, pattern: str) -> np.ndarray:
    return to_numpy_mask(pc.match_substring_regex(lines, pattern, ignore_case=True))
