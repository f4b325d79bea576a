"""Deduplicate windows of consecutive lines across the corpus, using only built-in functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    isnull,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from flightmart.llm.columns import (
    WORD_PATTERN,
    prepare_for_skewed_join,
    disable_broadcast,
    stash_input_columns,
    text_or_empty,
    text_fingerprint,
    restore_input_columns,
)
from flightmart.sources.scratch import materialize, workspace

# Join key and sort key for documents. Documents with a null ID sort last.
_DOCUMENT_KEY = ["unnamed", "id", "version"]
_WINDOW_KEY = ["high", "low"]


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Keep only the first occurrence of each window of ``window_lines`` consecutive lines.

    Sliding windows skip blank lines and are compared by exact match. Occurrences are ordered by
    ``doc_id`` (nulls last), then by position, and every line covered by a later occurrence is
    removed. Duplicates are detected on the original input, so a later window that overlaps the
    first occurrence may remove some of its lines. Blank lines and texts shorter than one window are
    left unchanged.

    Adds ``clean_text``, ``n_lines`` (non-blank lines), ``removed_lines`` (zero-based positions
    among all lines) and ``n_removed``. Duplicate rows are treated as one document and get the same
    result; different texts with the same ID are ordered by text hash. Null text becomes an empty
    string, and long texts are not truncated. Empty input gives empty output. Output columns
    overwrite input columns of the same name.

    Duplicate detection shuffles only 128-bit window hashes. Map-side aggregation reduces them to
    one row per window per task, so a window shared by most documents is not a bottleneck.
    """
    if window_lines < 1:
        raise ValueError("a window needs at least one line")
    split_docs = stash_input_columns(
        docs,
        unnamed=isnull("doc_id"),
        id=coalesce("doc_id", lit(0)),
        version=text_fingerprint(),
        lines=split(text_or_empty(), "\n"),
    )
    with workspace(docs.sparkSession) as scratch:
        removals = materialize(
            _find_duplicate_line_positions(
                scratch.store(_build_line_windows(split_docs, window_lines))
            )
        )

    removed_positions = coalesce("covered", array().cast("array<int>"))
    joined = split_docs.join(disable_broadcast(removals), _DOCUMENT_KEY, "left")
    annotated = joined.withColumn("removed_lines", removed_positions)
    retained_positions = array_except(
        sequence(lit(0), size("lines") - 1), "removed_lines"
    )
    clean_text = array_join(
        transform(retained_positions, lambda position: col("lines")[position]), "\n"
    )
    output_columns = [
        clean_text.alias("clean_text"),
        size(F.filter("lines", _has_word)).cast("bigint").alias("n_lines"),
        "removed_lines",
        size("removed_lines").cast("bigint").alias("n_removed"),
    ]
    return restore_input_columns(docs, annotated, output_columns)


def _build_line_windows(split_docs: DataFrame, window_lines: int) -> DataFrame:
    """Return one row per window, with its document key, hash and line ``positions``."""

    def hash_line(line: Column, position: Column) -> Column:
        high = xxhash64(line)
        low = xxhash64(lit(1), line)
        fields = struct(
            position.alias("position"), high.alias("high"), low.alias("low")
        )
        return when(_has_word(line), fields)

    def build_window(_: Column, start: Column) -> Column:
        # Avoid slice: inside a lambda it would copy the whole lines array for every window.
        return array(*[get("lines", start + offset) for offset in range(window_lines)])

    hashed_lines = split_docs.select(
        *_DOCUMENT_KEY, array_compact(transform("lines", hash_line)).alias("lines")
    )
    windows = hashed_lines.select(
        *_DOCUMENT_KEY, explode(transform("lines", build_window)).alias("window")
    )
    return windows.filter(col("window")[window_lines - 1].isNotNull()).select(
        *_DOCUMENT_KEY,
        *[xxhash64(f"window.{field}").alias(field) for field in _WINDOW_KEY],
        col("window.position").alias("positions"),
    )


def _find_duplicate_line_positions(windows: DataFrame) -> DataFrame:
    sort_key = struct(*_DOCUMENT_KEY, col("positions")[0].alias("position"))
    first_occurrences = windows.groupBy(*_WINDOW_KEY).agg(
        F.min(sort_key).alias("first"), count("*").alias("n")
    )
    repeated_windows = prepare_for_skewed_join(first_occurrences.filter(col("n") > 1))
    later_occurrences = windows.join(repeated_windows, _WINDOW_KEY).filter(
        sort_key != col("first")
    )
    duplicate_lines = later_occurrences.select(
        *_DOCUMENT_KEY, explode("positions").alias("position")
    )
    return duplicate_lines.groupBy(*_DOCUMENT_KEY).agg(
        sort_array(collect_set("position")).alias("covered")
    )


def _has_word(line: Column) -> Column:
    return line.rlike(WORD_PATTERN)
