"""Column expressions and projections shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_count,
    sha2,
    substring,
    unhex,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def word_count() -> Column:
    """Count the words in the ``text`` column."""
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")


def text_fingerprint() -> Column:
    """Hash the text so that results join back to the right row when a ``doc_id`` is duplicated."""
    return xxhash64(text_or_empty())


def digest(content: Column) -> Column:
    """Return a 128-bit hash of a string or binary column for use as a join or grouping key."""
    return unhex(substring(sha2(content, 256), 1, 32))


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a corpus-sized input, so the plan is the same at any scale."""
    return df.hint("merge")


def prepare_for_skewed_join(agg_df: DataFrame) -> DataFrame:
    """Prepare an aggregate to be joined back to its source rows on a potentially skewed key.

    Spark would reuse the aggregate's partitioning for the join, which prevents it from splitting a
    hot key across tasks. A single-row generator hides that partitioning and forces a new shuffle.
    """
    return disable_broadcast(agg_df.selectExpr("inline(array(struct(*)))"))


def stash_input_columns(docs: DataFrame, **working_cols: Column) -> DataFrame:
    """Rename the input columns to collision-free temporary names and append ``working_cols``."""
    names = [*_stashed_column_names(docs), *working_cols]
    return docs.select("*", *working_cols.values()).toDF(*names)


def restore_input_columns(
    docs: DataFrame, stashed_df: DataFrame, result_cols: Sequence[Column | str]
) -> DataFrame:
    """Undo ``stash_input_columns(docs)``, selecting the input columns and then ``result_cols``."""
    result_names = stashed_df.select(*result_cols).columns
    rename_map = {
        stashed_name: name
        for stashed_name, name in zip(_stashed_column_names(docs), docs.columns)
        if name.lower() not in map(str.lower, result_names)
    }
    # Rename last, or a result expression could resolve to an input column instead of a working one.
    return stashed_df.select(*rename_map, *result_cols).toDF(
        *rename_map.values(), *result_names
    )


def _stashed_column_names(docs: DataFrame) -> list[str]:
    return [f"_input{position}" for position in range(len(docs.columns))]
