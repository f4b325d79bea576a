"""Projections that avoid re-evaluating expensive expressions or shuffling wide rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest

from flightmart.operators.partitioning import (
    deduplicate_within_partitions,
    repartition_by_key,
)


def select_once(
    df: DataFrame, columns: Mapping[str, Column], *passthrough_cols: str
) -> DataFrame:
    """Select expensive named expressions, evaluating each once, followed by ``passthrough_cols``.

    A plain ``select`` is about three times slower, for two reasons. First, predicate pushdown
    copies the expressions into downstream filters; a single-row generator blocks that pushdown.
    Second, codegen puts all expressions in one method that is too large for the JVM to optimize;
    referencing an expression twice moves it into its own method.
    """
    projections = [greatest(expr, expr).alias(name) for name, expr in columns.items()]
    return df.select(*projections, *passthrough_cols).selectExpr(
        "inline(array(struct(*)))"
    )


def build_fingerprint_columns(columns: Sequence[str]) -> dict[str, Column]:
    """Build a null-aware 128-bit hash of ``columns``, returned as two 64-bit columns."""
    # xxhash64 skips nulls, so follow each value with a null indicator.
    hash_inputs = [f"`{name}`, isnull(`{name}`)" for name in columns]
    return {
        "_fingerprint_high": F.expr(f"xxhash64({', '.join(hash_inputs)})"),
        "_fingerprint_low": F.expr(f"xxhash64(0, {', '.join(reversed(hash_inputs))})"),
    }


def select_from_distinct(
    df: DataFrame,
    dedup_cols: Sequence[str],
    columns: Mapping[str, Column],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Select named expressions from ``df``, deduplicated on ``dedup_cols``.

    Only the selected values and a fingerprint of ``dedup_cols`` are shuffled, not the wide rows.
    ``partition_by`` names output columns to partition the result by, using the same shuffle.
    """
    selected = select_once(df, {**columns, **build_fingerprint_columns(dedup_cols)})
    deduplicated = (
        deduplicate_within_partitions(repartition_by_key(selected, *partition_by))
        if partition_by
        else selected.distinct()
    )
    return deduplicated.select(*columns)
