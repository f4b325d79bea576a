"""Budget allocation across sources. These DataFrames are at source grain, never document grain."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    row_number,
    sequence,
    try_divide,
    when,
    zeroifnull,
)


def with_capped_targets(sources: DataFrame, budget: Column, cap: Column) -> DataFrame:
    """Add ``target``: each source's share of ``budget`` by ``weight``, limited to ``cap``.

    Uses water-filling: the excess of capped sources is redistributed until no source exceeds its
    cap. Sources saturate in ascending order of cap / weight, so cumulative sums give the final
    allocation per unit weight: the maximum of remaining budget / remaining weight over all prefixes
    of capped sources.
    """
    df = sources.withColumns({"_budget": budget, "_cap": cap})
    saturation_order = Window.orderBy(
        try_divide("_cap", "weight").asc_nulls_last(), "source_key"
    )
    global_window = Window.partitionBy()
    preceding_window = saturation_order.rowsBetween(Window.unboundedPreceding, -1)
    remaining_budget = col("_budget") - zeroifnull(F.sum("_cap").over(preceding_window))
    remaining_weight = F.sum("weight").over(global_window) - zeroifnull(
        F.sum("weight").over(preceding_window)
    )
    level = when(col("weight") > 0, try_divide(remaining_budget, remaining_weight))
    share = coalesce(col("weight") * F.max("_level").over(global_window), lit(0.0))
    target = least("_cap", share).cast("double")
    return df.withColumn("_level", level).select(
        *sources.columns, target.alias("target")
    )


def sainte_lague_quotas(
    sources: DataFrame, block_size: int, n_shards: int
) -> DataFrame:
    """Allocate the total target in blocks, by highest quotient ``target / (2 * held + 1)``.

    Blocks fill the shards in allocation order, starting at shard 0, so shards are evenly sized and
    each is itself a proportional mix. Ties are broken by lowest ``source_key``. Returns
    ``source_key``, ``shard``, ``quota`` (the block count) and ``blocks_before`` (the source's block
    count in earlier shards).
    """
    global_window = Window.partitionBy()
    targets_df = sources.filter(col("target") > 0).select(
        "source_key",
        "target",
        F.sum("target").over(global_window).alias("total"),
        count("*").over(global_window).alias("n_sources"),
    )
    shards_df = targets_df.withColumn(
        "shard", explode(sequence(lit(0), lit(n_shards - 1)))
    )
    n_blocks = F.round(col("total") / block_size)
    cumulative_df = _allocate_by_highest_quotient(
        shards_df, floor(n_blocks * (col("shard") + 1) / n_shards)
    )
    prev_blocks = lag("blocks", 1, 0).over(
        Window.partitionBy("source_key").orderBy("shard")
    )
    quota = col("blocks") - prev_blocks
    return cumulative_df.select(
        "source_key", "shard", quota.alias("quota"), prev_blocks.alias("blocks_before")
    )


def _allocate_by_highest_quotient(
    targets_df: DataFrame, total_blocks: Column
) -> DataFrame:
    """Return each source's ``blocks`` after allocating ``total_blocks``, for every shard.

    The method is equivalent to rounding each source's share of an adjusted total that is within
    ``n_sources / 2`` of ``total_blocks``. This gives each source a tight lower bound, so only the
    few candidate blocks above that bound need to be ranked.
    """
    share = col("target") / col("total")
    slack = col("n_sources") / 2
    min_blocks = greatest(floor(share * (total_blocks - slack)) - 1, lit(0))
    candidates_df = targets_df.select(
        "*",
        total_blocks.alias("house"),
        min_blocks.alias("certain"),
        explode(sequence(min_blocks, ceil(share * (total_blocks + slack)))).alias(
            "held"
        ),
    )
    shard_window = Window.partitionBy("shard")
    total_min_blocks = F.sum(when(col("held") == col("certain"), col("certain"))).over(
        shard_window
    )
    quotient = col("target") / (2 * col("held") + 1)
    rank = row_number().over(shard_window.orderBy(quotient.desc(), "source_key"))
    ranked_df = candidates_df.withColumn("won", rank <= col("house") - total_min_blocks)
    blocks = F.min("certain") + count_if("won")
    return ranked_df.groupBy("source_key", "shard").agg(blocks.alias("blocks"))
