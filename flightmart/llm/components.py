"""Connected components of a graph with one node per document.

Alternating large-star and small-star steps (Kiveris et al., 2014) rewire the edges until every
component is a star rooted at its smallest node. Neighborhoods are aggregated and joined, never
collected, so node degree is unbounded.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, stack, when

from flightmart.llm.columns import prepare_for_skewed_join, disable_broadcast
from flightmart.sources.scratch import Workspace


def contract_to_stars(edges: DataFrame, scratch: Workspace) -> DataFrame:
    """Return an edge from each node to its component's root, the smallest node.

    ``edges`` must be materialized and satisfy ``high > low``. Roots have no row of their own.
    """
    while True:
        both_directions = stack(lit(2), "high", "low", "low", "high").alias(
            "node", "other"
        )
        neighbor_aggs = F.min("other").alias("least"), F.max("other").alias("greatest")
        is_internal = (col("least") < col("node")) & (col("least") != col("greatest"))
        nodes, metrics = scratch.store_and_measure(
            edges.select(both_directions)
            .groupBy("node")
            .agg(*neighbor_aggs)
            .filter("least < node"),
            inner=count_if(is_internal),
        )
        if not metrics["inner"]:
            return nodes.select(col("node").alias("high"), col("least").alias("low"))
        edges = scratch.store(_small_star(_large_star(edges, nodes)))


def merge_stars(stars: DataFrame, edges: DataFrame, scratch: Workspace) -> DataFrame:
    """Merge stars along materialized ``edges`` between roots. Leaves are relabeled only once."""
    merged_roots = contract_to_stars(edges, scratch)
    return scratch.store(
        _large_star(stars, merged_roots.toDF("node", "least")).union(merged_roots)
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` node with that node's smallest neighbor, if it is smaller."""
    joined_df = edges.join(
        disable_broadcast(nodes.withColumnRenamed("node", "low")), "low", "left"
    )
    return joined_df.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of those neighbors."""
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined_df = edges.join(prepare_for_skewed_join(min_neighbors), "high")
    return joined_df.select(
        new_high.alias("high"), col("least").alias("low")
    ).distinct()
