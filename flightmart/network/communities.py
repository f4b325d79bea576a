"""Community detection: groups of airports with more mutual flights than their degrees predict.

Uses a Louvain-style parallel local search to maximize modularity. Each iteration finds the best
move for every airport and the best merge for every community, then applies a batch of whichever
type has the highest gain. Simultaneous moves can conflict; if they do, the iteration falls back to
the single best one, so modularity always increases and the search ends at a local optimum.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    desc,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from flightmart.operators.ranking import get_top_n_per_group
from flightmart.schemas import DEST, ORIGIN
from flightmart.sources.scratch import Workspace, materialize, workspace


def communities(flights: DataFrame, tolerance: float = 0.0005) -> DataFrame:
    """Return each airport's flight count and community, along with the overall modularity.

    Each community is labelled by its lowest airport code. In the result, no single move or merge
    would increase the modularity by more than ``tolerance``.
    """
    with workspace(flights.sparkSession) as work:
        return materialize(_optimize_modularity(flights, tolerance, work))


def _optimize_modularity(
    flights: DataFrame, tolerance: float, work: Workspace
) -> DataFrame:
    endpoints_expr = (
        f"stack(2, {ORIGIN}, {DEST}, {DEST}, {ORIGIN}) AS (airport, neighbour)"
    )
    symmetric_edges = flights.filter(col(ORIGIN) != col(DEST)).selectExpr(
        endpoints_expr
    )
    edges, metrics = work.store_and_measure(
        symmetric_edges.groupBy("airport", "neighbour").agg(
            count("*").alias("flights")
        ),
        ends=F.sum("flights"),
    )
    weight = col("flights") / (metrics["ends"] or 1)
    initial_edges = edges.withColumns({"weight": weight, "community": col("airport")})
    edges, modularity = _evaluate_communities(initial_edges, work)

    while True:
        candidates, best_move = work.store_and_measure(
            _find_best_moves(edges), gain=F.max("gain"), unit=max_by("unit", "priority")
        )
        if best_move["gain"] is None:
            break
        moves = candidates.filter(col("unit") == best_move["unit"])
        new_edges, new_modularity = _evaluate_communities(
            _apply_moves(edges, _select_compatible_moves(moves), best_move["unit"]),
            work,
        )
        if new_modularity < modularity + tolerance:
            if best_move["gain"] <= tolerance:
                break
            fallback_move = moves.orderBy(desc("priority")).limit(1)
            new_edges, new_modularity = _evaluate_communities(
                _apply_moves(edges, fallback_move, best_move["unit"]), work
            )
        edges, modularity = new_edges, new_modularity

    members = edges.groupBy("community", "airport").agg(
        F.sum("flights").alias("flights")
    )
    label = F.min("airport").over(Window.partitionBy("community"))
    return members.select(
        "airport",
        "flights",
        label.alias("community"),
        lit(modularity).alias("modularity"),
    )


def _evaluate_communities(edges: DataFrame, work: Workspace) -> tuple[DataFrame, float]:
    """Add each edge's target community and both community volumes, and compute the modularity."""
    members = edges.groupBy("community", "airport").agg(F.sum("weight").alias("weight"))
    volume = F.sum("weight").over(Window.partitionBy("community"))
    members = members.select("airport", "community", volume.alias("volume"))
    labelled_edges = (
        edges.select("airport", "neighbour", "flights", "weight")
        .join(members, "airport")
        .join(members.toDF("neighbour", "target", "target_volume"), "neighbour")
    )
    is_internal = (col("community") == col("target")).cast("int")
    labelled_edges, metrics = work.store_and_measure(
        labelled_edges, modularity=F.sum(col("weight") * (is_internal - col("volume")))
    )
    return labelled_edges, metrics["modularity"] or 0.0


def _find_best_moves(edges: DataFrame) -> DataFrame:
    """Return the ``target`` with the highest modularity gain per ``mover`` (airport or community).

    Moves to a new singleton community are not considered: whenever one would increase modularity,
    joining some neighbour's community increases it more.
    """
    units_expr = "stack(2, 'airport', airport, 'community', community) AS (unit, mover)"
    target_weights = (
        edges.selectExpr("*", units_expr)
        .groupBy("unit", "mover", "community", "target")
        .agg(
            F.sum("weight").alias("pull"),
            F.max("volume").alias("volume"),
            F.max("target_volume").alias("target_volume"),
        )
    )
    mover_window = Window.partitionBy("unit", "mover")
    is_internal = col("community") == col("target")
    degree = F.sum("pull").over(mover_window)
    lost_weight = F.sum(
        when(is_internal & (col("unit") == "airport"), col("pull"))
    ).over(mover_window)
    volume_penalty = degree * (col("target_volume") - col("volume") + degree)
    gains = target_weights.withColumn(
        "gain", 2 * (col("pull") - zeroifnull(lost_weight) - volume_penalty)
    )
    # Break ties by hash rather than airport code so that equal-gain moves are not serialized.
    priority = struct(F.round("gain", 12), xxhash64("mover", "target"), "unit")
    improving_moves = gains.filter(~is_internal & (col("gain") > 1e-12)).withColumn(
        "priority", priority
    )
    return get_top_n_per_group(
        improving_moves, ["unit", "mover"], [desc("priority")], 1
    )


def _select_compatible_moves(moves: DataFrame) -> DataFrame:
    """Filter moves so that no community is both a source and a target.

    Each community's highest-priority move determines its role.
    """
    roles_expr = "stack(2, community, 'gives', target, 'takes') AS (party, role)"
    roles = moves.selectExpr("*", roles_expr)
    assigned_role = max_by("role", "priority").over(Window.partitionBy("party"))
    roles_by_move = roles.withColumn("agreed", col("role") == assigned_role).groupBy(
        "mover", "target"
    )
    return roles_by_move.agg(bool_and("agreed").alias("agreed")).filter("agreed")


def _apply_moves(edges: DataFrame, moves: DataFrame, unit: str) -> DataFrame:
    assignments = moves.select(col("mover").alias(unit), col("target").alias("joined"))
    joined = edges.join(assignments, unit, "left")
    return joined.withColumn("community", coalesce("joined", "community"))
