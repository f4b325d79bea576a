"""PageRank of airports, weighted by flight count.

Scores solve ``x = 1 + damping * P.T @ x`` up to normalization, where ``P`` is the route transition
matrix. This form also handles dangling nodes (airports without departures). Plain power iteration
needs over a hundred shuffles on a disconnected network, so after each block of steps the scores are
replaced by the combination of those iterates that minimizes the residual (reduced rank
extrapolation; Sidi, 2008). This takes about a third as many shuffles.
"""

from itertools import combinations_with_replacement
from math import inf, sqrt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, lit

from flightmart.operators.joins import broadcast_if_small
from flightmart.schemas import DEST, ORIGIN
from flightmart.sources.scratch import Workspace, materialize, workspace

_STEPS_PER_BLOCK = 12
_STEP_PAIRS = list(combinations_with_replacement(range(_STEPS_PER_BLOCK), 2))


def pagerank(
    flights: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return each airport's PageRank score under a random walk over flights with teleportation.

    The total absolute (L1) error of the scores is at most ``tolerance``.
    """
    with workspace(flights.sparkSession) as work:
        return materialize(
            _solve_pagerank(
                work.store(_build_transition_weights(flights, damping)),
                damping,
                tolerance,
                work,
            )
        )


def _solve_pagerank(
    edges: DataFrame, damping: float, tolerance: float, work: Workspace
) -> DataFrame:
    scores = edges.filter("airport = target").select("airport", lit(1.0).alias("x0"))
    edges = broadcast_if_small(edges)
    products_sql = ", ".join(
        f"sum((x{i + 1} - x{i}) * (x{j + 1} - x{j}))" for i, j in _STEP_PAIRS
    )
    totals_sql = ", ".join(f"sum(x{i + 1})" for i in range(_STEPS_PER_BLOCK))
    error, extrapolate = inf, True
    while error > tolerance:
        iterates, metrics = work.store_and_measure(
            _run_power_iterations(scores, edges),
            airports=count("*"),
            products=expr(f"array({products_sql})"),
            totals=expr(f"array({totals_sql})"),
        )
        if not metrics["airports"]:
            return scores.withColumnRenamed("x0", "score")
        weights, residual = _compute_mixing_weights(metrics["products"], extrapolate)
        weighted_sum_sql = " + ".join(
            f"{weight!r}D * x{i + 1}" for i, weight in enumerate(weights.tolist())
        )
        scores = iterates.select("airport", expr(weighted_sum_sql).alias("x0"))
        total = weights @ metrics["totals"]
        previous_error = error
        error = 2 * residual * sqrt(metrics["airports"]) / (1 - damping) / abs(total)
        # Fall back to plain power iteration, which always converges, if the error stops halving.
        extrapolate = extrapolate and error < previous_error / 2
    return scores.select("airport", (col("x0") / float(total)).alias("score"))


def _build_transition_weights(flights: DataFrame, damping: float) -> DataFrame:
    """Return each route's damped transition weight, plus a zero-weight self-loop per airport."""
    routes = flights.filter(col(ORIGIN) != col(DEST)).groupBy(ORIGIN, DEST).count()
    weight = damping * col("count") / F.sum("count").over(Window.partitionBy(ORIGIN))
    airports = routes.select(explode(array(ORIGIN, DEST)).alias("airport")).distinct()
    self_loops = airports.select(
        "airport", col("airport").alias("target"), lit(0.0).alias("share")
    )
    return self_loops.union(routes.select(ORIGIN, DEST, weight))


def _run_power_iterations(scores: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each step's scores as ``x1``, ``x2``, ...; self-loops carry earlier iterates forward."""
    for step in range(_STEPS_PER_BLOCK):
        previous_iterates = [
            f"max(if(airport = target, x{i}, null)) AS x{i}" for i in range(step + 1)
        ]
        aggregations = map(
            expr, [*previous_iterates, f"1 + sum(share * x{step}) AS x{step + 1}"]
        )
        next_scores = scores.join(edges, "airport").groupBy("target").agg(*aggregations)
        scores = next_scores.withColumnRenamed("target", "airport")
    return scores


def _compute_mixing_weights(
    inner_products: list[float], extrapolate: bool
) -> tuple[np.ndarray, float]:
    """Return weights for a block's iterates that sum to 1, and the resulting residual norm."""
    gram = np.zeros((_STEPS_PER_BLOCK, _STEPS_PER_BLOCK))
    for (i, j), product in zip(_STEP_PAIRS, inner_products):
        gram[i, j] = gram[j, i] = product
    weights = np.eye(_STEPS_PER_BLOCK)[-1]
    if extrapolate:
        basis = np.eye(_STEPS_PER_BLOCK)[:-1] - weights
        weights = (
            weights
            + np.linalg.lstsq(basis @ gram @ basis.T, -basis @ gram @ weights)[0]
            @ basis
        )
    return weights, sqrt(abs(weights @ gram @ weights))
