"""Recommend a scheduled block (gate-to-gate) time that a target fraction of flights will meet.

The baseline is linear in distance, which generalizes to unseen routes, plus an offset per known
route. The added margin scales with the square root of the baseline, as the spread of flight times
does. Medians are used throughout to make the model robust to incorrectly recorded flights.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    percentile_approx,
    regr_intercept,
    regr_slope,
    sqrt,
    zeroifnull,
)

from flightmart.functions.rules import all_of
from flightmart.operators.joins import broadcast_if_small
from flightmart.schemas import DEST, ORIGIN
from flightmart.sources.scratch import create_literal_df, materialize

# Route offsets are shrunk toward zero; a route with this many flights gets a weight of 0.5.
_ROUTE_SUPPORT_FLIGHTS = 5


def fit(flights: DataFrame, path: str, target_quantile: float = 0.8) -> None:
    """Train on flights with positive distance and elapsed time, and save the model to ``path``."""
    valid_flights = flights.filter(
        (col("distance") > 0) & (col("actual_elapsed_time") > 0)
    )
    routes = materialize(
        valid_flights.groupBy(ORIGIN, DEST).agg(
            count("*").alias("flights"),
            percentile_approx("distance", 0.5, 200).alias("distance"),
            percentile_approx("actual_elapsed_time", 0.5, 200).alias("minutes"),
        )
    )
    intercept, slope = _fit_distance_regression(routes)
    route_weight = col("flights") / (col("flights") + _ROUTE_SUPPORT_FLIGHTS)
    offset = route_weight * (col("minutes") - intercept - slope * col("distance"))
    offsets = materialize(
        routes.select(ORIGIN, DEST, offset.alias("offset")), f"{path}/routes"
    )

    baseline = _predict_block_minutes(intercept, slope)
    scaled_residual = (col("actual_elapsed_time") - baseline) / sqrt(baseline)
    residual_quantile = percentile_approx(scaled_residual, target_quantile, 1000)
    margin = (
        _with_route_offset(valid_flights, offsets).agg(residual_quantile).first()[0]
    )
    parameters = [(intercept, slope, margin or 0.0)]
    ddl = "base double, per_mile double, margin double"
    create_literal_df(flights.sparkSession, parameters, ddl).write.parquet(
        f"{path}/parameters"
    )


def score(flights: DataFrame, path: str) -> DataFrame:
    """Add ``recommended_minutes`` using the model at ``path``."""
    read_parquet = flights.sparkSession.read.parquet
    intercept, slope, margin = read_parquet(f"{path}/parameters").first()
    baseline = _predict_block_minutes(intercept, slope)
    recommended = greatest(baseline + margin * sqrt(baseline), lit(1.0))
    return _with_route_offset(flights, read_parquet(f"{path}/routes")).select(
        *flights.columns, recommended.alias("recommended_minutes")
    )


def _fit_distance_regression(routes: DataFrame) -> tuple[float, float]:
    """Return the intercept and slope (minutes per mile), excluding routes above p99."""
    regression_cols = ["minutes", "distance"]
    limits = routes.agg(
        *[percentile_approx(name, 0.99) for name in regression_cols]
    ).first()
    inliers = routes.filter(
        all_of(col(name) <= limit for name, limit in zip(regression_cols, limits))
    )
    intercept, slope = inliers.agg(
        coalesce(regr_intercept(*regression_cols), avg("minutes")),
        regr_slope(*regression_cols),
    ).first()
    return intercept or 0.0, slope or 0.0


def _with_route_offset(flights: DataFrame, offsets: DataFrame) -> DataFrame:
    return flights.join(broadcast_if_small(offsets), [ORIGIN, DEST], "left")


def _predict_block_minutes(intercept: float, slope: float) -> Column:
    return greatest(
        intercept + slope * col("distance") + zeroifnull("offset"), lit(1.0)
    )
