"""Predict a flight's arrival delay at take-off.

A linear regression models the change in delay after gate departure: taxi-out time adds delay,
while schedule padding relative to the distance reduces it.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flightmart.functions.rules import all_of
from flightmart.sources.scratch import create_literal_df

FEATURE_COLUMNS = ("dep_delay", "taxi_out", "crs_elapsed_time", "distance")


def fit(flights: DataFrame, path: str, tail_fraction: float = 0.002) -> None:
    """Train on flights with non-null features and arrival delay, and save the model to ``path``.

    Stored measures can contain extreme outliers, to which least squares is sensitive. Flights in
    the top or bottom ``tail_fraction`` of any column therefore get zero weight, and scoring clips
    features to the same bounds.
    """
    delay_change = (col("arr_delay").cast("double") - col("dep_delay")).alias("label")
    labelled = flights.select(*FEATURE_COLUMNS, delay_change).dropna()
    quantiles = labelled.approxQuantile(
        labelled.columns, [tail_fraction, 1 - tail_fraction], tail_fraction / 4
    )
    ranges = {
        name: bounds or [0.0, 0.0] for name, bounds in zip(labelled.columns, quantiles)
    }
    is_inlier = all_of(col(name).between(*bounds) for name, bounds in ranges.items())
    clip_exprs = [
        f"least(greatest({name}, {ranges[name][0]}D), {ranges[name][1]}D) AS clipped_{name}"
        for name in FEATURE_COLUMNS
    ]
    # A prior row (no change in delay) with negligible weight lets the fit handle empty input.
    ddl = ", ".join(f"{name} double" for name in [*labelled.columns, "weight"])
    prior = create_literal_df(
        flights.sparkSession, [(*[0.0] * len(labelled.columns), 1e-6)], ddl
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {', '.join(clip_exprs)} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"clipped_{name}" for name in FEATURE_COLUMNS],
            outputCol="features",
        ),
        LinearRegression(weightCol="weight", regParam=1e-4, solver="normal"),
    ]
    training = prior.union(labelled.withColumn("weight", is_inlier.cast("double")))
    Pipeline(stages=stages).fit(training).save(path)


def score(flights: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_arr_delay`` using the model at ``path``. All features must be non-null."""
    predicted = (col("dep_delay") + col("prediction")).alias("predicted_arr_delay")
    return (
        PipelineModel.load(path).transform(flights).select(*flights.columns, predicted)
    )
