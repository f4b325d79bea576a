"""Airline and airport effects on departure delay, each adjusted for the other.

This is a ridge regression with one coefficient per airline and per airport. It needs only the
flight count and total delay per airline-airport pair, so the flights are scanned once. MLlib
solves it directly for up to 4,096 coefficients and iteratively beyond that.
"""

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, count, lit

from flightmart.schemas import CARRIER, ORIGIN
from flightmart.sources.scratch import materialize_and_measure


def estimate_delay_effects(flights: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Return the unadjusted and adjusted mean delay for each ``carrier`` and ``airport``.

    The effects minimize the squared error over all flights plus an L2 term weighted by ``penalty``.
    This is equivalent to adding ``penalty`` pseudo-observations per code, each with the global mean
    delay and that code as its only feature.
    """
    valid_flights = flights.dropna(subset=[CARRIER, ORIGIN, "dep_delay"])
    pair_totals, metrics = materialize_and_measure(
        valid_flights.groupBy(
            col(CARRIER).alias("carrier"), col(ORIGIN).alias("airport")
        ).agg(count("*").alias("flights"), F.sum("dep_delay").alias("minutes")),
        mean=F.sum("minutes") / F.sum("flights"),
    )
    factors = ["carrier", "airport"]
    global_mean = metrics["mean"]
    unpivoted = pair_totals.unpivot(["flights", "minutes"], factors, "kind", "code")
    code_stats = unpivoted.groupBy("kind", "code").agg(
        F.sum("flights").alias("flights"),
        (F.sum("minutes") / F.sum("flights")).alias("plain_delay"),
    )
    if global_mean is None:
        return code_stats.withColumn("adjusted_delay", col("plain_delay"))

    observations = pair_totals.select(
        array(*[concat(lit(factor), factor) for factor in factors]).alias("terms"),
        (col("minutes") / col("flights") - global_mean).alias("label"),
        col("flights").alias("weight"),
    )
    code_features = code_stats.withColumn("terms", array(concat("kind", "code")))
    stages = [
        CountVectorizer(inputCol="terms", outputCol="features", vocabSize=2**31 - 1),
        LinearRegression(
            weightCol="weight", fitIntercept=False, maxIter=10_000, tol=1e-14
        ),
    ]
    training = observations.union(code_features.select("terms", lit(0.0), lit(penalty)))
    adjusted = (col("prediction") + global_mean).alias("adjusted_delay")
    return (
        Pipeline(stages=stages)
        .fit(training)
        .transform(code_features)
        .select(*code_stats.columns, adjusted)
    )
