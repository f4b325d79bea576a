"""Predict the probability of a late departure from features known before the day of the flight.

The model is a logistic regression on hashed airline, airport, route and calendar features. Its
size is bounded, and null values, like unseen ones, contribute nothing. Since log-odds are
additive, every prediction decomposes exactly into those four feature groups.
"""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    exp,
    greatest,
    lit,
    pmod,
    struct,
    weekday,
    when,
    xxhash64,
)

from flightmart.functions.flights import late_flag
from flightmart.functions.rules import all_of
from flightmart.operators.joins import broadcast_if_small
from flightmart.schemas import CARRIER, DEST, FLIGHT_NUMBER, ORIGIN
from flightmart.sources.scratch import create_literal_df, materialize, workspace

log = logging.getLogger(__name__)

_SERVICE_KEY = (CARRIER, FLIGHT_NUMBER, ORIGIN, DEST)

# Input columns of each feature, by group. The service key is also a proxy for time of day.
FEATURE_GROUPS = {
    "airline": [(CARRIER,), (CARRIER, ORIGIN)],
    "airport": [(ORIGIN,)],
    "route": [(ORIGIN, DEST), _SERVICE_KEY],
    "calendar": [("weekday",)],
}

# Hash buckets per feature group; only occupied buckets get a coefficient. As a group's cardinality
# nears its bucket count, some features collide and share a coefficient, but never across groups.
HASH_SIZES = {"airline": 2**18, "airport": 2**16, "route": 2**20, "calendar": 2**10}


def fit(
    flights: DataFrame, path: str, penalty: float = 10.0, max_iterations: int = 100
) -> None:
    """Train on flights with a non-null departure delay and save the model to ``path``.

    ``penalty`` shrinks the coefficients of rare features toward zero. Flights with identical
    features and label are first aggregated into weighted rows, so the cost per iteration scales
    with the schedule size rather than the flight count. A model that has not converged after
    ``max_iterations`` is saved with a warning.
    """
    labelled = _with_weekday(flights.dropna(subset="dep_delay")).withColumn(
        "label", late_flag()
    )
    with workspace(flights.sparkSession) as scratch:
        weighted_rows, metrics = scratch.store_and_measure(
            labelled.groupBy(*_SERVICE_KEY, "weekday", "label").count(),
            flights=F.sum("count"),
        )
        # Laplace smoothing: one pseudo-observation per class keeps the odds finite for any input.
        ddl = "terms array<string>, label int, count bigint"
        prior = create_literal_df(
            flights.sparkSession, [(["prior"], 0, 1), (["prior"], 1, 1)], ddl
        )
        vocab_size = sum(HASH_SIZES.values()) + 1
        stages = [
            CountVectorizer(
                inputCol="terms", outputCol="features", vocabSize=vocab_size
            ),
            LogisticRegression(
                weightCol="count",
                regParam=penalty / (metrics["flights"] or 1),
                standardization=False,
                maxIter=max_iterations,
                tol=1e-4,
            ),
        ]
        training = prior.union(
            weighted_rows.select(_hashed_features(*FEATURE_GROUPS), "label", "count")
        )
        model = Pipeline(stages=stages).fit(training)
        if model.stages[-1].summary.totalIterations >= max_iterations:
            log.warning(
                "the fit has not converged within %d iterations", max_iterations
            )
        model.save(path)


def score(flights: DataFrame, path: str) -> DataFrame:
    """Add ``late_probability`` using the model at ``path``."""
    featurized = _with_weekday(flights).withColumn(
        "terms", _hashed_features(*FEATURE_GROUPS)
    )
    probability = vector_to_array("probability")[1].alias("late_probability")
    return (
        PipelineModel.load(path)
        .transform(featurized)
        .select(*flights.columns, probability)
    )


def explain(flights: DataFrame, path: str) -> DataFrame:
    """Add ``late_probability`` and each feature group's contribution, using the model at ``path``.

    The log-odds equal ``base_log_odds`` plus the four ``<group>_effect`` columns. ``main_factor``
    is the group with the largest absolute effect. Effects are computed once per distinct service
    and weekday.
    """
    model = PipelineModel.load(path)
    intercept = model.stages[-1].intercept
    featurized = _with_weekday(flights).withColumn(
        "_inputs", struct(*_SERVICE_KEY, "weekday")
    )
    distinct_inputs = (
        featurized.select("_inputs").distinct().select("_inputs", "_inputs.*")
    )
    for group in FEATURE_GROUPS:
        effect = (vector_to_array("rawPrediction")[1] - intercept).alias(
            f"{group}_effect"
        )
        group_scores = model.transform(
            distinct_inputs.withColumn("terms", _hashed_features(group))
        )
        distinct_inputs = group_scores.select(*distinct_inputs.columns, effect)
    lookup = broadcast_if_small(
        materialize(distinct_inputs.drop(*_SERVICE_KEY, "weekday"))
    )

    effects = {group: col(f"{group}_effect") for group in FEATURE_GROUPS}
    magnitudes = [
        struct(F.abs(effect).alias("size"), lit(group).alias("factor"))
        for group, effect in effects.items()
    ]
    return featurized.join(lookup, "_inputs").select(
        *flights.columns,
        (1 / (1 + exp(-intercept - sum(effects.values())))).alias("late_probability"),
        lit(intercept).alias("base_log_odds"),
        *effects.values(),
        greatest(*magnitudes)["factor"].alias("main_factor"),
    )


def _with_weekday(flights: DataFrame) -> DataFrame:
    return flights.withColumn("weekday", weekday("fl_date").cast("string"))


def _hashed_features(*groups: str) -> Column:
    features = [
        _hash_feature(group, columns)
        for group in groups
        for columns in FEATURE_GROUPS[group]
    ]
    return array_compact(array(*features))


def _hash_feature(group: str, columns: tuple[str, ...]) -> Column:
    """Hash the column names and values to a bucket in ``group``; null if any value is null."""
    bucket = pmod(xxhash64(lit(" ".join(columns)), *columns), lit(HASH_SIZES[group]))
    all_not_null = all_of(col(name).isNotNull() for name in columns)
    return when(all_not_null, concat_ws(" ", lit(group), bucket.cast("string")))
