"""Queries that run the statistical models against a data directory.

Predictive models are trained on the stored flights from January to September, saved to the shared
scratch directory, and used to score the held-out flights from October to December.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import month

from flightmart.learning import (
    arrival_delay,
    block_time,
    effects,
    late_departure,
    peer_groups,
)
from flightmart.plans.models import label_late_flights
from flightmart.schemas import FLIGHT_KEY
from flightmart.sources.datasets import load_table
from flightmart.sources.scratch import new_scratch_path

_LAST_TRAINING_MONTH = 9


def late_departure_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late-departure label and predicted probability for each test flight."""
    flights = load_table(spark, data_dir, "stored_flights").dropna(subset="dep_delay")
    train_df, test_df = _train_test_split(label_late_flights(flights))
    model_path = new_scratch_path(spark)
    late_departure.fit(train_df, model_path)
    return late_departure.score(test_df, model_path).select(
        "id", "is_late", "late_probability"
    )


def late_departure_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each flight's late-departure risk to airline, airport, route and calendar."""
    flights = label_late_flights(load_table(spark, data_dir, "stored_flights"))
    train_df, _ = _train_test_split(flights)
    model_path = new_scratch_path(spark)
    late_departure.fit(train_df, model_path)
    return late_departure.explain(
        flights.select("id", *FLIGHT_KEY, "is_late"), model_path
    )


def arrival_delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test flight's actual arrival delay and the delay predicted at take-off."""
    flights = load_table(spark, data_dir, "stored_flights")
    train_df, test_df = _train_test_split(
        flights.dropna(subset=["arr_delay", *arrival_delay.FEATURE_COLUMNS])
    )
    model_path = new_scratch_path(spark)
    arrival_delay.fit(train_df, model_path)
    return arrival_delay.score(test_df, model_path).select(
        "id", "arr_delay", "predicted_arr_delay"
    )


def block_time_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test flight's actual gate-to-gate time and its predicted 80th percentile."""
    flights = load_table(spark, data_dir, "stored_flights")
    train_df, test_df = _train_test_split(
        flights.filter("distance > 0 AND actual_elapsed_time > 0")
    )
    model_path = new_scratch_path(spark)
    block_time.fit(train_df, model_path)
    return block_time.score(test_df, model_path).select(
        "id", "actual_elapsed_time", "recommended_minutes"
    )


def carrier_airport_delay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean delay per airline and per airport, each controlling for the other."""
    return effects.estimate_delay_effects(load_table(spark, data_dir, "stored_flights"))


def airport_delay_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster airports into five peer groups by delay, taxi time and flight distance."""
    profiles = peer_groups.build_airport_profiles(
        load_table(spark, data_dir, "stored_flights")
    )
    return peer_groups.cluster_airports(profiles)


def _train_test_split(flights: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_train = month("fl_date") <= _LAST_TRAINING_MONTH
    return flights.filter(is_train), flights.filter(~is_train)
