"""Cluster airports into peer groups by delay, taxi time and flight distance."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, stddev_pop

from flightmart.errors import FlightMartError
from flightmart.functions.flights import late_flag
from flightmart.operators.numbering import with_gapless_ids
from flightmart.schemas import ORIGIN
from flightmart.sources.scratch import materialize_and_measure

PROFILE_FEATURES = ("avg_dep_delay", "late_share", "avg_taxi_out", "avg_distance")

_MAX_INITIALIZATIONS = 20


def build_airport_profiles(flights: DataFrame, min_flights: int = 20) -> DataFrame:
    """Compute ``PROFILE_FEATURES`` for airports with at least ``min_flights`` complete records."""
    avg_exprs = [avg("dep_delay"), avg(late_flag()), avg("taxi_out"), avg("distance")]
    return (
        flights.dropna(subset=[ORIGIN, "dep_delay", "taxi_out", "distance"])
        .groupBy(col(ORIGIN).alias("airport"))
        .agg(
            count("*").alias("flights"), *map(Column.alias, avg_exprs, PROFILE_FEATURES)
        )
        .filter(col("flights") >= min_flights)
        .drop("flights")
    )


def cluster_airports(profiles: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Add a zero-based ``cluster_id`` by k-means on standardized profiles. No cluster is empty."""
    profiles, stats = materialize_and_measure(
        profiles.sortWithinPartitions("airport"),
        **{name: array(avg(name), stddev_pop(name)) for name in PROFILE_FEATURES},
    )
    distinct_df = profiles.select(*PROFILE_FEATURES).distinct()
    if distinct_df.count() <= num_clusters:
        ids_df = with_gapless_ids(distinct_df.orderBy(*PROFILE_FEATURES), first_id=0)
        cluster_id = col("id").cast("int").alias("cluster_id")
        return profiles.join(ids_df, list(PROFILE_FEATURES)).select(
            *profiles.columns, cluster_id
        )

    scaled = [
        (col(name) - mean) / (stddev or 1.0) for name, (mean, stddev) in stats.items()
    ]
    features_df = profiles.withColumn("features", array_to_vector(array(*scaled)))
    # K-means occasionally converges with an empty cluster, so retry with a different seed.
    for seed in range(_MAX_INITIALIZATIONS):
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=300, tol=0.0, predictionCol="cluster_id"
        )
        model = kmeans.fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(features_df).drop("features")
    raise FlightMartError(f"the airports are too alike to form {num_clusters} groups")
