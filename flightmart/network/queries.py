"""Entry points that run the network analyses on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from flightmart.network import communities, components, journeys, pagerank
from flightmart.sources.datasets import load_table


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score airports by PageRank, which reflects network importance rather than traffic alone."""
    return pagerank.pagerank(load_table(spark, data_dir, "stored_flights"))


def carrier_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each airline's route network."""
    return components.find_carrier_components(
        load_table(spark, data_dir, "stored_flights")
    )


def fewest_legs_between_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum legs and minimum miles from each airport to every reachable airport."""
    return journeys.shortest_journeys(load_table(spark, data_dir, "stored_flights"))


def earliest_arrival_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's earliest arrival at every other airport, starting from the busiest one."""
    return journeys.find_earliest_arrivals(load_table(spark, data_dir, "raw_flights"))


def airport_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of airports that share more flights than expected for their sizes."""
    return communities.communities(load_table(spark, data_dir, "stored_flights"))
