"""Connected components of each carrier's route network.

Edges are rewired toward lower airport codes until every component is a star centred on its lowest
code. This is the alternating large-star/small-star algorithm of Kiveris et al. (2014). Unlike label
propagation, it needs few iterations even on long chains, and it never increases the edge count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    greatest,
    least,
    when,
)

from flightmart.operators.iteration import iterate_until_converged
from flightmart.schemas import CARRIER, DEST, ORIGIN
from flightmart.sources.scratch import materialize


def find_carrier_components(flights: DataFrame) -> DataFrame:
    """Return the component label (lowest airport code) and size for each carrier and airport."""
    endpoints = [greatest(ORIGIN, DEST).alias("high"), least(ORIGIN, DEST).alias("low")]
    flight_edges = flights.dropna(subset=[CARRIER, ORIGIN, DEST]).select(
        CARRIER, *endpoints
    )
    edges = materialize(flight_edges.distinct())
    star_edges = iterate_until_converged(edges.filter("high != low"), _rewire_edges)
    members = (
        star_edges.union(edges.filter("high = low"))
        .select(CARRIER, explode(array("high", "low")).alias("airport"), "low")
        .groupBy(CARRIER, "airport")
        .agg(F.min("low").alias("component"))
    )
    sizes = members.groupBy(CARRIER, "component").agg(
        count("*").alias("component_size")
    )
    return members.join(sizes, [CARRIER, "component"]).select(
        *members.columns, "component_size"
    )


def _rewire_edges(edges: DataFrame) -> DataFrame:
    airport = col("airport")
    neighbour = col("neighbour")
    lowest = col("lowest")
    airport_window = Window.partitionBy(CARRIER, "airport")

    # Large star: link each higher neighbour to the minimum of the airport and its neighbours.
    neighbours = edges.selectExpr(
        CARRIER, "stack(2, high, low, low, high) AS (airport, neighbour)"
    )
    neighbours = neighbours.withColumn(
        "lowest", least(airport, F.min(neighbour).over(airport_window))
    )
    rewired = neighbours.filter(neighbour > airport).select(
        CARRIER,
        neighbour.alias("airport"),
        lowest.alias("neighbour"),
        (lowest < airport).alias("moved"),
    )

    # Small star: link the airport and its other lower neighbours to its lowest neighbour.
    rewired = rewired.withColumn("lowest", F.min(neighbour).over(airport_window))
    is_lowest = neighbour == lowest
    high = when(is_lowest, airport).otherwise(neighbour)
    return rewired.groupBy(CARRIER, high.alias("high"), lowest.alias("low")).agg(
        bool_or(col("moved") | ~is_lowest).alias("changed")
    )
