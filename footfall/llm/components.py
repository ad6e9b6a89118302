"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import join_lookup
from footfall.sources.scratch import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` rows for a two-column edge list.

    A component is identified by its minimum node, which is itself omitted from the output. The
    edge count never grows, and a path graph converges in about log(length) iterations.
    """
    endpoints = [
        F.greatest(*edges.columns).alias("high"),
        F.least(*edges.columns).alias("low"),
    ]
    edges = stage(edges.select(endpoints).filter("high <> low").distinct())
    while not _is_star_forest(edges):
        edges = _large_star(_small_star(edges))
    return edges.toDF("node", "component")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = join_lookup(edges, _min_neighbours(edges, "high"), ["high"])
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return stage(
        joined_df.select(high.alias("high"), F.col("least").alias("low")).distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = join_lookup(edges, _min_neighbours(edges, "low"), ["low"], "left")
    return stage(
        joined_df.select("high", F.coalesce("least", "low").alias("low")).distinct()
    )


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return stage(edges.groupBy("high").agg(F.min("low")).toDF(join_key, "least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.filter("is_high = 1 AND n > 1").count() == 0
