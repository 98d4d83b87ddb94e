"""Connected components by alternating star contractions (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from receiptlens.llm.frames import salted_join
from receiptlens.scratch import materialize_as_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component_id`` for ``edges`` from a ``high`` to a smaller ``low`` id.

    Each component is identified by its smallest node, which has no row in the output. The number
    of iterations is logarithmic in the length of the longest chain, and the edge count never
    grows. Joins are salted to spread the edges of high-degree nodes across all tasks.
    """
    edges = materialize_as_parquet(edges.distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialize_as_parquet(_link_to_min_neighbour(edges), "links")
        edges = materialize_as_parquet(_shortcut_edges(edges), "links")
    return edges.select(col("high").alias("node"), col("low").alias("component_id"))


def _get_min_neighbours(edges: DataFrame, key_alias: str) -> DataFrame:
    return edges.groupBy(col("high").alias(key_alias)).agg(F.min("low").alias("lowest"))


def _link_to_min_neighbour(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = salted_join(
        edges, _get_min_neighbours(edges, "high"), ["high"], ["low"]
    )
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined_df.select(new_high.alias("high"), col("lowest").alias("low"))


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbour, if it is smaller."""
    joined_df = salted_join(
        edges.distinct(), _get_min_neighbours(edges, "low"), ["low"], ["high"]
    )
    return joined_df.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("links")
    )
    return degrees.where((col("is_high") == 1) & (col("links") > 1)).count() == 0
