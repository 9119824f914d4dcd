"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, when

from costlake.llm.joins import SaltedGroups
from costlake.sources.folders import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given (``node``, ``peer``) edges, return each ``node`` with the minimum node of its component as ``peer``.

    The minimum nodes themselves are omitted. Even long chains converge in a logarithmic number of steps. Each step is
    materialized to shared scratch space, and no step collects all neighbours of a node in a single task.
    """
    oriented_edges = edges.select(
        greatest("node", "peer").alias("node"), least("node", "peer").alias("peer")
    )
    edges = materialize(oriented_edges.filter("node > peer").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))).distinct())
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    larger_neighbours = _with_min_peer(_symmetrize_edges(edges)).filter("peer > node")
    return larger_neighbours.select(
        col("peer").alias("node"), least("node", "least").alias("peer")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = when(col("peer") == col("least"), col("node")).otherwise(col("peer"))
    return _with_min_peer(edges).select(
        source_node.alias("node"), col("least").alias("peer")
    )


def _with_min_peer(edges: DataFrame) -> DataFrame:
    neighbourhoods = SaltedGroups(edges, ["node"], spread_by="peer")
    return neighbourhoods.attach(neighbourhoods.aggregate(least=F.min("peer")))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    peer_bounds = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("peer").alias("least"), F.max("peer").alias("most"))
    )
    return peer_bounds.filter("least < node AND least < most").count() == 0


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("peer", "node"))
