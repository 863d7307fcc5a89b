"""Connected components of an edge list, using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallgrove.llm.frames import skew_join
from tallgrove.workspace import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (``id``, ``root``) with ``root < id``, map each ``id`` to its component's minimum node as ``root``.

    The minimum node itself has no output row. The number of iterations is logarithmic in the component size,
    and each is checkpointed. A node's neighbours are only aggregated to their minimum, never collected into a list.
    """
    edges = checkpoint(edges.select("id", "root").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("id").alias(node_col)).agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that node's minimum neighbour, if it has a smaller one."""
    joined = skew_join(edges, _min_neighbours(edges, "root"), "root", "left")
    return joined.select("id", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    node = F.when(F.col("root") == F.col("least"), F.col("id")).otherwise(F.col("root"))
    joined = edges.join(_min_neighbours(edges, "id"), "id")
    return joined.select(node.alias("id"), F.col("least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(F.posexplode(F.array("id", "root")).alias("side", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.min("side").alias("side")
    )
    return degrees.filter("side = 0 AND degree > 1").count() == 0
