"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markflow.sources.storage import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id``, the smallest id reachable, of every node of
    ``links`` (``a``, ``b``: long, in either order) that has a smaller one in
    reach; all other nodes are their own component.

    Alternating star contraction: each node hands its larger neighbours, then
    its smaller ones, to its smallest neighbour, until every component is a
    star around its smallest id. The number of rounds grows with the logarithm
    of the longest path. A node's smallest neighbour is an aggregate, so the
    neighbours of a hub never meet in one task.
    """
    edges = cut_lineage(_down(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))))
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        large = _hand_over(both, "to > node")
        edges = cut_lineage(_hand_over(large, "true"))
        total = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if total == state:
            return edges.select(F.col("node").alias("id"), F.col("to").alias("component_id"))
        state = total


def _down(edges: DataFrame) -> DataFrame:
    return edges.where("node > to").distinct()


def _hand_over(edges: DataFrame, which: str) -> DataFrame:
    """Each node's neighbours that meet ``which``, and the node itself, linked
    to the smallest of its neighbours and itself."""
    least = edges.groupBy("node").agg(F.min("to").alias("least")).withColumn("least", F.least("least", "node"))
    moved = edges.where(which).join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
    own = least.select("node", F.col("least").alias("to"))
    return _down(moved.unionByName(own))
