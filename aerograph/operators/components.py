"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerograph.functions.joins import stored_side


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger node ``a`` to its smaller node ``b``."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("smallest"))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` of every node of ``links(a long, b long)``, a component being named by its smallest node.

    In turn, each node's larger and smaller neighbours are linked to the smallest
    node around it, until every component is a star.  The number of turns grows with
    the logarithm of the longest chain, and each ends in a stored table, so a lost
    executor repeats little.
    """
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    edges, changed = stored_side(_downward(links)), True
    while changed:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        outer = around.join(_smallest(around), "a").where("b > a").select(
            F.col("b").alias("a"), F.least("a", "smallest").alias("b")).distinct()
        inner = outer.join(_smallest(outer), "a").select(
            F.explode(F.array("a", "b")).alias("a"), F.col("smallest").alias("b"))
        turned = stored_side(_downward(inner))
        changed = not (edges.exceptAll(turned).isEmpty() and turned.exceptAll(edges).isEmpty())
        edges = turned
    return nodes.join(edges.select(F.col("a").alias("node"), "b"), "node", "left").select(
        "node", F.coalesce("b", "node").alias("component"))
