"""Connected components: within a task by search, over the cluster by star contraction."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, functions as F

from aerograph.llm.store import written


def search(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Component of each of ``n`` items, named by its first item.

    ``linked(i, rest)`` tells which of the items ``rest`` link to ``i``; an item
    is only ever compared with those not reached yet.
    """
    label, rest = np.arange(n), np.arange(n)
    while rest.size:
        seed, rest = int(rest[0]), rest[1:]
        queue = [seed]
        while queue and rest.size:
            hit = linked(queue.pop(), rest)
            label[rest[hit]] = seed
            queue.extend(rest[hit].tolist())
            rest = rest[~hit]
    return label


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)`` that has a link to another node.

    A component is named by its smallest node, which itself is left out.  Each
    round links every node's larger neighbours, then its smaller ones, to the
    smallest node around it, until only stars are left.  A minimum per node is
    combined before the shuffle, so a node with very many links is no burden.
    """
    def stars(pairs: DataFrame) -> DataFrame:
        return (pairs.filter("a <> b")
                .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())

    def mark(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = written(stars(links), "links")
    seen = mark(edges)
    while seen[0]:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = stars(both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(
            F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        edges = written(stars(small), "links")
        seen, before = mark(edges), seen
        if seen == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
