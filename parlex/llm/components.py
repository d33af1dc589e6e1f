"""Connected components of a large graph, by repeated star contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlex.llm.common import remove_saved, saved


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge: ``(node, component)``.

    ``edges`` has columns ``a`` and ``b`` in either order; the component is the
    smallest node that can be reached. Each round joins every node to the
    smallest of its neighbours, first over its larger neighbours and then over
    its smaller ones, until only stars are left. That takes a number of rounds
    that grows with the logarithm of the longest path, never adds edges, and
    computes the minima with partial aggregation, so a node with very many
    edges is no burden. Nulls and edges from a node to itself are ignored.
    """
    links = saved(
        edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while (now := _signature(links)) != before:
        before = now
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        larger = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.least("low", "a").alias("b"))
        larger = larger.distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        after = saved(smaller.union(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
        remove_saved(links)
        links = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b"), F.col("b")).distinct()
    )


def _signature(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
    return tuple(row)


class Forest:
    """Components of rows 0 to n - 1 inside one task; a root is the smallest row of its component."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join the components of ``a[i]`` and ``b[i]`` for all i at once."""
        while a.size:
            a, b = self.roots()[a], self.parent[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.parent, np.maximum(a, b), np.minimum(a, b))

    def roots(self) -> np.ndarray:
        while not np.array_equal(up := self.parent[self.parent], self.parent):
            self.parent = up
        return self.parent
