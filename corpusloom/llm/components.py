"""Connected components, within one task and across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusloom.llm.common import stored


class LocalComponents:
    """Components of the nodes ``0 .. n-1`` of one task, each named by its smallest node."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join the components of each pair ``a[i], b[i]``."""
        while True:
            x, y = self.root[a], self.root[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while (up := self.root[self.root]).tobytes() != self.root.tobytes():
                self.root = up


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a long, b long)``.

    A component is named by its smallest node. Alternates two steps until
    nothing changes: each node's larger neighbours, then its smaller ones, are
    linked to the smallest node it knows. The number of rounds grows with the
    logarithm of the longest chain. Edges with a null end, or from a node to
    itself, are ignored.
    """

    def least(pairs: DataFrame) -> DataFrame:
        return stored(pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("least")))

    def digest(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())

    now = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, after = None, digest(now)
    while after != before and after[0]:
        both = now.union(now.select("b", "a"))
        large = both.filter("b > a").join(least(both), "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = stored(large.distinct())
        smallest = least(large)
        small = large.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a <> b")
        now = stored(small.union(smallest).distinct())
        before, after = after, digest(now)
    roots = now.select("b", "b").distinct()
    return now.union(roots).toDF("node", "component")
