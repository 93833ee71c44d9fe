"""Connected components of link tables: inside one task, and over a cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.staging import stored


class Forest:
    """Groups of linked positions 0..n-1, each named by its smallest position.

    A task links all pairs it finds here and passes on one edge per position,
    so thousands of near copies never leave as millions of pairs.
    """

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        root = self.root
        while True:
            x, y = root[a], root[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while (up := root[root])[:].tobytes() != root.tobytes():
                root[:] = up


def components(edges: DataFrame, job: str = "components") -> DataFrame:
    """Name each linked node by the smallest node it can reach.

    ``edges`` has long columns ``a`` and ``b`` in any order, repeated or not.
    The result has ``node`` and ``root``, for nodes with a smaller one in
    reach only. Each step hangs every node's larger neighbours under its
    smallest one, then its smaller neighbours, until only stars are left; the
    steps grow with the logarithm of the longest chain. Minima are taken
    before rows move, so a node with very many links costs no task more.
    """
    pairs = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    pairs = stored(pairs.where("u > v").distinct(), job)
    mark = None
    while True:
        both = pairs.union(pairs.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (
            large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(least.select("u", "m"))
        )
        pairs = stored(small.distinct(), job)
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == mark:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("root"))
        mark = now
