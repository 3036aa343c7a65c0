"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.llm.common import cut, prepare


class UnionFind:
    """Disjoint sets over ``0 .. n-1``; the smallest member is the root."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def find(self, x: int) -> int:
        parent = self.parent
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(self, x: int, y: int) -> bool:
        x, y = self.find(x), self.find(y)
        self.parent[max(x, y)] = min(x, y)
        return x != y


def _forest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace the links of each batch by one link from every node to its root."""
    for batch in batches:
        links = batch[["u", "v"]].to_numpy()
        nodes, at = np.unique(links, return_inverse=True)
        sets = UnionFind(len(nodes))
        for x, y in at.reshape(-1, 2).tolist():
            sets.union(x, y)
        roots = nodes[[sets.find(x) for x in range(len(nodes))]]
        moved = nodes != roots
        yield pd.DataFrame({"u": nodes[moved], "v": roots[moved]})


def components(links: DataFrame) -> DataFrame:
    """The component of every node of ``links`` (two long columns, one row per link).

    Returns ``node`` and ``root``, the smallest node of its component; nodes
    without links, and links to null or to themselves, are absent. Each task
    first joins its own links by union-find. Then every node hands its larger
    neighbours, and after that its smaller ones, to its smallest neighbour,
    until only links to roots are left; that takes a number of rounds in the
    order of the logarithm of the longest path. No node's links are gathered
    in one task.
    """
    prepare(links.sparkSession)
    a, b = links.columns
    edges = cut(links.where(F.col(a) != F.col(b))
                .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                .mapInPandas(_forest, "u long, v long").distinct())
    before = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select("v", "v").distinct())
        before = now
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        larger = both.where("v > u").join(low, "u").select(
            F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(low, "u").where("v != m").select(F.col("v").alias("u"), "m")
        edges = cut(smaller.union(low).toDF("u", "v").distinct())
