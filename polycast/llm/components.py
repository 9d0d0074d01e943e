"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polycast.session import materialize


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node in ``links`` (a, b): node, component.

    Alternates two steps that keep components as they are and pull links towards small nodes: every node
    passes its larger neighbours, then its smaller ones, to the smallest neighbour.  After a number of
    steps that grows with the logarithm of the graph's size, all nodes link to their smallest one.
    Minima are combined before the shuffle, so a node with very many links costs no single task much.
    Nodes without a link to another node are left out.
    """
    def tidy(pairs: DataFrame) -> DataFrame:
        return pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    now = materialize(tidy(links), "links")
    seen = state(now)
    while seen[0]:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = tidy(both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        smallest = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(smallest, "a")
        pairs = smaller.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            smallest.select("a", F.col("least").alias("b")))
        now = materialize(tidy(pairs), "links")
        before, seen = seen, state(now)
        if seen == before:
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


class Sets:
    """Disjoint sets of the numbers below ``n``, each led by its smallest."""

    def __init__(self, n: int) -> None:
        self.parent = list(range(n))

    def lead(self, i: int) -> int:
        parent = self.parent
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.lead(i), self.lead(j)
        if i != j:
            self.parent[max(i, j)] = min(i, j)
