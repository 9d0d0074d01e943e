"""Exact nearest vectors by inner product, searched with a pair of cover trees.

Vectors and queries are dealt to a grid of blocks.  In each block both sides are indexed by a cover tree,
and pairs of nodes are visited together: no vector below a node can score more with a query below another
than the centres' product plus what the covering radii add.  A pair is dropped when that bound is under
the worst k-th score that the query group has so far.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polycast.session import read_table

SCALE = 256
K = 5
QUERY_EVERY = 50
#: Vectors and queries in a block, about.
BLOCK_VECTORS, BLOCK_QUERIES = 4096, 1024
#: Nodes of up to this many points are compared point by point.  So are nodes whose first ``TRIED`` centres cover
#: fewer than ``LEAST`` points each: in many dimensions vectors may lie too evenly for a tree to tell them apart.
LEAF, TRIED, LEAST = 32, 16, 4


class Node:
    """Points of a cover tree within ``radius`` of ``centre``."""

    __slots__ = ("points", "centre", "radius", "length", "children")

    def __init__(self, vectors: np.ndarray, points: np.ndarray) -> None:
        self.points = points
        self.centre = vectors[points[0]]
        self.radius = float(np.sqrt(((vectors[points] - self.centre) ** 2).sum(axis=1).max()))
        self.length = float(np.sqrt((self.centre**2).sum()))
        self.children: list[Node] = []


def cover_tree(vectors: np.ndarray) -> Node:
    """Each level halves the covering radius; a level's centres lie further apart than that radius."""
    root = Node(vectors, np.arange(len(vectors)))
    open_nodes = [root]
    while open_nodes:
        node = open_nodes.pop()
        if len(node.points) <= LEAF or node.radius == 0:
            continue
        left, within, covers = node.points, (node.radius / 2) ** 2, []
        while len(left):
            near = ((vectors[left] - vectors[left[0]]) ** 2).sum(axis=1) <= within
            covers.append(left[near])
            left = left[~near]
            if len(covers) % TRIED == 0 and len(node.points) - len(left) < LEAST * len(covers):
                break
        else:
            node.children = [Node(vectors, points) for points in covers]
            open_nodes += node.children
    return root


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[list[tuple[int, int]]]:
    """Each query's k best (score, -id) in ``vectors``, its own id left out."""
    best: list[list[tuple[int, int]]] = [[] for _ in queries]
    worst = np.full(len(queries), -math.inf)

    def compare(group: Node, node: Node) -> None:
        scores, own = queries[group.points] @ vectors[node.points].T, ids[node.points]
        for q, row in zip(group.points.tolist(), scores):
            row[own == query_ids[q]] = -math.inf
            least = max(worst[q], np.partition(row, -k)[-k] if len(row) > k else -math.inf)
            at = np.flatnonzero((row >= least) & (row > -math.inf))
            if len(at) > k:
                at = at[np.lexsort((own[at], -row[at]))[:k]]
            found = best[q] + [(int(s), -i) for s, i in zip(row[at].tolist(), own[at].tolist())]
            best[q] = sorted(found, reverse=True)[:k]
            if len(best[q]) == k:
                worst[q] = best[q][-1][0]

    def bound(group: Node, node: Node) -> float:
        return float(group.centre @ node.centre) + group.radius * node.length + node.radius * (group.length + group.radius)

    if not len(queries) or not len(vectors):
        return best
    top = (cover_tree(queries), cover_tree(vectors))
    pairs, order = [(-bound(*top), 0, *top)], 0
    while pairs:
        most, _, group, node = heapq.heappop(pairs)
        if -most < worst[group.points].min() - 1e-6 * abs(most):
            continue
        if not group.children and not node.children:
            compare(group, node)
            continue
        split_query = group.children and (not node.children or group.radius > node.radius)
        split = [(g, node) for g in group.children] if split_query else [(group, n) for n in node.children]
        for g, n in split:
            order += 1
            heapq.heappush(pairs, (-bound(g, n), order, g, n))
    return best


def _search_block(key: tuple, table: pa.Table, k: int) -> pa.Table:
    table = table.combine_chunks()
    is_query = table.column("is_query").to_numpy(zero_copy_only=False)
    ids = table.column("vec_id").to_numpy()
    values = table.column("vector").combine_chunks()
    vectors = values.flatten().to_numpy().astype(float).reshape(len(ids), -1) if len(ids) else np.zeros((0, 0))
    found = search(vectors[is_query], ids[is_query], vectors[~is_query], ids[~is_query], k)
    rows = [(q, -i, s) for q, own in zip(ids[is_query].tolist(), found) for s, i in own]
    columns = zip(*rows) if rows else ((), (), ())
    return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])


def nearest(queries: DataFrame, vectors: DataFrame, k: int = K) -> DataFrame:
    """The k vectors with the highest inner product for every query: query_id, rank, vec_id, score.

    Both sides have vec_id and vector, an array of integers.  Vectors are compared with those of their own length
    only, and empty ones not at all.  Ties go to the smaller
    vec_id; a query's own vec_id is never among its results.  Rows that repeat an id and vector count
    once.  Without queries or vectors there are no rows.  Every block holds a bounded number of rows,
    and a vector travels once for each block of queries.
    """
    n_vectors, n_queries = vectors.count(), queries.count()
    across, down = max(1, math.ceil(n_vectors / BLOCK_VECTORS)), max(1, math.ceil(n_queries / BLOCK_QUERIES))

    def dealt(side: DataFrame, is_query: bool) -> DataFrame:
        own, others = (down, across) if is_query else (across, down)
        mine = F.pmod(F.xxhash64("vec_id"), F.lit(own)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        row, column = (mine, every) if is_query else (every, mine)
        return side.where(F.size("vector") > 0).select("vec_id", "vector").distinct().select(
            "vec_id", "vector", F.lit(is_query).alias("is_query"), row.alias("row"), column.alias("column"))

    blocks = dealt(queries, True).unionByName(dealt(vectors, False)).groupBy("row", "column", F.size("vector"))
    found = blocks.applyInArrow(lambda key, table: _search_block(key, table, k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.distinct().select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def quantised(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id and floor(scale * x) of every component; vectors that are null or hold null, NaN or infinity are left out."""
    def usable(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    finite = embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.forall("embedding", usable))
    return finite.select(F.col("vec_id").cast("long").alias("vec_id"),
                         F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest rows of the ``embeddings`` table for every fiftieth of its rows."""
    vectors = quantised(read_table(spark, data_dir, "embeddings"))
    return nearest(vectors.where(F.col("vec_id") % QUERY_EVERY == 0), vectors)
