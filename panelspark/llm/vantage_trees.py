"""Nearest vectors by inner product, searched in one vantage-point tree for each shard of the vectors.

A further component brings all vectors of a shard to one norm; then the largest inner product is the
smallest distance, and distances obey the triangle inequality. A tree splits its vectors by their distance from a
vantage point, and a query leaves out a half that can't hold anything nearer than what it has
found. ``relax`` above one leaves out more halves and may miss neighbours; one is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.llm.graph import stored

#: Vectors in a tree, and queries that one task puts to it.
SHARD_VECTORS = 16_384
QUERIES_PER_TASK = 500_000
#: Vectors in a leaf, which are compared with all queries that reach it at once.
LEAF = 512
#: Distances from rounded products are exact to this much.
SLACK = 1e-7

FOUND = "query_id long, vec_id long, score double"


@dataclass
class Node:
    """A split: ``near`` lies within ``inner`` of the vantage point, ``far`` at ``outer`` or beyond."""

    vantage: np.ndarray
    inner: float
    outer: float
    near: Node | slice
    far: Node | slice


@dataclass
class Asked:
    """Some queries and what they have found: scores and ids, best first."""

    vectors: np.ndarray
    unit: np.ndarray
    norms: np.ndarray
    scores: np.ndarray
    ids: np.ndarray


class VantageTree:
    """The vectors of one shard; of equal vectors only the ``k`` smallest ids can be among the nearest and are kept."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        _, same = np.unique(vectors, axis=0, return_inverse=True)
        order = np.lexsort((ids, same.ravel()))
        group = same.ravel()[order]
        order = order[np.arange(len(order)) - np.searchsorted(group, group) < k]
        self.k, self.ids, self.vectors = k, ids[order], vectors[order]
        norms = np.linalg.norm(self.vectors, axis=1)
        self.radius = norms.max()
        last = np.sqrt(np.maximum(0, 1 - (norms / self.radius) ** 2))
        self.unit = np.column_stack((self.vectors / self.radius, last))
        self.order: list[np.ndarray] = []
        self.root = self._split(np.random.default_rng(len(order)).permutation(len(order)), 0)
        order = np.concatenate(self.order)  # leaves lie one after another
        self.ids, self.vectors, self.unit = self.ids[order], self.vectors[order], self.unit[order]

    def _split(self, rows: np.ndarray, first: int) -> Node | slice:
        if len(rows) <= LEAF:
            self.order.append(rows)
            return slice(first, first + len(rows))
        vantage = self.unit[rows[0]]
        away = distance(self.unit[rows] @ vantage)
        half = len(rows) // 2
        by_distance = np.argpartition(away, half)
        near, far = by_distance[:half], by_distance[half:]
        return Node(vantage, away[near].max(), away[far].min(), self._split(rows[near], first), self._split(rows[far], first + half))

    def nearest(self, vectors: np.ndarray, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the k nearest for each query, best first; -inf where there are fewer."""
        norms = np.linalg.norm(vectors, axis=1)
        n = len(vectors)
        asked = Asked(vectors, np.column_stack((vectors / norms[:, None], np.zeros(n))), norms, np.full((n, self.k), -np.inf), np.zeros((n, self.k), np.int64))
        self._visit(self.root, np.arange(n), asked, relax)
        return asked.scores, asked.ids

    def _visit(self, node: Node | slice, which: np.ndarray, asked: Asked, relax: float) -> None:
        if isinstance(node, slice):
            return self._compare(node, which, asked)
        away = distance(asked.unit[which] @ node.vantage)
        inside = away <= (node.inner + node.outer) / 2
        for own, first, second in ((inside, node.near, node.far), (~inside, node.far, node.near)):
            if own.any():
                self._visit(first, which[own], asked, relax)
                reach = distance(self._worst(which[own], asked)) / relax + SLACK
                there = away[own] - reach <= node.inner if second is node.near else away[own] + reach >= node.outer
                if there.any():
                    self._visit(second, which[own][there], asked, relax)

    def _worst(self, which: np.ndarray, asked: Asked) -> np.ndarray:
        """The cosine that a further vector must reach to be among a query's k nearest."""
        return np.maximum(asked.scores[which, -1] / (asked.norms[which] * self.radius), -1)

    def _compare(self, leaf: slice, which: np.ndarray, asked: Asked) -> None:
        cosine = asked.unit[which] @ self.unit[leaf].T
        at = max(0, cosine.shape[1] - self.k)
        least = np.maximum(self._worst(which, asked), np.partition(cosine, at, axis=1)[:, at]) - 1e-9
        row, column = np.nonzero(cosine >= least[:, None])
        column += leaf.start
        scores = (asked.vectors[which[row]] * self.vectors[column]).sum(1)  # equal vectors get equal scores
        row = np.concatenate((np.repeat(np.arange(len(which)), self.k), row))
        scores = np.concatenate((asked.scores[which].ravel(), scores))
        ids = np.concatenate((asked.ids[which].ravel(), self.ids[column]))
        order = np.lexsort((ids, -scores, row))
        begin = np.searchsorted(row[order], np.arange(len(which)))
        best = order[begin[:, None] + np.arange(self.k)]
        asked.scores[which], asked.ids[which] = scores[best], ids[best]


def distance(cosine: np.ndarray) -> np.ndarray:
    """Distance of two points of norm one."""
    return np.sqrt(np.maximum(0, 2 - 2 * cosine))


def usable(vector: Column) -> Column:
    """True for vectors with finite components that aren't all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, asked: Column, k: int = 20, relax: float = 1.0) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each vector where ``asked`` holds, itself left out.

    ``vectors`` has ``vec_id`` and ``embedding``; ``asked`` is a condition on ``vec_id``. Returned are query_id,
    rank (from 1, ties to the smaller vec_id), vec_id and score. NULL, empty and zero vectors and those with
    NULL or non-finite components take no part, nor do rows without an id; only vectors of equal length
    are compared. Of several rows with one id the greatest vector counts. Other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    rows = stored(rows.groupBy("vec_id").agg(F.max("vector").alias("vector")), "vectors")
    queries = rows.where(asked)
    shards, blocks = -(-rows.count() // SHARD_VECTORS), -(-queries.count() // QUERIES_PER_TASK)
    if not shards or not blocks:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    size, key = F.size("vector").alias("size"), F.xxhash64("vec_id")
    held = rows.select(size, F.pmod(key, F.lit(shards)).cast("int").alias("shard"), every(blocks).alias("block"), F.lit(False).alias("asked"), "vec_id", "vector")
    put = queries.select(size, every(shards).alias("shard"), F.pmod(key, F.lit(blocks)).cast("int").alias("block"), F.lit(True).alias("asked"), "vec_id", "vector")
    tasks = held.union(put).repartition(shards * blocks, "shard", "block").sortWithinPartitions("size", "shard", "block", "asked")
    found = tasks.mapInArrow(partial(_search, k=k, relax=relax), FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(batches: Iterator[pa.RecordBatch], k: int, relax: float) -> Iterator[pa.RecordBatch]:
    """Build a tree from the vectors of each shard, which come first, and put its queries to it batch by batch."""
    here, ids, vectors, tree = None, [], [], None
    for batch in batches:
        keys = np.column_stack([np.asarray(batch.column(i), np.int64) for i in range(3)] + [batch.column(3).to_numpy(zero_copy_only=False).astype(np.int64)])
        edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if a == b:
                continue
            *place, asked = keys[a].tolist()
            if place != here:
                here, ids, vectors, tree = place, [], [], None
            part = batch.slice(a, b - a)
            own, points = np.asarray(part.column(4)), np.asarray(part.column(5).flatten()).reshape(b - a, -1)
            if not asked:
                ids.append(own)
                vectors.append(points)
            elif ids:
                if tree is None:
                    tree = VantageTree(np.concatenate(ids), np.concatenate(vectors), k + 1)  # one may be the query itself
                scores, found = tree.nearest(points, relax)
                query = np.repeat(own, k + 1)
                keep = np.isfinite(scores.ravel()) & (found.ravel() != query)
                yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (query, found.ravel(), scores.ravel())], ["query_id", "vec_id", "score"])
