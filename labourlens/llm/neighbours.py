"""Approximate nearest neighbours with vantage-point trees.

Vectors are dealt to shards and each shard has a tree: a node splits its
vectors in half by their distance to one of them.  The triangle inequality
bounds how near a half can come to a query; a half is skipped if that bound
exceeds the distance of the worst neighbour so far times a factor.  Factor 1
skips nothing that matters; a smaller one skips more.  The largest inner
product becomes the smallest distance by one more component that gives all
vectors the same length.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LEAF = 128


@dataclass
class _Node:
    """A leaf with rows, or a vantage point with its halves and their range of distances."""

    rows: np.ndarray | None = None
    vantage: int = 0
    halves: tuple[tuple[float, float, _Node], ...] = ()


def build_tree(points: np.ndarray, rows: np.ndarray, rng: np.random.Generator) -> _Node:
    if len(rows) <= _LEAF:
        return _Node(rows=rows)
    vantage = int(rows[rng.integers(len(rows))])
    away = np.linalg.norm(points[rows] - points[vantage], axis=1)
    order = np.argsort(away, kind="stable")
    middle = len(rows) // 2
    halves = tuple(
        (float(away[part[0]]), float(away[part[-1]]), build_tree(points, rows[part], rng)) for part in (order[:middle], order[middle:])
    )
    return _Node(vantage=vantage, halves=halves)


class Search:
    """The ``k`` best rows for each query while a tree is walked for all of them together."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int, factor: float, longest: float):
        self.vectors, self.ids, self.queries, self.query_ids = vectors, ids, queries, query_ids
        self.k, self.factor = k, factor
        self.squares = longest**2 + (queries**2).sum(axis=1)
        self.score = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        lift = np.sqrt(np.maximum(0, longest**2 - (vectors**2).sum(axis=1)))
        self.tree = build_tree(np.column_stack([vectors, lift]), np.arange(len(ids)), np.random.default_rng(len(ids)))
        self._visit(self.tree, np.arange(len(queries)))

    def _distance(self, queries: np.ndarray, products: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0, self.squares[queries] - 2 * products))

    def _visit(self, node: _Node, queries: np.ndarray) -> None:
        if not len(queries):
            return
        if node.rows is not None:
            return self._compare(node.rows, queries)
        away = self._distance(queries, self.queries[queries] @ self.vectors[node.vantage])
        near_first = away <= node.halves[1][0]
        for side in (0, 1):  # first each query's own half, then the other if it can be near enough
            for half, own in ((0, near_first), (1, ~near_first)):
                low, high, child = node.halves[half if side == 0 else 1 - half]
                bound = np.maximum(low - away[own], away[own] - high)
                mine = queries[own]
                worst = self._distance(mine, self.score[mine, -1])
                self._visit(child, mine[(bound <= self.factor * worst + 1e-9)])

    def _compare(self, rows: np.ndarray, queries: np.ndarray) -> None:
        scores = self.queries[queries] @ self.vectors[rows].T
        ids = np.broadcast_to(self.ids[rows], scores.shape)
        scores[ids == self.query_ids[queries][:, None]] = -np.inf
        scores = np.concatenate([self.score[queries], scores], axis=1)
        ids = np.where(np.isfinite(scores), np.concatenate([self.found[queries], ids], axis=1), np.iinfo(np.int64).max)
        order = np.lexsort((ids, -scores), axis=1)[:, : self.k]
        self.score[queries] = np.take_along_axis(scores, order, axis=1)
        self.found[queries] = np.take_along_axis(ids, order, axis=1)


def _usable(vector: Column) -> Column:
    """Neither null nor zero, and all components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    factor: float = 0.9,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    shard_rows: int = 20_000,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query row the ``k`` other rows with the largest inner product.

    ``factor`` 1 gives the exact result.  Ties go to the smaller id.  Vectors
    that are null, zero, or hold null or non-finite components take no part,
    and rows without an id neither.  Of equal vectors only the ``k + 1``
    smallest ids can be among the results, so the others aren't indexed.
    """
    usable = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("q"))
    usable = usable.where(_usable(F.col("v")) & F.col("vec_id").isNotNull())
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    rows, asked, longest = usable.agg(F.count("*"), F.count_if("q"), F.max(length)).first()
    shards, blocks = math.ceil((rows or 1) / shard_rows), math.ceil((asked or 1) / shard_rows)
    first = F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))
    indexed = usable.drop("q").distinct().withColumn("copy", first).where(F.col("copy") <= k + 1).drop("copy")
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    data = indexed.withColumn("shard", part(shards)).select("*", every(blocks).alias("block"))
    queries = usable.where("q").drop("q").distinct().withColumn("block", part(blocks)).select("*", every(shards).alias("shard"))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids = table.column("vec_id").to_numpy()
        values = table.column("v").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        order = np.argsort(ids, kind="stable")
        return ids[order], values.reshape(len(ids), -1)[order]

    def search(data: pa.Table, queries: pa.Table) -> pa.Table:
        if not data.num_rows or not queries.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        (ids, values), (query_ids, asked) = matrix(data), matrix(queries)
        done = Search(values, ids, asked, query_ids, k, factor, longest)
        real = np.isfinite(done.score)
        return pa.table({"query_id": np.repeat(query_ids, real.sum(axis=1)), "vec_id": done.found[real], "score": done.score[real]})

    found = (
        data.groupBy("shard", "block").cogroup(queries.groupBy("shard", "block")).applyInArrow(search, "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
