"""Nearest neighbours by Euclidean distance, with a vantage-point tree per shard.

Rows are dealt into shards of bounded size. A task builds the tree of one shard
and walks it with a block of queries at once; the triangle inequality rules out
branches that cannot hold a nearer vector. The nearest of all shards are merged
by rank."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 2048
QUERY_ROWS = 1024
LEAF_ROWS = 64
SLACK = 1e-9


class VantageTree:
    """A binary tree over ``vectors``: each node splits its rows at the median
    distance from a vantage point and keeps the range of distances on each side."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int = 3):
        self.ids, self.vectors = ids, vectors
        self.random = np.random.default_rng(seed)
        self.root = self._build(np.argsort(ids, kind="stable"))

    def _build(self, rows: np.ndarray):
        if len(rows) <= LEAF_ROWS:
            return rows
        point = self.vectors[rows[self.random.integers(len(rows))]]
        apart = distances(self.vectors[rows], point)
        order = np.argsort(apart, kind="stable")
        sides = []
        for part in np.array_split(order, 2):
            sides.append((apart[part[0]], apart[part[-1]], self._build(np.sort(rows[part]))))
        return point, sides

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """(ids, distances), both (queries, k), nearest first and ties to the
        smaller id; missing ones are at infinite distance. A branch is left out
        where ``factor`` times its smallest possible distance exceeds the k-th
        best so far: 1 is exact, a larger factor is faster and may miss some."""
        best = np.full((len(queries), k), np.inf)
        found = np.full((len(queries), k), np.iinfo(np.int64).max)
        todo = [(self.root, np.arange(len(queries)), np.zeros(len(queries)))]
        while todo:
            node, who, bound = todo.pop()
            live = bound * factor <= best[who, -1] * (1 + SLACK) + SLACK
            who = who[live]
            if not len(who):
                continue
            if isinstance(node, np.ndarray):
                apart = np.stack([distances(self.vectors[node], q) for q in queries[who]])
                ids = np.broadcast_to(self.ids[node], apart.shape)
                apart[ids == own[who, None]] = np.inf
                d, i = np.concatenate([best[who], apart], 1), np.concatenate([found[who], ids], 1)
                order = np.lexsort((i, d))[:, :k]
                best[who], found[who] = np.take_along_axis(d, order, 1), np.take_along_axis(i, order, 1)
                continue
            point, sides = node
            away = distances(queries[who], point)
            bounds = [np.maximum(np.maximum(away - high, low - away), 0) for low, high, _ in sides]
            near = bounds[0] <= bounds[1]
            # the nearer side is walked first, so that it tightens the other side's test
            for first in (True, False):
                for side in (0, 1):
                    pick = near == ((side == 0) != first)
                    if pick.any():
                        todo.append((sides[side][2], who[pick], bounds[side][pick]))
        return found, best


def distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors - point).sum(-1))


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is not null, not empty, not all zero and wholly finite, in double precision."""
    v = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"))
    odd = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return v.where(F.col("vec_id").isNotNull() & (F.size("v") > 0) & ~odd & F.exists("v", lambda x: x != 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, factor: float = 1.0) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``queries`` the ``k``
    nearest rows of ``vectors`` but itself, both (vec_id, embedding). ``score`` is
    the Euclidean distance in double precision, ties go to the smaller vec_id,
    and a query with fewer candidates returns them all. Vectors that are null,
    empty, zero or hold null or non-finite components take no part; vectors of
    another length than the query's are no candidates. ``factor`` relaxes the
    tree's pruning, see :meth:`VantageTree.search`; 1 is exact."""
    rows, asked = usable(vectors), usable(queries)
    n, m = rows.count(), asked.count()
    shards, blocks = max(1, -(-n // SHARD_ROWS)), max(1, -(-m // QUERY_ROWS))
    deal = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    spread = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    left = rows.withColumn("shard", deal(shards)).withColumn("block", spread(blocks))
    right = asked.withColumn("block", deal(blocks)).withColumn("shard", spread(shards))
    keys = ["shard", "block", "width"]

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        tree = VantageTree(rows["vec_id"].to_numpy(), np.stack(rows["v"].to_numpy()))
        own = asked["vec_id"].to_numpy()
        ids, apart = tree.search(np.stack(asked["v"].to_numpy()), own, k, factor)
        there = np.isfinite(apart)
        return pd.DataFrame({"query_id": np.repeat(own, there.sum(1)), "vec_id": ids[there], "score": apart[there]})

    near = left.withColumn("width", F.size("v")).groupBy(*keys).cogroup(
        right.withColumn("width", F.size("v")).groupBy(*keys)).applyInPandas(
        search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
