"""Nearest vectors by inner product, through one vantage-point tree per shard.

An extra component gives all vectors of a shard one length; the largest inner product is then the
smallest distance, so the triangle inequality holds.  Each node keeps the distances at which its two
halves lie from its vantage point.  A half is skipped if it lies further from the query than the
nearest vectors found so far; ``factor`` multiplies that distance.  With a factor of 1 only halves
without a result are skipped and the search is exact; a higher one skips more.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ledgerlens.llm.vector_blocks import first_of_each, matrix, packed, paired, whole

#: Vectors in a shard, queries searched together, and vectors in a leaf.
SHARD, QUERIES, LEAF = 8192, 1024, 256

#: How much further away than it is a half counts.
FACTOR = 2.0

#: Rounding allowed for, as a share of the lengths involved.
ROUNDING = 1e-7


def lifted(points: np.ndarray) -> np.ndarray:
    """The points with one more component, which makes them all as long as the longest."""
    lengths = (points * points).sum(axis=1)
    return np.column_stack((points, np.sqrt(np.maximum(lengths.max(initial=0) - lengths, 0))))


def halves(low: int, high: int) -> int:
    """A node's vantage point stands first; the nearer half follows, and from here the farther one."""
    return (low + 1 + high) // 2


def grow(points: np.ndarray, leaf: int = LEAF) -> tuple[np.ndarray, np.ndarray]:
    """The order in which a tree keeps its points, and at each vantage point its distances to both halves."""
    order, bounds = np.arange(len(points)), np.zeros((len(points), 4))
    open_nodes = [(0, len(points))]
    while open_nodes:
        low, high = open_nodes.pop()
        if high - low <= leaf:
            continue
        own = points[order[low:high]]
        far = low + int(((own - own.mean(axis=0)) ** 2).sum(axis=1).argmax())
        order[[low, far]] = order[[far, low]]
        away = np.sqrt(((points[order[low + 1 : high]] - points[order[low]]) ** 2).sum(axis=1))
        by_distance = np.argsort(away, kind="stable")
        order[low + 1 : high], away = order[low + 1 : high][by_distance], away[by_distance]
        middle = halves(low, high)
        bounds[low] = away[0], away[middle - low - 2], away[middle - low - 1], away[-1]
        open_nodes += [(low + 1, middle), (middle, high)]
    return order, bounds


class Nearest:
    """Searches a tree for several queries at once and keeps the best ``k`` of each."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, bounds: np.ndarray, queries: np.ndarray, keys: np.ndarray, k: int, factor: float, leaf: int = LEAF):
        self.points, self.ids, self.bounds, self.queries, self.keys = points, ids, bounds, queries, keys
        self.k, self.factor, self.leaf = k, factor, leaf
        self.lifted = lifted(points)
        self.reach = float((self.lifted[:1] ** 2).sum())
        self.lengths = (queries * queries).sum(axis=1)
        self.slack = ROUNDING * (np.sqrt(self.lengths) + np.sqrt(self.reach))
        self.least = np.full(len(queries), -np.inf)
        self.who, self.near, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        #: Pairs of a query and a vector that were compared.
        self.compared = 0

    def _away(self, who: np.ndarray, place: int) -> np.ndarray:
        """Distances of queries, whose extra component is 0, to a vantage point."""
        return np.sqrt(np.maximum(self.lengths[who] + self.reach - 2 * (self.queries[who] @ self.points[place]), 0))

    def _compare(self, who: np.ndarray, low: int, high: int) -> None:
        self.compared += len(who) * (high - low)
        rough = self.queries[who] @ self.points[low:high].T
        rough[self.keys[who][:, None] == self.ids[low:high]] = -np.inf
        least = self.least[who]
        if high - low > self.k:
            least = np.maximum(least, np.partition(rough, high - low - self.k, axis=1)[:, high - low - self.k])
        close = ROUNDING**1.5 * np.sqrt(self.lengths[who] * self.reach)
        row, column = np.nonzero((rough >= (least - close)[:, None]) & (rough > -np.inf))
        # The fast product rounds by place; equal vectors must get equal scores.
        exact = (self.queries[who[row]] * self.points[low + column]).sum(axis=1)
        self.who, self.near, self.score = (np.concatenate(x) for x in ((self.who, who[row]), (self.near, low + column), (self.score, exact)))
        best = first_of_each(self.who, self.score, self.ids[self.near], self.k)
        self.who, self.near, self.score = self.who[best], self.near[best], self.score[best]
        last = np.flatnonzero(np.bincount(self.who, minlength=len(self.queries)) == self.k)
        self.least[last] = self.score[np.searchsorted(self.who, last, "right") - 1]

    def _may_hold(self, who: np.ndarray, away: np.ndarray, nearest: float, farthest: float) -> np.ndarray:
        """Which queries could have a better neighbour at such distances from the vantage point."""
        gap = np.maximum(np.maximum(nearest - away, away - farthest), 0)
        radius = np.sqrt(np.maximum(self.lengths[who] + self.reach - 2 * self.least[who], 0))
        return self.factor * np.maximum(gap - self.slack[who], 0) <= radius + self.slack[who]

    def _own_leaf(self) -> None:
        """Each query's first neighbours: those in the leaf that it would be stored in."""
        open_nodes = [(0, len(self.points), np.arange(len(self.queries)))]
        while open_nodes:
            low, high, who = open_nodes.pop()
            if not len(who):
                continue
            if high - low <= self.leaf:
                self._compare(who, low, high)
                self.first[who] = low
                continue
            middle, closer = halves(low, high), self._away(who, low) <= self.bounds[low, 1:3].mean()
            open_nodes += [(low + 1, middle, who[closer]), (middle, high, who[~closer])]

    def search(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Queries by place, and the ids and scores of their nearest vectors."""
        self.first = np.full(len(self.queries), -1)
        self._own_leaf()
        open_nodes = [(0, len(self.points), np.arange(len(self.queries)))]
        while open_nodes:
            low, high, who = open_nodes.pop()
            if high - low <= self.leaf:
                who = who[self.first[who] != low]
                if len(who) and high > low:
                    self._compare(who, low, high)
                continue
            self._compare(who, low, low + 1)
            away, middle, bounds = self._away(who, low), halves(low, high), self.bounds[low]
            for a, b, (nearest, farthest) in ((low + 1, middle, bounds[:2]), (middle, high, bounds[2:])):
                inside = who[self._may_hold(who, away, nearest, farthest)]
                if len(inside):
                    open_nodes.append((a, b, inside))
        return self.who, self.ids[self.near], self.score


def nearest_vectors(vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 20, factor: float = FACTOR) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``key`` and ``score`` of the ``k`` vectors nearest to each query.

    Nearest is the largest inner product, in double precision; ties go to the smaller key.  ``vectors``
    and ``queries`` have a whole-number ``key`` and a ``vector`` of one length; other columns don't count.
    Rows without a key, and vectors that are null, empty, zero or hold a null or non-finite component,
    take no part.  A query isn't compared with rows that have its key.  Repeated rows are vectors of their
    own; a key that queries repeat is searched once, with its least vector.  Fewer vectors than ``k``
    are all returned, and empty tables give no rows.
    """
    taking_part = lambda rows: rows.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")).where(
        F.col("id").isNotNull() & whole("vector") & F.exists("vector", lambda x: x != 0)
    )

    def shard(table: pa.Table) -> pa.Table:
        order, bounds = grow(lifted(matrix(table["vector"])))
        return table.take(pa.array(order)).append_column("bounds", pa.array(bounds.tolist(), pa.list_(pa.float64())))

    def search(asking: pa.Table, stored: pa.Table) -> pa.RecordBatch:
        ids, keys = stored["id"].to_numpy(), asking["id"].to_numpy()
        who, found, score = Nearest(matrix(stored["vector"]), ids, matrix(stored["bounds"]), matrix(asking["vector"]), keys, k, factor).search()
        return pa.RecordBatch.from_pydict({"query_id": pa.array(keys[who]), "id": pa.array(found), "score": pa.array(score)})

    trees, shards = packed(taking_part(vectors), SHARD, shard)
    asking, _ = packed(taking_part(queries).groupBy("id").agg(F.min("vector").alias("vector")), QUERIES)
    found = paired(asking, trees, shards, search, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")


def nearest_vector_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
