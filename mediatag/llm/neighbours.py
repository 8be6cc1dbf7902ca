"""Approximate nearest neighbours by counting collisions in query-centred windows.

Every vector is projected on a number of random lines, and the values on each
line are kept in a sorted array. A query opens a window around its own value on
each line and widens all windows step by step (virtual rehashing). Vectors that
fall into the windows of enough lines are close with high probability; their
true distance is computed, and the search ends when the nearest found so far
are closer than what the windows may still have missed.

The arrays are built for blocks of vectors, each searched by one task for one
block of queries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINES = 32
# Share of the lines on which a vector must lie in the window to be verified.
COLLISION_SHARE = 0.7
GROWTH = 1.3
# The search ends when the windows are this much wider than the k-th distance:
# a vector at that distance then lies in 79% of them on average.
MARGIN = 1.25
VECTORS_PER_BLOCK = 20_000
QUERIES_PER_BLOCK = 20_000


class SortedLines:
    """Sorted projections of one block of vectors, one line after the other."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors, self.squares = ids, vectors, (vectors ** 2).sum(axis=1)
        random = np.random.default_rng(vectors.shape[1])
        self.axes = random.standard_normal((vectors.shape[1], LINES))
        values = (vectors @ self.axes).T
        order = np.argsort(values, axis=1, kind="stable")
        self.order = order.ravel()
        # Lines are moved apart, so that one search finds a place on each of them.
        self.reach = 2 * float(np.abs(values).max()) + 1
        self.steps = 4 * self.reach * np.arange(LINES)
        self.values = (np.take_along_axis(values, order, axis=1) + self.steps[:, None]).ravel()

    def nearest(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest vectors that do not have ``query_id``."""
        rows, own = len(self.ids), self.ids == query_id
        wanted = min(k, rows - int(own.sum()))
        if not wanted:
            return self.ids[:0], np.zeros(0)
        centre = np.clip(query @ self.axes, -self.reach, self.reach) + self.steps
        low = high = np.searchsorted(self.values, centre)
        collisions, distance = np.zeros(rows, np.int64), np.full(rows, np.inf)
        unseen = ~own
        # Start with windows that hold about an eighth of the block.
        beside = np.clip(low + rows // 16 + 1, 0, len(self.values) - 1)
        width = float(np.median(np.abs(self.values[beside] - centre))) or self.reach / rows
        while True:
            left = np.searchsorted(self.values, np.maximum(centre - width, self.steps - self.reach))
            right = np.searchsorted(self.values, np.minimum(centre + width, self.steps + self.reach),
                                    "right")
            left, right = np.minimum(left, low), np.maximum(right, high)
            fresh = [self.order[a:b] for a, b in zip(left.tolist(), low.tolist(), strict=True)]
            fresh += [self.order[a:b] for a, b in zip(high.tolist(), right.tolist(), strict=True)]
            low, high = left, right
            collisions += np.bincount(np.concatenate(fresh), minlength=rows)
            found = np.flatnonzero((collisions >= COLLISION_SHARE * LINES) & unseen)
            unseen[found] = False
            distance[found] = self.squares[found] - 2 * (self.vectors[found] @ query) + query @ query
            farthest = np.sqrt(max(0.0, np.partition(distance, wanted - 1)[wanted - 1]))
            if MARGIN * farthest <= width or not unseen.any():
                break
            width *= GROWTH
        # Squares taken apart are off in their last digits: take a few more and measure those.
        near = np.argpartition(distance, min(wanted, rows - 1))
        limit = distance[near[:wanted]].max() + 1e-9 * (query @ query)
        near = np.flatnonzero(distance <= limit)
        exact = np.sqrt(((self.vectors[near] - query) ** 2).sum(axis=1))
        first = np.lexsort((self.ids[near], exact))[:k]
        return self.ids[near[first]], exact[first]


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` without vectors that are NULL, zero or hold a NULL, NaN or infinity."""
    infinity = F.lit(float("inf"))
    return vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != infinity))
        & F.exists("vector", lambda x: x != 0))


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table["vector"].combine_chunks().flatten().to_numpy()
    return flat.reshape(len(table), -1)


def _search(vectors: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    ids, near, scores = [], [], []
    if len(vectors) and len(queries):
        index = SortedLines(vectors["vec_id"].to_numpy(), _matrix(vectors))
        for query_id, query in zip(queries["vec_id"].to_pylist(), _matrix(queries), strict=True):
            found, distance = index.nearest(query_id, query, k)
            ids.append(np.full(len(found), query_id))
            near.append(found)
            scores.append(distance)
    columns = [np.concatenate(part) if part else np.zeros(0, kind) for part, kind in
               ((ids, np.int64), (near, np.int64), (scores, np.float64))]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest of ``vectors`` to each of ``queries`` (both ``vec_id, embedding``).

    Returns ``query_id, rank`` (from 1), ``vec_id, score``: the Euclidean
    distance in double precision, ties to the smaller id. A query does not find
    vectors of its own id. Vectors that are NULL, zero or not finite take no
    part, and only vectors of equal length are compared. All vectors are
    searched; about 95% of the true neighbours are found.
    """
    vectors, queries = usable(vectors), usable(queries).distinct()
    blocks = max(1, round(vectors.count() / VECTORS_PER_BLOCK))
    query_blocks = max(1, round(queries.count() / QUERIES_PER_BLOCK))
    keys = ["length", "block", "query_block"]
    length = F.size("vector").alias("length")

    def dealt(rows: DataFrame, own: str, count: int, other: str, copies: int) -> DataFrame:
        """Rows in blocks by id, with a copy for each block of the other side."""
        return rows.select("vec_id", "vector", length, F.pmod(
            F.xxhash64("vec_id"), F.lit(count)).cast("int").alias(own), F.explode(
            F.sequence(F.lit(0), F.lit(copies - 1))).alias(other))

    found = dealt(vectors, "block", blocks, "query_block", query_blocks).groupBy(*keys).cogroup(
        dealt(queries, "query_block", query_blocks, "block", blocks).groupBy(*keys)).applyInArrow(
        lambda left, right: _search(left, right, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
