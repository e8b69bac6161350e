"""Nearest neighbours by largest inner product, with vantage-point trees.

The table is dealt out over shards and each shard gets a tree: a node splits its points at
the median distance from a vantage point.  A branch is skipped if, by the triangle inequality,
it can't hold anything nearer than what a query has found.  ``reach`` scales the distance in
that test: below one more is skipped and neighbours can be missed; one gives exact results.

An inner product is turned into a distance by one more coordinate that gives all of a shard's
points the same length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_LEAF = 512
_SHARD, _BLOCK = 1 << 14, 1 << 12  # points of a tree, queries searched together
_SPARE = 8  # found beyond k, so that rounding can't decide at the edge
_ROUNDING = 1e-12  # scores that differ by less, relative to the vectors' lengths, may be equal


class VantageTree:
    def __init__(self, points: np.ndarray):
        """``points``: one row of doubles per point."""
        self.points = points
        squares = np.einsum("ij,ij->i", points, points)
        self.square = squares.max()
        self.space = np.column_stack([points, np.sqrt(np.maximum(self.square - squares, 0))])
        self.root = self._split(np.arange(len(points)))

    def _split(self, rows: np.ndarray):
        if len(rows) <= _LEAF:
            return rows
        vantage = self.space[rows[0]]
        distance = np.linalg.norm(self.space[rows] - vantage, axis=1)
        radius = np.median(distance)
        near = distance < radius
        if not near.any():
            return rows
        return vantage, radius, self._split(rows[near]), self._split(rows[~near])

    def search(self, queries: np.ndarray, k: int, reach: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """For each query the rows with the k largest inner products, and these; missing ones are -1 and -inf.

        Ties go to the earlier row.
        """
        self.queries = np.column_stack([queries, np.zeros(len(queries))])
        self.lengths = np.einsum("ij,ij->i", queries, queries)
        self.slack = _ROUNDING * np.sqrt(self.lengths * self.square)
        self.found = np.full((len(queries), k), -1)
        self.scores = np.full((len(queries), k), -np.inf)
        self.reach = reach
        self._visit(self.root, np.arange(len(queries)))
        return self.found, self.scores

    def _visit(self, node, who: np.ndarray) -> None:
        if not len(who):
            return
        if isinstance(node, np.ndarray):
            scores = np.hstack([self.scores[who], self.queries[who, :-1] @ self.points[node].T])
            rows = np.hstack([self.found[who], np.broadcast_to(node, (len(who), len(node)))])
            k = self.found.shape[1]
            best = np.argpartition(-scores, k - 1, axis=1)[:, :k]
            edge = np.take_along_axis(scores, best, 1).min(axis=1) - self.slack[who]
            for i in np.flatnonzero(np.isfinite(edge) & ((scores >= edge[:, None]).sum(axis=1) > k)):
                tied = np.flatnonzero(scores[i] >= edge[i])
                exact = (self.queries[who[i], :-1] * self.points[rows[i, tied]]).sum(axis=1)
                best[i] = tied[np.lexsort((rows[i, tied], -exact))[:k]]
            self.scores[who], self.found[who] = np.take_along_axis(scores, best, 1), np.take_along_axis(rows, best, 1)
            return
        vantage, radius, near, far = node
        distance = np.linalg.norm(self.queries[who] - vantage, axis=1)
        inside = distance < radius
        self._visit(near, who[inside])
        self._visit(far, who[~inside])
        least = self.scores[who].min(axis=1) - self.slack[who]
        worst = np.sqrt(np.maximum(self.lengths[who] + self.square - 2 * least, 0)) * self.reach
        self._visit(far, who[inside & (distance + worst >= radius)])
        self._visit(near, who[~inside & (distance - worst <= radius)])


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(flat), -1)


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, reach: float = 1.0, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Each query's k nearest vectors other than its own row: query_id, rank (from 1), the key and the score.

    Ties go to the smaller key.  Vectors that are null, empty or all zero, or that hold null or
    non-finite components, take no part; vectors only meet those of the same width.  Of equal
    vectors only the k + 1 smallest keys can be among a query's nearest, so no more are searched.
    """
    spark = vectors.sparkSession
    points, asked = (_usable(df, key, vector) for df in (vectors, queries))
    copies = Window.partitionBy("vector").orderBy("id")
    points = points.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    shards, blocks = (max(1, -(-df.count() // size)) for df, size in ((vectors, _SHARD), (queries, _BLOCK)))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    points = points.withColumn("shard", dealt(shards)).withColumn("block", every(blocks))
    asked = asked.withColumn("block", dealt(blocks)).withColumn("shard", every(shards))

    def search(points: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(points) or not len(asked):
            return empty
        points = points.sort_by("id")  # ties go to the earlier row
        ids, own = points["id"].to_numpy(), asked["id"].to_numpy()
        space, wanted = _matrix(points["vector"]), _matrix(asked["vector"])
        found, _ = VantageTree(space).search(wanted, k + 1 + _SPARE, reach)
        query, place = np.nonzero(found >= 0)
        row = found[query, place]
        other = ids[row] != own[query]
        query, row = query[other], row[other]
        score = (wanted[query] * space[row]).sum(axis=1)
        return pa.table({"query_id": own[query], "id": ids[row], "score": score}, schema=empty.schema)

    empty = pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
    groups = ("width", "shard", "block")
    found = points.groupBy(*groups).cogroup(asked.groupBy(*groups)).applyInArrow(search, "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(key), "score")
    )


def _usable(df: DataFrame, key: str, vector: str) -> DataFrame:
    df = df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    good = F.forall("vector", finite) & F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull()
    return df.where(good).withColumn("width", F.size("vector"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))
