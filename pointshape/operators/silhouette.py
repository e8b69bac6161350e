"""Silhouette scores under squared Euclidean distance, without any pairwise join.

The mean squared distance from a point x to the points of a cluster C has a closed form,

    D(x, C) = |x - mean(C)|^2 + sum_j var_pop(C, j),

so one grouped aggregate gives every cluster's count, mean and total variance, that small
table is broadcast, and each point's a(x), b(x) and s(x) are plain expressions:

    a = D(x, own) * n_own / (n_own - 1)      b = min over other clusters of D(x, C)
    s = (b - a) / max(a, b), 0 for a singleton cluster or when a = b = 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointshape.functions.joins import small_table
from pointshape.functions.vectors import squared_distance


def cluster_moments(labelled: DataFrame, dims: int, groups: Sequence[str], col: str = "point") -> DataFrame:
    """Per group: ``stats`` = sorted ARRAY<STRUCT<cluster, n, mean, vsum>>, computed once."""
    x = [F.get(F.col(col), j) for j in range(dims)]
    per = labelled.groupBy(*groups, "cluster").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.avg(v) for v in x]).alias("mean"),
        sum((F.var_pop(v) for v in x[1:]), F.var_pop(x[0])).alias("vsum"),
    )
    table = per.groupBy(*groups).agg(
        F.array_sort(F.collect_list(F.struct("cluster", "n", "mean", "vsum"))).alias("stats")
    )
    return small_table(table)


def point_silhouettes(
    labelled: DataFrame, dims: int, groups: Sequence[str] = ("set_id",), col: str = "point"
) -> DataFrame:
    """Add ``a``, ``b`` and ``silhouette`` to every labelled point."""
    stats = cluster_moments(labelled, dims, groups, col)
    x = F.col(col)

    def mean_sq(s):
        return squared_distance(s["mean"], x, dims) + s["vsum"]

    # Each step is a column of its own, so that the distances are computed once for every point.
    near = F.transform("stats", lambda s: F.struct(s["cluster"].alias("cluster"), s["n"].alias("n"), mean_sq(s).alias("d")))
    out = labelled.join(stats, list(groups)).withColumn("_near", near)
    out = out.withColumn("_own", F.get(F.filter("_near", lambda s: s["cluster"] == F.col("cluster")), 0))
    n_own = F.col("_own.n")
    a = F.when(n_own > 1, F.col("_own.d") * n_own / (n_own - 1))
    b = F.array_min(F.filter("_near", lambda s: s["cluster"] != F.col("cluster"))["d"])
    out = out.withColumn("a", a).withColumn("b", b).withColumn("clusters", F.size("stats"))
    a, b = F.col("a"), F.col("b")
    s = (
        F.when(b.isNull(), F.lit(None).cast("double"))
        .when(n_own == 1, F.lit(0.0))
        .when((a == 0) & (b == 0), F.lit(0.0))
        .otherwise((b - a) / F.greatest(a, b))
    )
    return out.withColumn("silhouette", s).drop("stats", "_near", "_own")


def silhouette_score(labelled: DataFrame, dims: int, groups: Sequence[str] = ("set_id",)) -> DataFrame:
    """Mean silhouette per group; NULL when fewer than two clusters have points."""
    return point_silhouettes(labelled, dims, groups).groupBy(*groups).agg(
        F.avg("silhouette").alias("silhouette"), F.max("clusters").cast("int").alias("clusters")
    )


def silhouette_by_cluster(labelled: DataFrame, dims: int, groups: Sequence[str] = ("set_id",)) -> DataFrame:
    """Per cluster: n and the mean silhouette of its points."""
    return point_silhouettes(labelled, dims, groups).groupBy(*groups, "cluster").agg(
        F.count(F.lit(1)).alias("n"), F.avg("silhouette").alias("silhouette")
    )
