"""Labelling points with the nearest centre of a model, and model quality measures.

A model table holds one row per (set_id, cluster) with a ``center`` array.  It is grouped
into one array of centres per set, checked for size and broadcast; labelling is then a
projection over the points, with no shuffle of points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointshape.functions.joins import small_table
from pointshape.functions.vectors import AXES, nearest, point_of


def current_models(models: DataFrame, offset: int = 0) -> DataFrame:
    """Rows of each set's model version ranked ``offset`` from the top (0 = current)."""
    versions = models.select("set_id", "version").distinct()
    ranked = versions.withColumn(
        "rank", F.dense_rank().over(Window.partitionBy("set_id").orderBy(F.desc("version")))
    ).where(F.col("rank") == offset + 1)
    return models.join(ranked.select("set_id", "version"), ["set_id", "version"])


def centres_by_group(centres: DataFrame, keys: Sequence[str] = ("set_id",)) -> DataFrame:
    """One row per group with ``centres`` = ARRAY<STRUCT<cluster, center>> and the model id."""
    extra = [F.first("model_id").alias("model_id")] if "model_id" in centres.columns else []
    grouped = centres.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("cluster", "center"))).alias("centres"), *extra
    )
    return small_table(grouped)


def label_points(
    points: DataFrame,
    centres: DataFrame,
    keys: Sequence[str] = ("set_id",),
    point_col: str = "point",
    dims: int | None = None,
) -> DataFrame:
    """Add ``cluster`` and ``d2`` (squared distance to it) from the group's nearest centre.

    Points of groups without centres are dropped.  Ties go to the lower cluster.
    """
    table = centres_by_group(centres, keys)
    joined = points.join(table, list(keys))
    hit = nearest(F.col(point_col), F.col("centres"), dims)
    return joined.withColumn("_hit", hit).select(
        *[c for c in joined.columns if c != "centres"],
        F.col("_hit.cluster").alias("cluster"),
        F.col("_hit.d2").alias("d2"),
    )


def with_point(clean: DataFrame) -> DataFrame:
    """Clean six-axis rows with their coordinates packed into ``point``."""
    return clean.withColumn("point", point_of(AXES))


def kmeans_assign(clean: DataFrame, models: DataFrame) -> DataFrame:
    """Label each clean point with its set's current model: (point_id, set_id, cluster)."""
    labelled = label_points(with_point(clean), current_models(models), dims=len(AXES))
    return labelled.select("point_id", "set_id", "cluster")


def score_points(clean: DataFrame, models: DataFrame) -> DataFrame:
    """Nearest current-model centre per clean point, with its model id and Euclidean distance."""
    labelled = label_points(with_point(clean), current_models(models), dims=len(AXES))
    return labelled.select(
        "point_id", "set_id", "model_id", "cluster",
        F.sqrt(F.greatest(F.col("d2"), F.lit(0.0))).alias("distance"),
    )


def labelled_points(clean: DataFrame, models: DataFrame) -> DataFrame:
    """Clean points with their coordinates, ``point`` and current-model ``cluster``."""
    labelled = label_points(with_point(clean), current_models(models), dims=len(AXES))
    return labelled.select("point_id", "set_id", "cluster", *AXES, "point")


def kmeans_cost(clean: DataFrame, models: DataFrame) -> DataFrame:
    """Per set with a model: n, the sum of squared distances to nearest centres, and its mean."""
    labelled = label_points(with_point(clean), current_models(models), dims=len(AXES))
    return labelled.groupBy("set_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("d2").alias("cost")
    ).withColumn("mean_cost", F.col("cost") / F.col("n"))


def cluster_centers(models: DataFrame) -> DataFrame:
    """Where each current cluster lies: one row per (set_id, cluster, axis)."""
    return current_models(models).select(
        "set_id", "cluster", F.posexplode("center").alias("axis", "value")
    ).select("set_id", "cluster", F.col("axis").cast("int").alias("axis"), "value")


def partition_agreement(clean: DataFrame, models: DataFrame) -> DataFrame:
    """Adjusted Rand index between the current and the previous model's labelling, per set."""
    now = label_points(with_point(clean), current_models(models, 0), dims=len(AXES))
    now = now.withColumnRenamed("cluster", "i").drop("d2", "model_id")
    # The second labelling is another projection of the same rows: no join of points.
    pairs = label_points(now, current_models(models, 1), dims=len(AXES)).withColumnRenamed(
        "cluster", "j"
    )
    cells = pairs.groupBy("set_id", "i", "j").agg(F.count(F.lit(1)).alias("nij"))

    def c2(x):
        x = x.cast("double")  # the product of two counts can exceed a long
        return x * (x - 1) / 2.0

    rows_ = cells.groupBy("set_id", "i").agg(F.sum("nij").alias("ai"))
    cols_ = cells.groupBy("set_id", "j").agg(F.sum("nij").alias("bj"))
    s = cells.groupBy("set_id").agg(F.sum(c2(F.col("nij"))).alias("S"), F.sum("nij").alias("n"))
    a = rows_.groupBy("set_id").agg(F.sum(c2(F.col("ai"))).alias("A"))
    b = cols_.groupBy("set_id").agg(F.sum(c2(F.col("bj"))).alias("B"))
    t = s.join(a, "set_id").join(b, "set_id")
    expected = F.try_divide(F.col("A") * F.col("B"), c2(F.col("n")))
    expected = F.coalesce(expected, F.lit(0.0))
    divisor = (F.col("A") + F.col("B")) / 2.0 - expected
    ari = F.when(divisor == 0, F.lit(1.0)).otherwise((F.col("S") - expected) / divisor)
    return t.select("set_id", F.col("n").cast("bigint").alias("n"), ari.alias("ari"))
