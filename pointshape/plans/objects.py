"""Jobs over the objects of sets of any width, and the data of all their plots."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointshape.functions.vectors import AXES, point_of
from pointshape.operators import assign, pca, reduce, stand_ins, views
from pointshape.operators.vectors import curate_point_vectors
from pointshape.plans import inputs
from pointshape.plans.vectors import LINE_COLUMNS, finite_lines
from pointshape.session import run_dir, stage
from pointshape.sources import tables

D = len(AXES)

# Axes of each cluster's plots by its number: raw coordinates, and principal components.
RAW_AXES = {1: (1, 4, 5), 2: (0, 1), 4: (0, 1), 5: (0, 1)}
SCORE_AXES = RAW_AXES | {3: (1, 4, 5)}


def _staged_points(spark: SparkSession, folder: str, out: str) -> list[tuple[DataFrame, int]]:
    """Clean points (set_id, point_id, point) with their width: six-dimensional ones, then all others."""
    six = inputs.clean(spark, folder).select("set_id", "point_id", point_of(AXES).alias("point"))
    sets = tables.point_sets(spark, folder)
    vectors, _ = curate_point_vectors(tables.point_vectors(spark, folder), sets)
    vectors = vectors.select("set_id", F.col("vector_id").alias("point_id"), F.col("coords").alias("point"))
    width = sets.agg(F.max("n_dims")).first()[0] or D
    return [(stage(six, f"{out}/six", spread=True), D), (stage(vectors, f"{out}/vectors", spread=True), width)]


def _basis(found: list[tuple[DataFrame, int]], centres: DataFrame, path: str) -> tuple[list[DataFrame], DataFrame]:
    """Points labelled by the nearest centre, and the stored basis of every cluster."""
    labelled = [assign.label_points(points, centres).drop("d2", "model_id") for points, _ in found]
    first, second = (reduce.object_basis(rows, width) for rows, (_, width) in zip(labelled, found))
    return labelled, stage(first.unionByName(second), path)


def reduce_to_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Replace every point by as many principal coordinates as its object truly has.

    Writes the reduced points and each cluster's mean and components, from which
    ``reduce.rebuild_points`` gives the points back but for the stated residual.
    """
    out = run_dir(spark, "reduce_to_objects")
    centres = assign.current_models(tables.centroid_models(spark, folder))
    labelled, basis = _basis(_staged_points(spark, folder, out), centres, f"{out}/basis")
    reduced = labelled[0].unionByName(labelled[1])
    return stage(reduce.reduce_points(reduced, basis).drop("point"), f"{out}/points").select(
        "set_id", "point_id", "cluster", "dimension", "coords", "residual"
    )


def share_stand_in_points(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Write random points that keep each cluster's size, place and dimension, but reveal no original point.

    Clusters with fewer than ten distinct positions are left out, as their moments would give points away.
    """
    out = run_dir(spark, "share_stand_in_points")
    labelled = stage(inputs.labelled(spark, folder).select("set_id", "cluster", "point"), f"{out}/labelled", spread=True)
    moments = stage(stand_ins.cluster_moments(labelled), f"{out}/moments")
    blocks = stage(stand_ins.point_blocks(moments), f"{out}/blocks", spread=True)
    return stage(stand_ins.stand_in_points(moments, blocks, seed), f"{out}/points")


def cluster_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each cluster of the current model with the nearest one of the version before, on the same points."""
    out = run_dir(spark, "cluster_drift_report")
    models, found = tables.centroid_models(spark, folder), _staged_points(spark, folder, out)
    now, before = (assign.current_models(models, offset) for offset in (0, 1))
    _, current = _basis(found, now, f"{out}/current")
    _, previous = _basis(found, before, f"{out}/previous")
    centres = now.select("set_id", F.col("cluster").alias("current"), F.col("center").alias("point"))
    pairs = assign.label_points(centres, before).select(
        "set_id", F.col("current").alias("cluster"), F.col("cluster").alias("previous_cluster"), F.sqrt("d2").alias("shift")
    )
    measures = ["n", "spread", "dimension"]
    old = previous.select("set_id", F.col("cluster").alias("previous_cluster"), *(F.col(x).alias(f"previous_{x}") for x in measures))
    joined = pairs.join(current.select("set_id", "cluster", *measures), ["set_id", "cluster"], "left")
    return joined.join(old, ["set_id", "previous_cluster"], "left").select(
        "set_id", "cluster", "previous_cluster", "shift",
        *(F.coalesce(x, F.lit(0)).alias(x) for x in ("n", "previous_n")),
        "spread", "previous_spread", "dimension", "previous_dimension",
        (F.col("shift") > F.col("spread")).alias("moved"), (F.col("dimension") != F.col("previous_dimension")).alias("reshaped"),
    )


def cluster_plots(
    spark: SparkSession,
    folder: str,
    raw_axes: Mapping[int, Sequence[int]] = RAW_AXES,
    score_axes: Mapping[int, Sequence[int]] = SCORE_AXES,
) -> DataFrame:
    """The data of every cluster's raw and principal-component plot, each on its own two or three axes.

    Clusters that are not named take the first three.  The data are written by set and cluster, so
    that one cluster's plots can be read without the others.
    """
    out = run_dir(spark, "cluster_plots")
    labelled = stage(inputs.labelled(spark, folder).select("point_id", "set_id", "cluster", "point"), f"{out}/labelled", spread=True)
    scored = pca.pca_project(labelled, pca.pca_fit(labelled, D))
    plots = scored.select(
        "point_id", "set_id", "cluster", *views.on_axes("point", raw_axes, ("x", "y", "z")), *views.on_axes("scores", score_axes, ("pc_x", "pc_y", "pc_z"))
    )
    plots.hint("rebalance", "set_id", "cluster").write.partitionBy("set_id", "cluster").parquet(f"{out}/plots")
    return spark.read.schema(plots.schema).parquet(f"{out}/plots").select(plots.columns)


def table_group_plots(spark: SparkSession, folder: str) -> DataFrame:
    """Plot data for line items by status group, on raw axes and on the group's principal components.

    Line items have no key: every row gives one row, and repeated rows stay repeated.
    """
    keys = ("l_returnflag", "l_linestatus")
    rows = stage(finite_lines(spark, folder), f"{run_dir(spark, 'table_group_plots')}/lines", spread=True)
    scored = pca.pca_project(rows, pca.pca_fit(rows, len(LINE_COLUMNS), keys=keys), keys=keys)
    return scored.select(*keys, *views.on_axes("point", {}, ("x", "y", "z")), *views.on_axes("scores", {}, ("pc_x", "pc_y", "pc_z")))
