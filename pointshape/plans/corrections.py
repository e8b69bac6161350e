"""Jobs that take back faulty loads and repair damaged points."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from pointshape.functions.vectors import AXES
from pointshape.operators import pca, repair, withdraw
from pointshape.operators.assign import current_models
from pointshape.plans import inputs
from pointshape.session import run_dir, stage
from pointshape.sources import tables


def withdraw_batches(spark: SparkSession, folder: str, batches: Iterable[tuple[int, str]] | None = None) -> DataFrame:
    """Take back the named (set_id, batch) loads, by default the newest of each set.

    Writes the withdrawn rows as they were delivered, so that they can be delivered again, and the
    curated table without them.  Returns the points whose curated row this removes, or replaces by
    the version that it had superseded.
    """
    out = run_dir(spark, "withdraw_batches")
    points = tables.points(spark, folder)
    named = withdraw.newest_batches(points) if batches is None else spark.createDataFrame(list(batches), "set_id long, batch string")
    marked = withdraw.mark_withdrawn(points, stage(named, f"{out}/batches"))
    marked.where("withdrawn").select(points.columns).write.parquet(f"{out}/withdrawn")
    found = stage(withdraw.versions(marked, tables.point_sets(spark, folder)), f"{out}/versions")
    withdraw.remaining_points(found).write.parquet(f"{out}/curated")
    return withdraw.changed_points(found)


def repair_points(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the missing or impossible coordinates of points without a valid row, from the object they lie on."""
    out = run_dir(spark, "repair_points")
    damaged = repair.damaged_points(tables.points(spark, folder), tables.point_sets(spark, folder))
    moments = pca.covariance(inputs.labelled(spark, folder), len(AXES))
    centres = current_models(tables.centroid_models(spark, folder))
    return repair.repair_points(stage(damaged, f"{out}/damaged"), stage(moments, f"{out}/moments"), centres)
