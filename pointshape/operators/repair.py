"""Estimating missing and impossible coordinates from the object a point lies on.

A cluster's mean and covariance say how its coordinates depend on each other.  The missing
coordinates of a point are those most likely given its good ones: a linear function with
coefficients that depend only on the cluster and on which axes are missing.  Few such
combinations occur.  NumPy solves each once, and Spark applies the solutions to the points.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointshape.functions.joins import small_table
from pointshape.functions.vectors import AXES, dot, finite_in_cube
from pointshape.operators.assign import centres_by_group
from pointshape.operators.curate import validate_points

# The solutions are found in Python workers; the module's code travels with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Variance added to every axis, as a share of the squared side, so that flat objects can be solved.
RIDGE = 1e-6


def damaged_points(points: DataFrame, point_sets: DataFrame) -> DataFrame:
    """The newest usable row of every point that has no valid one.

    Columns: set_id, point_id, ``side``, ``point`` with null for each bad coordinate, and
    ``filled``, the bad axes in ascending order.  A row is usable with at least one good coordinate.  Points
    whose good coordinate on the set's rule axis is a listed bad value are left out.
    """
    checked = validate_points(points, point_sets)
    good = [F.when(finite_in_cube(F.col(x), F.col("side")), F.col(x)).alias(x) for x in AXES]
    bad = checked.where(F.col("bad_axis").isNotNull()).select(
        "point_id", "set_id", "side", "exclude_axis", "exclude_values", "loaded_at", *good
    )
    usable = bad.where(F.coalesce(*AXES).isNotNull())
    newest = F.max_by(F.struct(*(x for x in usable.columns if x != "point_id")), "loaded_at")
    newest = usable.groupBy("point_id").agg(newest.alias("row")).select("point_id", "row.*")
    valid = checked.where(F.col("bad_axis").isNull()).select("point_id")
    stray = F.exists("exclude_values", lambda x: x == F.get(F.array(*AXES), F.col("exclude_axis")))
    point = F.array(*AXES)
    axes = F.transform(point, lambda x, i: F.when(x.isNull(), i))
    return newest.join(valid, "point_id", "left_anti").where(~F.coalesce(stray, F.lit(False))).select(
        "set_id", "point_id", "side", point.alias("point"), F.array_compact(axes).alias("filled")
    )


def nearest_by_good_axes(damaged: DataFrame, centres: DataFrame) -> DataFrame:
    """Add ``cluster``, whose centre is nearest over the good axes; ties go to the lower one.

    Points of sets without centres are dropped.
    """
    def apart(center):
        return F.aggregate(
            F.zip_with("point", center, lambda x, c: F.coalesce((x - c) * (x - c), F.lit(0.0))), F.lit(0.0), lambda a, b: a + b
        )

    best = F.array_min(F.transform("centres", lambda c: F.struct(apart(c["center"]), c["cluster"].alias("cluster"))))
    table = centres_by_group(centres.select("set_id", "cluster", "center"))
    return damaged.join(table, "set_id").withColumn("cluster", best["cluster"]).drop("centres")


def _solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The weights of the good axes for every missing one, and the expected error."""
    for rows in batches:
        weights, errors = [], []
        for cells, side, filled in zip(rows["cov"], rows["side"], rows["filled"]):
            width = len(AXES)
            upper = np.zeros((width, width))
            upper[np.triu_indices(width)] = np.nan_to_num(np.array(cells, float))
            cov = upper + np.triu(upper, 1).T + RIDGE * side**2 * np.eye(width)
            lost = np.array(filled, int)
            kept = np.setdiff1d(np.arange(width), lost)
            solved = np.linalg.solve(cov[np.ix_(kept, kept)], cov[np.ix_(kept, lost)])
            full = np.zeros((width, width))
            full[np.ix_(lost, kept)] = solved.T
            left = cov[np.ix_(lost, lost)] - cov[np.ix_(lost, kept)] @ solved
            weights.append(full.tolist())
            errors.append(float(np.sqrt(max(0.0, np.trace(left)))))
        yield rows[["set_id", "cluster", "filled", "mean"]].assign(weights=weights, error=errors)


def repair_points(damaged: DataFrame, moments: DataFrame, centres: DataFrame) -> DataFrame:
    """Fill the missing coordinates of damaged points from the cluster they are nearest to.

    ``damaged`` is read several times and should be a stored table.  ``moments`` holds the count, mean
    and covariance of each cluster's sound points (see ``pca.covariance``); clusters without any are
    not considered.  Columns: point_id, set_id, cluster, the axes, ``filled`` and ``error``, the
    expected distance between the estimate and the true point.  Good coordinates stay as they are.
    """
    known = centres.join(moments.select("set_id", "cluster"), ["set_id", "cluster"], "left_semi")
    placed = nearest_by_good_axes(damaged, known)
    cases = placed.select("set_id", "cluster", "side", "filled").distinct().join(moments, ["set_id", "cluster"])
    schema = (
        f"set_id {damaged.schema['set_id'].dataType.simpleString()}, cluster {centres.schema['cluster'].dataType.simpleString()}, "
        "filled array<int>, mean array<double>, weights array<array<double>>, error double"
    )
    solved = small_table(cases.mapInPandas(_solve, schema))
    rows = placed.join(solved, ["set_id", "cluster", "filled"])
    apart = F.zip_with("point", "mean", lambda x, m: F.coalesce(x - m, F.lit(0.0)))
    rows = rows.withColumn("apart", apart)
    value = lambda i: F.coalesce(F.get("point", F.lit(i)), F.get("mean", F.lit(i)) + dot(F.get("weights", F.lit(i)), F.col("apart")))
    return rows.select(
        "point_id", "set_id", "cluster", *(value(i).alias(x) for i, x in enumerate(AXES)), "filled", "error"
    )
