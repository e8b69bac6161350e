"""Reduction to objects, drift between model versions, plot data and exact medians."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pointshape import api
from pointshape.operators import outliers, pca, reduce
from pointshape.plans import inputs, objects, vectors
from pointshape.sources import tables
from tests.conftest import data_root, rows_of


@pytest.fixture(scope="module")
def folder():
    return f"{data_root()}/sf0.001"


def test_reduced_points_can_be_rebuilt_but_for_the_residual(spark):
    random = np.random.default_rng(1)
    line = np.outer(random.uniform(-5, 5, 200), [3, 4, 0, 0]) + 20 + random.normal(0, 0.01, (200, 4))
    plane = random.uniform(-5, 5, (300, 2)) @ [[1, 0, 0, 1], [0, 2, 1, 0]] + 60
    rows = [(1, c, float(i), x.tolist()) for c, points in enumerate((line, plane, plane[:1] + 9)) for i, x in enumerate(points)]
    labelled = spark.createDataFrame(rows, "set_id long, cluster int, point_id double, point array<double>")
    basis = reduce.object_basis(labelled, 4)
    found = reduce.rebuild_points(reduce.reduce_points(labelled, basis), basis).toPandas()
    assert found.groupby("cluster").dimension.unique().map(list).to_dict() == {0: [1], 1: [2], 2: [0]}
    assert (found.coords.map(len) == found.dimension).all()
    x, rebuilt = np.stack(found.point), np.stack(found.rebuilt)
    assert np.allclose(np.linalg.norm(x - rebuilt, axis=1), found.residual)
    for _, own in found.groupby("cluster"):
        apart = ((np.stack(own.point) - np.stack(own.point).mean(axis=0)) ** 2).sum(axis=1)
        assert np.allclose(own.coords.map(lambda c: float(np.dot(c, c))) + own.residual**2, apart)
        assert (own.residual**2).sum() <= 0.001 * apart.sum() + 1e-9
    spread = {row.cluster: row.spread for row in basis.collect()}
    assert spread[0] == pytest.approx(np.sqrt(((line - line.mean(axis=0)) ** 2).sum(axis=1).mean())) and spread[2] == 0


def test_every_clean_point_is_reduced(spark, folder):
    found = objects.reduce_to_objects(spark, folder)
    sets = tables.centroid_models(spark, folder).select("set_id").distinct()
    clean = inputs.clean(spark, folder).join(sets, "set_id").count() + vectors.curate_point_vectors(spark, folder).join(sets, "set_id").count()
    assert found.count() == found.select("set_id", "point_id").distinct().count() == clean


def test_drift_depends_on_where_clusters_lie_and_not_on_their_numbers(spark, folder, monkeypatch):
    stored = tables.centroid_models(spark, folder)
    before = objects.cluster_drift_report(spark, folder).drop("previous_cluster")
    versions = stored.groupBy("set_id").agg(F.max("version").alias("top"))
    renumbered = stored.join(versions, "set_id").withColumn("cluster", F.when(F.col("version") < F.col("top"), 40 - F.col("cluster")).otherwise(F.col("cluster")))
    monkeypatch.setattr(tables, "centroid_models", lambda *_: renumbered.select(stored.columns))
    after = objects.cluster_drift_report(spark, folder)
    assert before.count() > 0 and after.where("previous_cluster < 20").count() == 0
    assert rows_of(after.drop("previous_cluster").collect(), 6) == rows_of(before.collect(), 6)


def test_each_cluster_has_plots_on_its_own_axes(spark, folder):
    first = {row.point_id: row for row in objects.cluster_plots(spark, folder).collect()}
    points = {row.point_id: row for row in inputs.labelled(spark, folder).collect()}
    assert first.keys() == points.keys()
    for key, row in first.items():
        axes = objects.RAW_AXES.get(row.cluster, (0, 1, 2))
        assert [row.x, row.y, row.z] == [points[key].point[j] for j in axes] + [None] * (3 - len(axes))
        assert (row.pc_z is None) == (row.cluster in (2, 4, 5))
    changed = objects.cluster_plots(spark, folder, {**objects.RAW_AXES, 4: (5, 3, 1)})
    for row in changed.collect():
        same = first[row.point_id]
        assert (row.x, row.y, row.z) == (tuple(points[row.point_id].point[j] for j in (5, 3, 1)) if row.cluster == 4 else (same.x, same.y, same.z))


def test_rows_without_a_key_are_plotted_as_often_as_they_occur(spark, folder):
    found = objects.table_group_plots(spark, folder)
    expected = vectors.finite_lines(spark, folder)
    group = lambda df, *xyz: Counter((r[0], r[1], *r[2:]) for r in df.select("l_returnflag", "l_linestatus", *xyz).collect())
    assert group(found, "x", "y", "z") == group(expected, *(F.get("point", i) for i in range(3)))
    own = found.toPandas()
    for _, rows in own.groupby(["l_returnflag", "l_linestatus"], dropna=False):
        scores = rows[["pc_x", "pc_y", "pc_z"]].to_numpy()
        if len(scores) > 3:
            spread = np.cov(scores.T)
            assert np.allclose(scores.mean(axis=0), 0, atol=1e-6 * np.sqrt(spread[0, 0]))
            assert np.allclose(spread - np.diag(np.diag(spread)), 0, atol=1e-6 * spread[0, 0])


def test_missing_group_names_and_missing_keys(spark):
    rows = [(None, [float(i), 2.0 * i, 1.0]) for i in range(5)] * 2 + [("a", [1.0, 1.0, 1.0])]
    df = spark.createDataFrame(rows, "kind string, point array<double>")
    assert pca.pca_project(df, pca.pca_fit(df, 3, keys=("kind",)), keys=("kind",)).count() == 11
    assert api.scatter_raw(df.withColumn("cluster", F.lit(0))).count() == 11


@pytest.mark.parametrize("values", [[3.0] * 1000, [1.0] * 400 + [2.0] * 400, [0.0] * 501 + [7.0] * 499, list(map(float, range(777))), [5.0]])
def test_medians_are_exact_however_many_values_are_equal(spark, values):
    rows = spark.createDataFrame([(1, 0, v) for v in values] + [(1, 1, 4.0)], "set_id long, cluster int, distance double").repartition(5)
    found = {row.cluster: row.median for row in outliers.exact_median(rows, "distance").collect()}
    assert found == {0: np.median(values), 1: 4.0}
