"""Work that large tables can't afford to repeat for every point or batch.  All points are made up for the tests."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from pointshape.functions.vectors import AXES
from pointshape.operators import assign, density, kmeans, pca, reduce, silhouette
from pointshape.plans import clustering


def test_a_kmeans_step_adds_up_many_batches_at_once():
    x = np.random.default_rng(3).uniform(0, 10, (60, 2))
    sets = np.arange(60) % 2
    batches = [pa.record_batch({"set_id": sets[i : i + 6], "point": pa.array(x[i : i + 6].tolist())}) for i in range(0, 60, 6)]
    centres = np.array([[2.0, 2.0], [8.0, 8.0]])
    found = pa.Table.from_batches(kmeans._partial_sums({0: [(2, centres)], 1: [(2, centres)]}, 2)(iter(batches))).to_pylist()
    label = ((x[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
    assert [(row["set_id"], row["cluster"], row["n"]) for row in found] == [
        (s, c, int(((sets == s) & (label == c)).sum())) for s in (0, 1) for c in (0, 1)
    ]
    for row in found:
        assert np.allclose(row["s"], x[(sets == row["set_id"]) & (label == row["cluster"])].sum(axis=0))


def test_points_are_labelled_by_the_chosen_model_only(spark, tmp_path, monkeypatch):
    x = np.random.default_rng(4).normal(0, 0.1, (60, 6)) + np.tile([[1.0], [5.0], [9.0]], (20, 1))
    points = spark.createDataFrame([(1, i, row) for i, row in enumerate(x.tolist())], "set_id long, point_id long, point array<double>")
    tables, label_all = [], kmeans.label_all
    monkeypatch.setattr(kmeans, "label_all", lambda rows, table: tables.append(table) or label_all(rows, table))
    report = clustering.structure_points(points, str(tmp_path / "out"), init="first", ks=(2, 3, 4)).collect()
    assert [[model.k for model in row.models] for row in tables[-1].collect()] == [[3]]
    assert {(row.cluster, row.n) for row in report} == {(0, 20), (1, 20), (2, 20)}


def test_silhouettes_measure_each_distance_once(spark):
    rows = [(1, c, [float(v), float(c)]) for c in (0, 1) for v in (0, 1)]
    scored = silhouette.point_silhouettes(spark.createDataFrame(rows, "set_id long, cluster int, point array<double>"), 2)
    assert scored._jdf.queryExecution().optimizedPlan().toString().count("transform(") == 1
    assert {(row.a, row.b, row.silhouette) for row in scored.collect()} == {(1.0, 1.5, 0.5 / 1.5)}


def test_blocks_of_points_are_dealt_over_all_cores(spark):
    names = ["set_id", "point_id", *AXES, "radius", *density.LOW, *density.HIGH]
    rows = [(1, i, *[float(i)] * 6, 1.0, *[float(i)] * 12) for i in range(20)]
    blocks = density.in_blocks(spark.createDataFrame(rows, names).coalesce(1))
    assert blocks.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    assert blocks.where("home").count() == 20


def test_points_are_labelled_and_rebuilt_once_when_they_are_reduced(spark):
    rows = [(1, i, [float(i), 2.0 * i + i % 2, 1.0]) for i in range(8)] + [(None, 8, [1.0, 1.0, 1.0]), (2, 9, [1.0, 1.0, 1.0]), (1, 9, None)]
    points = spark.createDataFrame(rows, "set_id long, point_id long, point array<double>")
    centres = spark.createDataFrame([(1, 0, [1.0, 2.0, 1.0]), (1, 1, [6.0, 12.0, 1.0])], "set_id long, cluster int, center array<double>")
    labelled = assign.label_points(points, centres).drop("d2")
    found = reduce.reduce_points(labelled, reduce.object_basis(labelled, 3))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert (plan.count("array_min("), plan.count("arrays_zip(")) == (1, 1)
    assert found.columns == ["set_id", "cluster", "point_id", "point", "dimension", "coords", "residual"]
    assert sorted((row.point_id, row.residual is None) for row in found.collect()) == [(i, False) for i in range(8)] + [(9, True)]


def test_points_without_a_cluster_are_not_reduced(spark):
    rows = [(1, c, i, [float(i), 1.0]) for i, c in enumerate((0, 0, 0, None, None))] + [(None, 0, 5, [1.0, 1.0]), (1, 0, 0, [0.0, 1.0])]
    labelled = spark.createDataFrame(rows, "set_id long, cluster int, point_id long, point array<double>")
    found = reduce.reduce_points(labelled, reduce.object_basis(labelled, 2)).collect()
    assert sorted(row.point_id for row in found) == [0, 0, 1, 2]


def test_moments_of_wide_vectors_take_one_pass_after_their_means(spark, monkeypatch):
    x = np.random.default_rng(5).normal(7, 2, (40, 12))
    rows = [(1, i % 2, row[: 12 - 2 * (i % 2)]) for i, row in enumerate(x.tolist())] + [(None, 0, x[0].tolist())]
    labelled = spark.createDataFrame(rows, "set_id long, cluster int, point array<double>").repartition(4)
    tables, small_table = [], pca.small_table
    monkeypatch.setattr(pca, "small_table", lambda df: tables.append(df) or small_table(df))
    found = {(row.set_id, row.cluster): row for row in pca.covariance(labelled, 12).collect()}
    assert [df._jdf.queryExecution().optimizedPlan().toString().count("MapInPandas") for df in tables] == [0, 1]
    for cluster, width in ((0, 12), (1, 10)):
        own, row = x[cluster::2, :width], found[1, cluster]
        assert row.n == 20 and np.allclose(row.mean, own.mean(axis=0))
        assert np.allclose(row["cov"], np.cov(own.T)[np.triu_indices(width)])
    assert (found.keys(), found[None, 0].n, set(found[None, 0]["cov"])) == ({(1, 0), (1, 1), (None, 0)}, 1, {None})
