"""Hand-computed cases for the operators' rules (all inputs are made up for the tests)."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pointshape.operators import assign, curate, kmeans, measure, outliers, pca, shape, silhouette
from pointshape.operators.views import thin
from pointshape.sources import lines as L


def test_parse_six_fields(spark):
    rows = [
        ("p", 1, "1,2,3,4,5,6,junk"),
        ("p", 2, " 1.5 ,1e2,+3,.5,\t7\r,8"),
        ("p", 3, "1,2,3"),
        ("p", 4, ""),
        ("p", 5, "a,b,c,d,e,f"),
        ("p", 6, "1,2,3,,5,6"),
        ("p", 7, '"1",2,3,4,5,6'),
        ("p", 8, "nan,-Infinity,inf,1,2,3"),
        ("p", 9, "﻿1,2,3,4,5,6"),
        ("p", 10, "−1,2,3,4,5,6"),
    ]
    df = spark.createDataFrame(rows, "path string, line_no long, value string")
    got = {r.line_no: r for r in L.parse_six(df).collect()}
    assert [got[1][c] for c in "abcdef"] == [1.0, 2.0, 3.0, 4.0, 5.0, 6.0] and got[1].ok
    assert [got[2][c] for c in "abcdef"] == [1.5, 100.0, 3.0, 0.5, 7.0, 8.0] and got[2].ok
    for bad in (3, 4, 5, 6, 7, 9, 10):
        assert not got[bad].ok and got[bad].a is None
    assert got[8].ok and math.isnan(got[8].a) and got[8].b == float("-inf") and got[8].c == float("inf")


def test_line_reasons(spark):
    sets = spark.createDataFrame([(1, 2, 10.0)], "set_id long, n_dims int, side double")
    ts = "2026-01-01 00:00:00"
    rows = [(1, "f", 1, " \t", ts), (1, "f", 2, "1", ts), (1, "f", 3, "x,1", ts), (1, "f", 4, "nan,1", ts),
            (1, "f", 5, "11,1", ts), (1, "f", 6, "1,2,extra", ts), (1, "f", 6, "1,2,extra", ts)]
    lines = spark.createDataFrame(rows, "set_id long, path string, line_no long, value string, loaded_at string").withColumn(
        "loaded_at", F.to_timestamp("loaded_at"))
    checked = L.check_lines(lines, sets)
    reasons = {r.line_no: r.reason for r in checked.collect()}
    assert reasons == {1: "blank", 2: "short", 3: "not_a_number", 4: "not_finite", 5: "outside_cube", 6: None}


def test_redelivered_path_keeps_latest_delivery(spark):
    rows = [("f", 1, "old", "2026-01-01"), ("f", 2, "old", "2026-01-01"), ("f", 1, "new", "2026-02-01"),
            ("g", 1, "only", "2026-01-01"), ("g", 1, "only", "2026-01-01")]
    lines = spark.createDataFrame(rows, "path string, line_no long, value string, loaded_at string").withColumn(
        "loaded_at", F.to_timestamp("loaded_at"))
    got = sorted((r.path, r.line_no, r.value) for r in L.latest_deliveries(lines).collect())
    assert got == [("f", 1, "new"), ("g", 1, "only")]


def test_exclusion_rule_keeps_nan_and_near_values(spark):
    sets = spark.createDataFrame([(1, 100.0, 0, [11.0, 91.0])], "set_id long, side double, exclude_axis int, exclude_values array<double>")
    values = [None, float("nan"), 11.0, 11.0000001, 91.0, 50.0]
    rows = [(i, 1, v, 1.0, 1.0, 1.0, 1.0, 1.0) for i, v in enumerate(values)]
    pts = spark.createDataFrame(rows, "point_id long, set_id long, a double, b double, c double, d double, e double, f double")
    kept = sorted(r.point_id for r in curate.exclude_values(pts, sets).collect())
    assert kept == [1, 3, 5]


def test_nearest_centre_tie_goes_to_lower_cluster(spark):
    pts = spark.createDataFrame([(1, 1, [1.0])], "point_id long, set_id long, point array<double>")
    centres = spark.createDataFrame([(1, 0, [0.0]), (1, 1, [2.0])], "set_id long, cluster int, center array<double>")
    assert assign.label_points(pts, centres).first().cluster == 0


def _labelled(spark, groups):
    rows = [(i, 1, c, [float(v)]) for i, (c, v) in enumerate((c, v) for c, vs in enumerate(groups) for v in vs)]
    return spark.createDataFrame(rows, "point_id long, set_id long, cluster int, point array<double>")


@pytest.mark.parametrize(
    "groups,expected",
    [([[0, 2], [10, 12]], 0.9592163134746101), ([[0, 2], [10]], 0.6325), ([[1, 1], [1, 1]], 0.0)],
)
def test_silhouette_examples(spark, groups, expected):
    got = silhouette.silhouette_score(_labelled(spark, groups), 1).first().silhouette
    assert got == pytest.approx(expected, abs=1e-4)


def test_silhouette_of_one_cluster_is_null(spark):
    assert silhouette.silhouette_score(_labelled(spark, [[0, 2, 5]]), 1).first().silhouette is None


def test_silhouette_matches_pairwise_definition(spark):
    rng = np.random.default_rng(7)
    pts = rng.normal(size=(60, 3)) + np.repeat(np.eye(3) * 4, 20, axis=0)
    lab = np.repeat([0, 1, 2], 20)
    rows = [(i, 1, int(lab[i]), pts[i].tolist()) for i in range(60)]
    df = spark.createDataFrame(rows, "point_id long, set_id long, cluster int, point array<double>")
    d = ((pts[:, None, :] - pts[None, :, :]) ** 2).sum(axis=2)
    s = []
    for i in range(60):
        own = lab == lab[i]
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        s.append((b - a) / max(a, b))
    assert silhouette.silhouette_score(df, 3).first().silhouette == pytest.approx(np.mean(s), rel=1e-9)


def _square(spark):
    rows = [(i, 1, 0, [x, y]) for i, (x, y) in enumerate([(8.0, 9.0), (8.0, 11.0), (12.0, 9.0), (12.0, 11.0)])]
    return spark.createDataFrame(rows, "point_id long, set_id long, cluster int, point array<double>")


def test_pca_of_four_points(spark):
    df = _square(spark)
    model = pca.pca_fit(df, 2)
    row = model.first()
    assert row.eigenvalues == pytest.approx([16 / 3, 4 / 3])
    assert row.components[0] == pytest.approx([1.0, 0.0]) and row.components[1] == pytest.approx([0.0, 1.0])
    ev = sorted((r.component, r.ratio, r.cumulative) for r in pca.explained_variance(model).collect())
    assert ev[0][1:] == pytest.approx((0.8, 0.8)) and ev[1][1:] == pytest.approx((0.2, 1.0))
    scores = sorted(tuple(r.scores) for r in pca.pca_project(df, model).collect())
    assert scores == [(-2.0, -1.0), (-2.0, 1.0), (2.0, -1.0), (2.0, 1.0)]


def test_sizes_of_four_points(spark):
    df = _square(spark)
    scored = pca.pca_project(df, pca.pca_fit(df, 2))
    ext = measure.principal_extents(scored, 2)
    assert measure.rectangle_size(ext).first()[2:] == pytest.approx((4.0, 2.0))
    assert measure.cuboid_size(ext).first()[2:] == pytest.approx((4.0, math.sqrt(2)))
    assert measure.circle_radius(ext).first().radius == pytest.approx(2.0)
    assert measure.segment_length(ext).first().length == pytest.approx(4.0)
    centres = df.sparkSession.createDataFrame([(1, 0, [10.0, 10.0])], "set_id long, cluster int, center array<double>")
    reach = measure.center_to_max(measure.axis_bounds(df, 2), centres)
    assert measure.cube_side(reach).first().side == pytest.approx(3.0)


def test_single_point_and_identical_points_have_dimension_zero(spark):
    rows = [(0, 1, 0, [1.0, 2.0]), (1, 1, 1, [3.0, 3.0]), (2, 1, 1, [3.0, 3.0])]
    df = spark.createDataFrame(rows, "point_id long, set_id long, cluster int, point array<double>")
    model = pca.pca_fit(df, 2)
    for r in pca.describe(model).collect():
        assert r.dimension == 0 and all(v is None for v in r.shares)
    for r in model.collect():
        assert r.eigenvalues == [0.0, 0.0] and r.components == [[1.0, 0.0], [0.0, 1.0]]


def test_wide_covariance_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(40, 20)) * 5 + 1000.0
    rows = [(i, 1, i % 2, x[i].tolist()) for i in range(40)]
    df = spark.createDataFrame(rows, "point_id long, set_id long, cluster int, point array<double>")
    cov = {r.cluster: r for r in pca.covariance(df, 20).collect()}
    for c in (0, 1):
        expected = np.cov(x[c::2].T)[np.triu_indices(20)]
        assert np.allclose(cov[c].cov, expected, rtol=1e-9, atol=1e-9)
        assert np.allclose(cov[c].mean, x[c::2].mean(axis=0))


def test_shape_rule_tells_filled_rectangle_from_ring(spark):
    grid = [(x / 4, y / 4) for x in range(0, 81) for y in range(0, 21)]
    ring = [(50 + 7 * math.cos(t), 50 + 7 * math.sin(t)) for t in np.linspace(0, 2 * math.pi, 200, endpoint=False)]
    rows = [(i, 1, 0, list(p)) for i, p in enumerate(grid)] + [(1000 + i, 1, 1, list(p)) for i, p in enumerate(ring)]
    df = spark.createDataFrame(rows, "point_id long, set_id long, cluster int, point array<double>")
    got = {r.cluster: (r.dimension, r.shape) for r in shape.classify_shape(shape.cluster_geometry(df, 2)).collect()}
    assert got == {0: (2, "rectangle"), 1: (2, "circle")}


def test_first_start_kmeans_matches_numpy_lloyd(spark):
    rng = np.random.default_rng(11)
    x = np.concatenate([rng.normal(size=(30, 2)), rng.normal(size=(30, 2)) + 6, rng.normal(size=(30, 2)) + [0, 9]])
    rows = [(1, i, x[i].tolist()) for i in range(90)]
    df = spark.createDataFrame(rows, "set_id long, point_id long, point array<double>")
    centres, _ = kmeans.fit(df, [3], 2, init="first")
    c = x[:3].copy()
    for _ in range(20):
        lab = ((x[:, None, :] - c[None]) ** 2).sum(axis=2).argmin(axis=1)
        new = np.array([x[lab == j].mean(axis=0) if (lab == j).any() else c[j] for j in range(3)])
        moved = np.sqrt(((new - c) ** 2).sum(axis=1)).max()
        c = new
        if moved <= 1e-4:
            break
    expected = sorted(map(tuple, c))
    assert np.allclose(centres[(1, 3)], expected)


def test_parallel_start_returns_fewer_centres_for_few_distinct_points(spark):
    rows = [(1, i, [v]) for i, v in enumerate([0.0, 0.0, 2.0, 2.0])]
    df = spark.createDataFrame(rows, "set_id long, point_id long, point array<double>")
    centres, fewer = kmeans.fit(df, [4], 1, init="parallel")
    assert sorted(c[0] for c in centres[(1, 4)]) == [0.0, 2.0] and (1, 4) in fewer


def test_exact_median_matches_numpy(spark):
    rng = np.random.default_rng(5)
    vals = {0: rng.exponential(size=1001), 1: rng.exponential(size=1000), 2: np.array([3.0])}
    rows = [(1, c, float(v)) for c, vs in vals.items() for v in vs]
    df = spark.createDataFrame(rows, "set_id long, cluster int, distance double")
    got = {r.cluster: r.median for r in outliers.exact_median(df, "distance").collect()}
    for c, vs in vals.items():
        assert got[c] == pytest.approx(float(np.median(vs)), rel=0, abs=0)


def test_thinning_is_repeatable_and_close_to_fraction(spark):
    df = spark.range(20000).withColumnRenamed("id", "point_id")
    a = sorted(r.point_id for r in thin(df, 0.1).collect())
    b = sorted(r.point_id for r in thin(df.repartition(7), 0.1).collect())
    assert a == b and abs(len(a) - 2000) < 4 * math.sqrt(0.09 * 20000) + 1


def test_covariance_cells_match_numpy_and_ignore_translation(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(25, 6))
    rows = [(i, 1, 0, x[i].tolist()) for i in range(25)] + [(100 + i, 1, 1, (x[i] + 500).tolist()) for i in range(25)]
    df = spark.createDataFrame(rows, "point_id long, set_id long, cluster int, point array<double>")
    cells = pca.covariance_cells(pca.covariance(df, 6), 6).collect()
    expected = np.cov(x.T)
    assert len(cells) == 2 * 21
    for r in cells:
        assert r.i <= r.j and r.n == 25
        assert r.covariance == pytest.approx(expected[r.i, r.j], rel=1e-9, abs=1e-12)
