"""The DataFrame API over a table without set keys (made-up points of two squares)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pointshape import api


def _points(spark):
    rows = []
    for i, (x, y) in enumerate([(8, 9), (8, 11), (12, 9), (12, 11)]):
        rows.append((i, float(x), float(y)))
        rows.append((10 + i, float(x) + 50, float(y) + 50))
    return api.assemble_vector(spark.createDataFrame(rows, "point_id long, a double, b double"), ["a", "b"])


def test_text_lines_parse_and_raise(spark, tmp_path):
    path = tmp_path / "points.txt"
    path.write_text("1,2,extra\n 3.5 ,4e1\n")
    parsed = api.parse_points(api.scan_lines(spark, str(path)), ["a", "b"]).collect()
    assert [(r.a, r.b) for r in parsed] == [(1.0, 2.0), (3.5, 40.0)]
    path.write_text("1,2\n3\n")
    with pytest.raises(Exception):
        api.parse_points(api.scan_lines(spark, str(path)), ["a", "b"]).collect()


def test_fit_assign_and_measure(spark):
    pts = _points(spark)
    centres = api.kmeans_fit(pts, 2, init="first")
    assert [r.center for r in centres.orderBy("cluster").collect()] == [[10.0, 10.0], [60.0, 60.0]]
    labelled = api.kmeans_assign(pts, centres)
    assert api.silhouette_score(labelled).first().silhouette > 0.9
    model = api.pca_fit(labelled)
    ev = api.explained_variance(model).where(F.col("component") == 0).collect()
    assert all(r.ratio == pytest.approx(0.8) for r in ev)
    scored = api.pca_project(labelled, model)
    assert [r.length for r in api.rectangle_size(scored).collect()] == pytest.approx([4.0, 4.0])
    assert [r.side for r in api.cube_side(labelled, centres).collect()] == pytest.approx([3.0, 3.0])
    assert api.k_sweep(pts, [2, 3], init="first").count() == 2


def test_exclude_values_keeps_nan(spark):
    df = spark.createDataFrame([(1, 11.0), (2, float("nan")), (3, None), (4, 12.0)], "id long, a double")
    assert sorted(r.id for r in api.exclude_values(df, "a", [11.0]).collect()) == [2, 4]
