"""Withdrawn loads and repaired points."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pointshape.functions.vectors import AXES
from pointshape.operators import curate, pca, repair, withdraw
from pointshape.plans import corrections, inputs
from pointshape.sources import tables
from tests.conftest import data_root, rows_of


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return f"{data_root()}/{request.param}"


def test_withdrawn_rows_delivered_again_give_back_the_former_table(spark, folder):
    points, sets = tables.points(spark, folder), tables.point_sets(spark, folder)
    marked = withdraw.mark_withdrawn(points, withdraw.newest_batches(points)).cache()
    found = withdraw.versions(marked, sets)
    left, gone = marked.where("not withdrawn").drop("withdrawn"), marked.where("withdrawn").drop("withdrawn")
    assert gone.count() > 0
    assert rows_of(withdraw.remaining_points(found).collect()) == rows_of(curate.curate_points(left, sets).collect())
    again = curate.curate_points(left.unionByName(gone), sets)
    assert rows_of(again.collect()) == rows_of(curate.curate_points(points, sets).collect())
    marked.unpersist()


def test_withdrawing_an_unknown_batch_changes_nothing(spark, folder):
    name = tables.points(spark, folder).first().batch
    assert corrections.withdraw_batches(spark, folder, [(-1, name), (1, name.upper() + " ")]).count() == 0


def test_withdrawn_correction_brings_back_the_version_before(spark):
    """Made-up deliveries: a correction, a point of its own, and an older row of the same batch."""
    at = lambda day: dt.datetime(2026, 1, day)
    row = lambda point, batch, day, x: (point, 1, *[x] * 6, None, at(day), batch)
    rows = [row(1, "first", 1, 1.0), row(1, "faulty", 2, 2.0), row(2, "faulty", 2, 3.0), row(3, "faulty", 2, 4.0), row(3, "last", 3, 5.0)]
    schema = "point_id long, set_id long, " + ", ".join(f"{x} double" for x in AXES) + ", captured_at timestamp, loaded_at timestamp, batch string"
    points = spark.createDataFrame([*rows, rows[1]], schema)
    sets = spark.createDataFrame([(1, 6, 10.0, None, None)], "set_id long, n_dims int, side double, exclude_axis int, exclude_values array<double>")
    marked = withdraw.mark_withdrawn(points, spark.createDataFrame([(1, "faulty")], "set_id long, batch string"))
    found = withdraw.changed_points(withdraw.versions(marked, sets)).orderBy("point_id").collect()
    assert [(r.point_id, r.set_id, r.change, r.a) for r in found] == [(1, 1, "restored", 1.0), (2, 1, "removed", None)]


def brute_force_repairs(spark, folder):
    """Every repaired point, computed one by one."""
    sets = {r.set_id: r for r in tables.point_sets(spark, folder).collect()}
    good = lambda x, side: x is not None and math.isfinite(x) and 0 <= x <= side
    sound, newest = set(), {}
    for r in tables.points(spark, folder).collect():
        if r.set_id not in sets:
            continue
        usable = [good(r[x], sets[r.set_id].side) for x in AXES]
        if all(usable):
            sound.add(r.point_id)
        elif any(usable) and (r.point_id not in newest or newest[r.point_id].loaded_at < r.loaded_at):
            newest[r.point_id] = r
    clusters: dict = {}
    for r in inputs.labelled(spark, folder).collect():
        clusters.setdefault((r.set_id, r.cluster), []).append(r.point)
    models: dict = {}
    for r in tables.centroid_models(spark, folder).collect():
        models.setdefault(r.set_id, {}).setdefault(r.version, {})[r.cluster] = r.center
    out = {}
    for key, r in newest.items():
        rule, side = sets[r.set_id], sets[r.set_id].side
        x = np.array([r[a] if good(r[a], side) else np.nan for a in AXES], float)
        if key in sound or (rule.exclude_axis is not None and x[rule.exclude_axis] in (rule.exclude_values or [])):
            continue
        centres = models.get(r.set_id, {0: {}})
        choice = [(np.nansum((x - c) ** 2), k) for k, c in centres[max(centres)].items() if (r.set_id, k) in clusters]
        if not choice:
            continue
        cluster = min(choice)[1]
        points = np.array(clusters[r.set_id, cluster])
        cov = (np.cov(points.T) if len(points) > 1 else 0) + 1e-6 * side**2 * np.eye(6)
        lost, kept, mean = np.flatnonzero(np.isnan(x)), np.flatnonzero(~np.isnan(x)), points.mean(axis=0)
        slope = cov[np.ix_(lost, kept)] @ np.linalg.inv(cov[np.ix_(kept, kept)])
        x[lost] = mean[lost] + slope @ (x - mean)[kept]
        error = np.sqrt(np.trace(cov[np.ix_(lost, lost)] - slope @ cov[np.ix_(kept, lost)]))
        out[key] = (r.set_id, cluster, lost.tolist(), [*x, error])
    return out


def test_repaired_points_equal_a_brute_force_version(spark, folder):
    expected = brute_force_repairs(spark, folder)
    found = corrections.repair_points(spark, folder).collect()
    assert len(found) == len(expected) > 0
    for r in found:
        set_id, cluster, filled, values = expected[r.point_id]
        assert (r.set_id, r.cluster, r.filled) == (set_id, cluster, filled)
        assert np.allclose([*(r[x] for x in AXES), r.error], values, rtol=1e-6, atol=1e-6)


def test_a_point_on_a_plane_is_put_back_there(spark):
    """Made-up object: the last three coordinates follow from the first three."""
    random = np.random.default_rng(5)
    free = random.uniform(20, 40, (400, 3))
    points = np.hstack([free, free @ [[1, 0, 1], [0, 1, 1], [0.5, 0, 0]]])
    labelled = spark.createDataFrame([(1, 0, x.tolist()) for x in points[1:]], "set_id long, cluster int, point array<double>")
    x = points[0].tolist()
    damaged = spark.createDataFrame([(1, 7, 100.0, [*x[:4], None, x[5]], [4])], "set_id long, point_id long, side double, point array<double>, filled array<int>")
    centres = labelled.groupBy("set_id", "cluster").agg(F.array(*(F.avg(F.get("point", F.lit(i))) for i in range(6))).alias("center"))
    row = repair.repair_points(damaged, pca.covariance(labelled, len(AXES)), centres).first()
    assert row.a == x[0] and row.e == pytest.approx(x[4], abs=0.1) and row.error < 0.3
