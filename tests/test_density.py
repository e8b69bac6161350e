"""Density-based objects against a comparison of all pairs.  All points are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from pointshape.functions.graph import components
from pointshape.functions.vectors import AXES
from pointshape.operators import density


def by_all_pairs(ids: np.ndarray, x: np.ndarray, radius: float, min_points: int) -> dict[int, tuple[int | None, bool]]:
    apart = np.sqrt(((x[:, None] - x[None]) ** 2).sum(axis=2))
    core = (apart <= radius).sum(axis=1) >= min_points
    linked = (apart <= radius) & core & core[:, None]
    label, clusters = np.full(len(x), -1), 0
    for first in np.argsort(ids):
        if core[first] and label[first] < 0:
            queue = [first]
            while queue:
                one = queue.pop()
                label[one] = clusters
                queue += [k for k in np.flatnonzero(linked[one] & (label < 0)) if k not in queue]
            clusters += 1
    for i in np.flatnonzero(~core):
        around = [(apart[i, k], ids[k], label[k]) for k in np.flatnonzero(core & (apart[i] <= radius))]
        label[i] = min(around)[2] if around else -1
    return {int(i): (int(c) if c >= 0 else None, bool(k)) for i, c, k in zip(ids, label, core)}


def found_objects(spark, sets: dict[int, np.ndarray], share: float = 0.08, min_points: int = 5):
    rows, sides = [], spark.createDataFrame([(s, 100.0) for s in sets], "set_id long, side double")
    for set_id, x in sets.items():
        rows += [(set_id * 10_000 + i, set_id, *map(float, point)) for i, point in enumerate(x)]
    points = spark.createDataFrame(rows, f"point_id long, set_id long, {', '.join(f'{c} double' for c in AXES)}").repartition(4)
    return {row.point_id: (row.cluster, row.core) for row in density.find_objects(points, sides, share, min_points).collect()}


def some_sets() -> dict[int, np.ndarray]:
    random = np.random.default_rng(2)
    line = np.linspace(0, 1, 300)[:, None] * [60, 20, 0, 0, 10, 0] + [10, 10, 50, 50, 50, 50] + random.normal(0, 0.5, (300, 6))
    cloud = random.normal(0, 2.5, (400, 6)) + 70
    stray = random.uniform(0, 100, (60, 6))
    # Two crowds at single places that only two inner points bring within reach of each other.
    crowds = np.zeros((403, 6)) + 20
    crowds[200:, 0] += 10.2
    crowds[400], crowds[401], crowds[402] = crowds[0] + [1.2, 0, 0, 0, 0, 0], crowds[300] - [1.1, 0, 0, 0, 0, 0], 99
    return {1: np.vstack([line, cloud, stray]).clip(0, 100), 2: crowds, 3: np.full((3, 6), 5.0)}


@pytest.mark.parametrize("share", [0.08, 0.05])
def test_objects_match_all_pairs(spark, share):
    sets = some_sets()
    found = found_objects(spark, sets, share)
    expected = {}
    for set_id, x in sets.items():
        expected |= by_all_pairs(np.arange(len(x)) + set_id * 10_000, x, share * 100, 5)
    assert found == expected


def test_cells_that_only_inner_points_bring_together(spark, monkeypatch):
    """Each crowd fills one cell, and the points farthest out of one are too far from those of the other."""
    random, called = np.random.default_rng(4), []
    signs = random.choice([-1.0, 1.0], (400, 2))
    corner = np.where(np.arange(400)[:, None] < 200, [1, 1, 1, 1, 1], [1, 1, 1, -1, -1]) * signs[:, 1:]
    x = 31.03 + 1.2 * np.hstack([signs[:, :1], corner])
    x[200:, 0] += 9.79
    x = np.vstack([x, [32.13, *[31.03] * 5], [39.72, *[31.03] * 5]])
    touching = density.touching
    monkeypatch.setattr(density, "touching", lambda *tables: called.append(1) or touching(*tables))
    found = found_objects(spark, {1: x})
    assert called and found == by_all_pairs(np.arange(len(x)) + 10_000, x, 8.0, 5)
    assert {cluster for cluster, _ in found.values()} == {0}


def test_no_points(spark):
    points = spark.createDataFrame([], f"point_id long, set_id long, {', '.join(f'{c} double' for c in AXES)}")
    assert density.find_objects(points, spark.createDataFrame([(1, 100.0)], "set_id long, side double")).collect() == []


def test_components_of_long_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(0, 60)]
    star = [(100, i) for i in range(101, 180)]
    links = spark.createDataFrame([*chain, *star, (500, 500)], "node long, other long")
    assert {r.node: r.root for r in components(links).collect()} == {i: 0 for i in range(1, 61)} | {i: 100 for i in range(101, 180)}
