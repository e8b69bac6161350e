"""Stand-in points, silhouettes of samples, and sets wider than any stored one."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pointshape.functions.vectors import AXES
from pointshape.operators import stand_ins
from pointshape.plans import analysis, inputs, objects
from pointshape.plans import vectors as vectors_plans
from pointshape.sources import tables
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return f"{data_root()}/{request.param}"


def test_stand_ins_keep_moments_and_no_point(spark, folder):
    originals = inputs.labelled(spark, folder).select("set_id", "cluster", *AXES).toPandas()
    side = {r.set_id: r.side for r in tables.point_sets(spark, folder).collect()}
    found = dict(iter(objects.share_stand_in_points(spark, folder).toPandas().groupby(["set_id", "cluster"])))
    wanted = {k: x for k, x in originals.groupby(["set_id", "cluster"]) if len(x[list(AXES)].drop_duplicates()) >= 10}
    assert found.keys() == wanted.keys() and found
    for key, rows in wanted.items():
        old, new, unit = rows[list(AXES)].to_numpy(), found[key][list(AXES)].to_numpy(), side[key[0]]
        assert len(old) == len(new)
        assert np.abs(old.mean(axis=0) - new.mean(axis=0)).max() <= 1e-9 * unit
        assert np.abs(np.cov(old.T) - np.cov(new.T)).max() <= 1e-9 * unit**2
        assert not set(map(tuple, old)) & set(map(tuple, new))


def test_generated_points_depend_on_the_seed_and_not_on_partitions(spark):
    blocks = stand_ins.point_blocks(spark.createDataFrame([(1, 0, 25_000)], "set_id long, cluster int, n long"))
    total = lambda rows: rows.select(F.bit_xor(F.xxhash64("point")), F.count("*")).first()
    first = total(stand_ins.normal_points(blocks, 1))
    assert first[1] == 25_000 and first == total(stand_ins.normal_points(blocks.repartition(5), 1))
    assert first != total(stand_ins.normal_points(blocks, 2))


def test_sampled_silhouettes_are_close_to_the_exact_ones(spark, folder):
    points = analysis.point_silhouettes(spark, folder).toPandas()
    rows = analysis.silhouette_sample_check(spark, folder).collect()
    assert {r.set_id for r in rows} == set(points.set_id)
    for r in rows:
        own = points[points.set_id == r.set_id].silhouette.astype(float)
        assert r.n == len(own) and abs(r.sample_n - 0.1 * r.n) <= 5 * np.sqrt(0.09 * r.n) + 1
        if own.isna().all():
            assert r.silhouette is None and r.estimate is None and r.error is None
            continue
        assert r.silhouette == pytest.approx(own.mean())
        if r.sample_n:
            assert r.error == pytest.approx(r.estimate - r.silhouette)
            assert abs(r.error) <= 5 * own.std(ddof=0) / np.sqrt(r.sample_n) + 4 / r.sample_n
        else:
            assert r.estimate is None and r.error is None


def test_sets_of_eighty_axes_are_analysed_in_full(spark, tmp_path):
    """A made-up set that varies along its last axis only."""
    source, wide = f"{data_root()}/sf0.001", [5.0] * 79
    first = tables.point_sets(spark, source).where("exclude_axis is null").limit(1)
    first.withColumns({"set_id": F.lit(1).cast("long"), "n_dims": F.lit(80), "side": F.lit(100.0)}).write.parquet(f"{tmp_path}/point_sets.parquet")
    point = F.array(*map(F.lit, wide), F.col("id").cast("double"))
    row = tables.point_vectors(spark, source).limit(1).drop("vector_id", "set_id", "coords")
    vectors = spark.range(50).join(F.broadcast(row)).select(F.col("id").alias("vector_id"), F.lit(1).cast("long").alias("set_id"), point.alias("coords"), *row.columns)
    vectors.write.parquet(f"{tmp_path}/point_vectors.parquet")
    model = tables.centroid_models(spark, source).limit(1).withColumns({"set_id": F.lit(1).cast("long"), "center": F.array(*map(F.lit, [*wide, 25.0]))})
    model.write.parquet(f"{tmp_path}/centroid_models.parquet")
    found = vectors_plans.vector_pca(spark, str(tmp_path)).collect()
    assert [(r.n, len(r.shares), r.dimension) for r in found] == [(50, 80, 1)] and found[0].shares[0] == pytest.approx(1)
