"""Streaming jobs resume from their checkpoints and end equal to the batch jobs."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pointshape.operators import assign, changes as C, curate, measure
from pointshape.plans import changes as change_jobs, inputs, streams, warehouse
from pointshape.sources import lines as L
from pointshape.sources import tables
from pointshape.streaming import jobs as S
from tests.conftest import data_root, rows_of

FOLDER = "sf0.001"


def _land(table_path: str, order: str, landing: str, parts: int) -> list[str]:
    """Split a stored table into ``parts`` files by ``order``; equal values stay together."""
    t = pq.read_table(table_path).sort_by(order)
    keys = t.column(order).to_numpy()
    cuts = [0]
    for i in range(1, parts):
        c = len(keys) * i // parts
        while 0 < c < len(keys) and keys[c] == keys[c - 1]:
            c += 1
        cuts.append(c)
    cuts.append(len(keys))
    files = []
    for i in range(parts):
        path = os.path.join(landing, f"part-{i:03d}.parquet")
        files.append((path, t.slice(cuts[i], cuts[i + 1] - cuts[i])))
    return files


def _write(files) -> None:
    for path, table in files:
        pq.write_table(table, path)


@pytest.fixture(scope="module")
def folder():
    return f"{data_root()}/{FOLDER}"


def test_curate_stream_resumes_and_matches_batch(spark, folder):
    landing, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    files = _land(f"{folder}/points.parquet", "loaded_at", landing, 4)
    sets, like = tables.point_sets(spark, folder), tables.points(spark, folder)
    _write(files[:2])
    S.curate_stream(spark, landing, sets, like, out, max_files=1)
    first = S.curated_points(spark, out).count()
    _write(files[2:])
    S.curate_stream(spark, landing, sets, like, out, max_files=1)
    S.curate_stream(spark, landing, sets, like, out, max_files=1)
    expected = curate.curate_points(like, sets)
    got = S.curated_points(spark, out)
    assert first <= got.count()
    assert rows_of(got.collect()) == rows_of(expected.collect())


def test_score_and_count_streams_match_batch(spark, folder):
    landing = tempfile.mkdtemp()
    _write(_land(f"{folder}/points.parquet", "loaded_at", landing, 3))
    sets, like, models = tables.point_sets(spark, folder), tables.points(spark, folder), tables.centroid_models(spark, folder)
    out_s, out_c = tempfile.mkdtemp(), tempfile.mkdtemp()
    S.score_stream(spark, landing, sets, models, like, out_s, max_files=1)
    S.cluster_count_stream(spark, landing, sets, models, like, out_c, max_files=1)
    clean = inputs.clean(spark, folder)
    assert rows_of(S.current_scores(spark, out_s).collect()) == rows_of(assign.score_points(clean, models).collect())
    sizes = measure.cluster_sizes(assign.labelled_points(clean, models))
    assert rows_of(S.cluster_counts(spark, out_c).collect()) == rows_of(sizes.collect())


def test_count_stream_moves_points_by_joining_their_earlier_versions(spark, folder):
    """Points made up for the test: some move, and an older version that comes late changes nothing."""
    landing, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    sets = spark.createDataFrame([(1, 10.0, None, None)], "set_id long, side double, exclude_axis int, exclude_values array<double>")
    models = spark.createDataFrame([(1, 1, 1, 0, [0.0] * 6), (1, 1, 1, 1, [9.0] * 6)], "model_id long, set_id long, version int, cluster int, center array<double>")
    like = tables.points(spark, folder)

    def deliver(*rows):
        data = [(i, 1, *[x] * 6, None, f"2026-01-0{day} 00:00:00", "made up") for i, x, day in rows]
        text = ", ".join(f"{f.name} {'string' if f.name == 'loaded_at' else f.dataType.simpleString()}" for f in like.schema)
        frame = spark.createDataFrame(data, text).withColumn("loaded_at", F.col("loaded_at").cast("timestamp"))
        frame.coalesce(1).write.mode("append").parquet(landing)
        stream = S.cluster_count_stream(spark, landing, sets, models, like, out)
        assert not any(state for state in stream.lastProgress["stateOperators"])
        return sorted(map(tuple, S.cluster_counts(spark, out).collect()))

    assert deliver((1, 1.0, 2), (2, 1.0, 2), (2, 1.0, 2)) == [(1, 0, 2)]
    assert deliver((1, 8.0, 3), (2, 8.0, 1), (3, 8.0, 1)) == [(1, 0, 1), (1, 1, 2)]
    # A micro-batch that comes again is known by its number.
    members, counts = (S.table_of(spark, out, name) for name in ("members", "counts"))
    assert not counts.add(counts.rows(), 1) and not members.add(members.rows(), 1)
    S.compact_tables(spark, out)
    assert deliver((2, 8.0, 4), (1, 1.0, 5)) == [(1, 0, 1), (1, 1, 2)]


def test_axis_bounds_stream_counts_every_valid_row(spark, folder):
    landing, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    _write(_land(f"{folder}/points.parquet", "loaded_at", landing, 3))
    sets, like = tables.point_sets(spark, folder), tables.points(spark, folder)
    S.axis_bounds_stream(spark, landing, sets, like, out, max_files=1)
    got = {(r.set_id, r.axis): (r.lo, r.hi, r.row_count) for r in S.running_axis_bounds(spark, out).collect()}
    valid = curate.validate_points(like, sets).where("bad_axis IS NULL").toPandas()
    for (set_id, axis), (lo, hi, n) in got.items():
        col = valid[valid.set_id == set_id]["abcdef"[axis]]
        assert (lo, hi, n) == (col.min(), col.max(), len(col))


def test_merge_stream_matches_batch_in_any_interleaving(spark, folder):
    lp, lc, out = tempfile.mkdtemp(), tempfile.mkdtemp(), tempfile.mkdtemp()
    sets, pts, chs = tables.point_sets(spark, folder), tables.points(spark, folder), tables.point_changes(spark, folder)
    p_files = _land(f"{folder}/points.parquet", "loaded_at", lp, 2)
    c_files = _land(f"{folder}/point_changes.parquet", "changed_at", lc, 2)
    # Changes arrive before the points they may override.
    _write(c_files)
    S.merge_stream(spark, lp, lc, sets, pts, chs, out, max_files=1)
    _write(p_files)
    S.merge_stream(spark, lp, lc, sets, pts, chs, out, max_files=1)
    cands, _ = C.candidates(pts, chs, sets)
    expected = C.merged_points(C.winners(cands))
    assert rows_of(S.merged_table(spark, out).collect()) == rows_of(expected.collect())


def test_line_ingest_restarts_without_loss_or_repeats(spark, folder):
    landing, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    files = _land(f"{folder}/point_lines.parquet", "loaded_at", landing, 4)
    sets, like = tables.point_sets(spark, folder), tables.point_lines(spark, folder)
    for i in range(len(files)):
        _write(files[i:i + 1])
        S.ingest_lines(spark, landing, sets, like, out, max_files=1)
    S.ingest_lines(spark, landing, sets, like, out, max_files=1)
    checked = L.check_lines(like, sets)
    assert rows_of(S.ingested_points(spark, out).collect()) == rows_of(L.accepted_lines(checked).collect())
    assert rows_of(S.ingest_quarantine(spark, out).collect()) == rows_of(L.rejected_lines(checked).collect())


def test_streams_read_tables_stored_as_folders_of_part_files(spark, folder):
    parts = tempfile.mkdtemp()
    for name, files in {"point_sets": 1, "points": 3, "point_changes": 2}.items():
        spark.read.parquet(f"{folder}/{name}.parquet").repartition(files).write.parquet(f"{parts}/{name}.parquet")
    for stream, batch in (
        (streams.stream_curate_points, warehouse.curate_points),
        (streams.stream_merge_point_changes, change_jobs.merge_point_changes),
    ):
        expected = batch(spark, folder)
        got = stream(spark, parts).select(expected.columns)
        assert rows_of(got.collect()) == rows_of(expected.collect())
