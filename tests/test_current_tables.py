"""Stored tables whose rows replace each other: stops, repeats, compaction, deliveries and published models."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pointshape.operators import assign, changes as C, silhouette
from pointshape.plans import inputs, models
from pointshape.sources import lines as L
from pointshape.sources import tables
from pointshape.streaming import jobs as S
from pointshape.streaming.current import CurrentTable, latest_by
from pointshape.streaming.deliveries import ingest_deliveries
from tests.conftest import data_root, rows_of
from tests.test_streaming import _land, _write


class Stopped(Exception):
    """Made up for the tests: the job is stopped."""


@pytest.fixture
def table(spark):
    return CurrentTable(spark, tempfile.mkdtemp() + "/versions", latest_by("id", "version"))


def versions(spark, *rows):
    return spark.createDataFrame(rows, "id long, version int, value string")


def state(table):
    return {row.id: row.value for row in table.rows().collect()}


def folders(table):
    return len(os.listdir(f"{table.path}/rows"))


def test_newer_versions_win_in_any_order_and_repeated_batches_count_once(spark, table):
    assert table.add(versions(spark, (1, 2, "b"), (1, 1, "a"), (2, 5, "x")), 0)
    assert table.add(versions(spark, (1, 1, "late"), (3, 1, "n")), 1)
    assert not table.add(versions(spark, (1, 9, "repeated")), 1)
    assert state(table) == {1: "b", 2: "x", 3: "n"}


def test_a_stop_between_rows_and_note_changes_nothing(spark, table, monkeypatch):
    table.add(versions(spark, (1, 1, "a"), (2, 1, "b")), 0)
    table.add(versions(spark, (1, 2, "c")), 1)
    commit = CurrentTable._commit

    def stopped(self, rows, stream, number, note):
        rows.write.parquet(f"{self.path}/rows/{stream}-{number:010d}-unfinished")
        raise Stopped

    monkeypatch.setattr(CurrentTable, "_commit", stopped)
    for step in (table.compact, lambda: table.add(versions(spark, (2, 7, "lost")), 2)):
        with pytest.raises(Stopped):
            step()
        assert state(table) == {1: "c", 2: "b"}
    monkeypatch.setattr(CurrentTable, "_commit", commit)
    assert table.add(versions(spark, (2, 7, "again")), 2)
    table.compact()
    assert state(table) == {1: "c", 2: "again"}


def test_compaction_drops_superseded_rows_and_later_versions_go_on_top(spark, table):
    for number in range(4):
        table.add(versions(spark, (1, number, f"v{number}"), (10 + number, 1, "one")), number)
    before = state(table)
    assert table.compact() == [] and state(table) == before
    assert folders(table) == 1 and table.rows().count() == 5
    table.compact()
    assert folders(table) == 1  # nothing new, so nothing is rewritten
    assert not table.add(versions(spark, (1, 9, "repeated")), 3)
    table.add(versions(spark, (1, 2, "late"), (10, 2, "new")), 4)
    assert state(table) == before | {10: "new"}
    table.compact()
    assert state(table) == before | {10: "new"}


def test_folders_of_other_runs_are_reported_and_not_removed(spark, table, monkeypatch):
    from pointshape.streaming import current

    table.add(versions(spark, (1, 1, "a")), 0)
    monkeypatch.setattr(current, "_made", set())
    left = table.compact()
    assert len(left) == 1 and os.path.isdir(left[0]) and state(table) == {1: "a"}


def test_streams_go_on_after_compaction(spark):
    folder = f"{data_root()}/sf0.001"
    landed_points, landed_changes, out = tempfile.mkdtemp(), tempfile.mkdtemp(), tempfile.mkdtemp()
    sets, points, feed = tables.point_sets(spark, folder), tables.points(spark, folder), tables.point_changes(spark, folder)
    point_files = _land(f"{folder}/points.parquet", "loaded_at", landed_points, 3)
    _write(_land(f"{folder}/point_changes.parquet", "changed_at", landed_changes, 1))
    for files in (point_files[2:], point_files[:2]):  # the newest load first
        _write(files)
        S.merge_stream(spark, landed_points, landed_changes, sets, points, feed, out, max_files=1)
        before = rows_of(S.merged_table(spark, out).collect())
        assert set(S.compact_tables(spark, out)) == {"merged", "invalid_changes"}
        assert rows_of(S.merged_table(spark, out).collect()) == before
    expected = C.winners(C.candidates(points, feed, sets)[0])
    assert before == rows_of(C.merged_points(expected).collect())
    assert rows_of(S.table_of(spark, out, "merged").rows().collect()) == rows_of(expected.collect())


def upload(path: str, day: int, numbers: range) -> list[tuple]:
    time = dt.datetime(2026, 1, day)
    return [(1, path, i, f"{day},{i}", time) for i in numbers]


def test_deliveries_are_taken_whole(spark, monkeypatch):
    out = tempfile.mkdtemp()
    sets = spark.createDataFrame([(1, 2, 100.0)], "set_id long, n_dims int, side double")
    lines = lambda rows: spark.createDataFrame(rows, "set_id long, path string, line_no long, value string, loaded_at timestamp")
    seen = lambda: {(row.path, row.line_no): row.coords[0] for row in S.ingested_points(spark, out).collect()}
    first = upload("a", 1, range(1, 6)) + upload("b", 2, range(1, 4)) + upload("c", 3, range(1, 3))
    # The second half of the delivery of c has not landed yet.
    ingest_deliveries(lines(first), sets, out, complete=False)
    assert seen() == {("a", i): 1 for i in range(1, 6)} | {("b", i): 2 for i in range(1, 4)}
    landed = lines(first + upload("c", 3, range(3, 6)) + upload("a", 4, range(1, 3)) + upload("d", 5, range(1, 9)))
    add, stops = CurrentTable.add, []

    def stopping(self, *batch, **note):
        stops.append(1)
        if len(stops) == 2:
            raise Stopped
        return add(self, *batch, **note)

    monkeypatch.setattr(CurrentTable, "add", stopping)
    with pytest.raises(Stopped):
        ingest_deliveries(landed, sets, out, groups=3)
    assert ("c", 5) in seen() and ("d", 1) not in seen()
    for _ in range(2):
        table = ingest_deliveries(landed, sets, out, groups=3)
    assert rows_of(S.ingested_points(spark, out).collect()) == rows_of(L.accepted_lines(L.check_lines(landed, sets)).collect())
    record = table.notes().select("path", F.dayofmonth("loaded_at").alias("day"))
    assert sorted(map(tuple, record.collect())) == [("a", 1), ("a", 4), ("b", 2), ("c", 3), ("d", 5)]


def test_published_models_add_up_and_never_get_worse(spark):
    folder = f"{data_root()}/sf0.001"
    stored = tables.centroid_models(spark, folder)
    top = {row.set_id: row.top for row in stored.groupBy("set_id").agg(F.max("version").alias("top")).collect()}
    n_stored = stored.count()
    for turn in (1, 2):
        found = models.publish_centroid_model(spark, folder)
        newest = {row.set_id: row.top for row in found.groupBy("set_id").agg(F.max("version").alias("top")).collect()}
        sets = {row.set_id for row in inputs.clean(spark, folder).select("set_id").distinct().collect()}
        assert newest == {set_id: version + turn * (set_id in sets) for set_id, version in top.items()}
        assert found.join(stored.select("model_id", "cluster"), ["model_id", "cluster"], "left_semi").count() == n_stored
        assert found.select("model_id", "cluster").distinct().count() == found.count()

    first = {row.set_id: row for row in models.promote_better_models(spark, folder).collect()}
    labelled = assign.label_points(assign.with_point(inputs.clean(spark, folder)), assign.current_models(stored))
    exact = {row.set_id: row.silhouette for row in silhouette.silhouette_score(labelled, 6).collect()}
    assert exact == pytest.approx({set_id: first[set_id].current_silhouette for set_id in exact}, abs=1e-9)
    assert any(row.promoted for row in first.values())
    for row in models.promote_better_models(spark, folder).collect():
        before = first[row.set_id]
        assert row.current_version == (before.current_version or 0) + before.promoted
        assert not row.promoted  # the same fits as before can't be better than themselves
        if before.promoted:
            assert row.current_silhouette == pytest.approx(before.candidate_silhouette, abs=1e-9)
