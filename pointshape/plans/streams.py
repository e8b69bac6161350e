"""Streaming jobs run over the stored tables of a folder, each to completion.

Each job streams the stored table files (``availableNow``), then reads its result table
back.  The same functions serve landing folders that keep receiving files: run them again
with the same output folder and they resume from their checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointshape.functions.vectors import AXES
from pointshape.session import run_dir
from pointshape.sources import tables
from pointshape.streaming import jobs as S
from pointshape.streaming.deliveries import ingest_deliveries


def _arrivals(folder: str, table: str) -> str:
    """A stored table's files for a stream, whether it is one file or a folder of part files.

    File streams accept a single file only through a pattern.
    """
    return f"{folder}/{table}.parque[t]"


def stream_ingest_point_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest upload lines as a stream; the result is the accepted points."""
    out = run_dir(spark, "stream_ingest_point_lines")
    S.ingest_lines(spark, _arrivals(folder, "point_lines"), tables.point_sets(spark, folder), tables.point_lines(spark, folder), out)
    return S.ingested_points(spark, out)


def ingest_point_lines_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Restartable ingest of upload lines: one committed group of deliveries after another.

    A stopped run leaves whole deliveries only, and the next one goes on after them.
    """
    out = run_dir(spark, "ingest_point_lines_restart")
    ingest_deliveries(tables.point_lines(spark, folder), tables.point_sets(spark, folder), out)
    return S.ingested_points(spark, out)


def stream_curate_points(spark: SparkSession, folder: str) -> DataFrame:
    """Curate delivered points as a stream; the result is the curated table."""
    out = run_dir(spark, "stream_curate_points")
    S.curate_stream(spark, _arrivals(folder, "points"), tables.point_sets(spark, folder), tables.points(spark, folder), out)
    return S.curated_points(spark, out)


def stream_merge_point_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the change feed as a stream; the result is the merged point table."""
    out = run_dir(spark, "stream_merge_point_changes")
    S.merge_stream(spark, _arrivals(folder, "points"), _arrivals(folder, "point_changes"), tables.point_sets(spark, folder),
                   tables.points(spark, folder), tables.point_changes(spark, folder), out)
    return S.merged_table(spark, out)


def compact_point_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Stream points and changes into the merged table, then compact it: the winning version of every point.

    Deletes stay in the table, so that an older upsert that arrives later can't revive a point.
    """
    out = run_dir(spark, "compact_point_logs")
    S.merge_stream(spark, _arrivals(folder, "points"), _arrivals(folder, "point_changes"), tables.point_sets(spark, folder),
                   tables.points(spark, folder), tables.point_changes(spark, folder), out)
    S.compact_tables(spark, out)
    return S.table_of(spark, out, "merged").rows().select(
        "point_id", "set_id", F.col("is_delete").alias("deleted"), *AXES, F.col("time").alias("version_at"), "change_id"
    )


def stream_score_points(spark: SparkSession, folder: str) -> DataFrame:
    """Score points as they stream in; the result is each point's current score."""
    out = run_dir(spark, "stream_score_points")
    S.score_stream(spark, _arrivals(folder, "points"), tables.point_sets(spark, folder), tables.centroid_models(spark, folder),
                   tables.points(spark, folder), out)
    return S.current_scores(spark, out)


def stream_cluster_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running point counts per set and published cluster."""
    out = run_dir(spark, "stream_cluster_counts")
    S.cluster_count_stream(spark, _arrivals(folder, "points"), tables.point_sets(spark, folder), tables.centroid_models(spark, folder),
                           tables.points(spark, folder), out)
    return S.cluster_counts(spark, out)


def stream_axis_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Running range of every axis of every set."""
    out = run_dir(spark, "stream_axis_bounds")
    S.axis_bounds_stream(spark, _arrivals(folder, "points"), tables.point_sets(spark, folder), tables.points(spark, folder), out)
    return S.running_axis_bounds(spark, out)
