"""Streaming ingest, curation, change merging, scoring and running statistics.

Every job keeps its result in a table whose rows replace each other (see ``current``): micro-batches
are added to it, readers see the current rows, and ``compact_tables`` drops what is superseded.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointshape.functions.joins import broadcast_checked
from pointshape.functions.vectors import AXES, point_of
from pointshape.operators import assign, changes as C
from pointshape.operators.curate import CURATED_COLUMNS, excluded_by_rule, first_bad_axis
from pointshape.sources import lines as L
from pointshape.streaming.current import CurrentTable, latest_by


def file_stream(spark: SparkSession, path: str, like: DataFrame, max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files under ``path`` (a folder or a pattern) with the schema of ``like``.

    Files are taken in arrival order; ``max_files`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(like.schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def run(query_builder, checkpoint: str, available_now: bool = True):
    """Start a stream with its checkpoint; with ``available_now`` process what has arrived and stop."""
    writer = query_builder.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def keep_current(stream: DataFrame, out: str, tables: Sequence[str], available_now: bool = True, mode: str = "append"):
    """Add every micro-batch to tables below ``out``, each of which takes its own rows from it."""

    def add(batch: DataFrame, number: int) -> None:
        for name in tables:
            table_of(batch.sparkSession, out, name).add(TABLES[name].taken(batch), number)

    return run(stream.writeStream.outputMode(mode).foreachBatch(add), f"{out}/checkpoint", available_now)


# --- ingest of upload lines -------------------------------------------------------------


def checked_lines_stream(lines: DataFrame, point_sets: DataFrame) -> DataFrame:
    """Parse and validate every arriving line (no delivery filtering yet)."""
    sets = broadcast_checked(point_sets.select("set_id", "n_dims", "side"))
    df = lines.join(sets, "set_id")
    n_fields, _, values = L.parse_fields(F.col("value"), F.col("n_dims"))
    side = F.col("side")
    reason = (
        F.when(F.col("value").rlike(L.BLANK_PATTERN), F.lit("blank"))
        .when(n_fields < F.col("n_dims"), F.lit("short"))
        .when(F.exists(F.col("coords"), lambda v: v.isNull()), F.lit("not_a_number"))
        .when(F.exists(F.col("coords"), lambda v: F.isnan(v) | (F.abs(v) == float("inf"))), F.lit("not_finite"))
        .when(F.exists(F.col("coords"), lambda v: (v < 0) | (v > side)), F.lit("outside_cube"))
    )
    return df.withColumn("coords", values).withColumn("reason", reason).select(
        "set_id", "path", "line_no", "loaded_at", "value", "coords", "reason"
    )


def ingest_lines(spark: SparkSession, source: str, point_sets: DataFrame, like: DataFrame, out: str,
                 max_files: int | None = None, available_now: bool = True):
    """Stream upload lines into the table of checked lines."""
    stream = checked_lines_stream(file_stream(spark, source, like, max_files), point_sets)
    return keep_current(stream, out, ["lines"], available_now)


def ingested_points(spark: SparkSession, out: str) -> DataFrame:
    """Accepted lines of the latest delivery of each path."""
    rows = table_of(spark, out, "lines").rows()
    return rows.where(F.col("reason").isNull()).select("set_id", "path", "line_no", "coords")


def ingest_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Rejected lines of the latest delivery of each path."""
    rows = table_of(spark, out, "lines").rows()
    return rows.where(F.col("reason").isNotNull()).select("set_id", "path", "line_no", "value", "reason")


# --- curated points -----------------------------------------------------------------------


def checked_points_stream(points: DataFrame, point_sets: DataFrame) -> DataFrame:
    """Arriving point rows with ``bad_axis`` (NULL when valid) and the exclusion flag."""
    sets = broadcast_checked(point_sets.select("set_id", "side", "exclude_axis", "exclude_values"))
    df = points.join(sets, "set_id", "left")
    bad = F.when(F.col("side").isNull(), F.lit(-1)).otherwise(first_bad_axis(AXES, F.col("side")))
    return df.withColumn("bad_axis", bad).withColumn("excluded", excluded_by_rule()).select(
        *CURATED_COLUMNS, "batch", "bad_axis", "excluded"
    )


def curate_stream(spark: SparkSession, source: str, point_sets: DataFrame, like: DataFrame, out: str,
                  max_files: int | None = None, available_now: bool = True):
    """Stream delivered points into the curated table, and invalid rows into its quarantine."""
    stream = checked_points_stream(file_stream(spark, source, like, max_files), point_sets)
    return keep_current(stream, out, ["points", "invalid_points"], available_now)


def curated_points(spark: SparkSession, out: str) -> DataFrame:
    """The curated table: per point the valid version with the greatest loaded_at."""
    return table_of(spark, out, "points").rows()


def curate_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Invalid rows with their failing axis (-1 for an unknown set)."""
    return table_of(spark, out, "invalid_points").rows()


# --- scores -------------------------------------------------------------------------------


def score_stream(spark: SparkSession, source: str, point_sets: DataFrame, models: DataFrame, like: DataFrame,
                 out: str, max_files: int | None = None, available_now: bool = True):
    """Score every arriving valid version against its set's current model into the table of scores."""
    checked = checked_points_stream(file_stream(spark, source, like, max_files), point_sets)
    valid = checked.where(F.col("bad_axis").isNull()).withColumn("point", point_of(AXES))
    scored = assign.label_points(valid, assign.current_models(models), dims=len(AXES)).select(
        "point_id", "set_id", "loaded_at", "excluded", "model_id", "cluster",
        F.sqrt(F.greatest(F.col("d2"), F.lit(0.0))).alias("distance"),
    )
    return keep_current(scored, out, ["scores"], available_now)


def current_scores(spark: SparkSession, out: str) -> DataFrame:
    """Scores of each point's latest valid version, unless that version is excluded."""
    latest = table_of(spark, out, "scores").rows()
    return latest.where(~F.col("excluded")).select("point_id", "set_id", "model_id", "cluster", "distance")


# --- running cluster counts ---------------------------------------------------------------

_NO_TIME = dt.datetime(1, 1, 2, tzinfo=dt.timezone.utc)  # a version without a time is older than all others


def _moves(newest: DataFrame, counted: DataFrame | None) -> DataFrame:
    """Moves between clusters (set_id, cluster, delta) of points whose version is newer than the ``counted`` one."""
    joined = [F.struct("set_id", "cluster", F.lit(1).cast("long").alias("delta"))]
    if counted is not None:
        old = counted.select(*(F.col(c).alias(f"old_{c}") for c in counted.columns))
        newest = newest.join(old, F.col("point_id").eqNullSafe(F.col("old_point_id")), "left")
        newest = newest.where(F.col("old_loaded_at").isNull() | (F.col("loaded_at") > F.col("old_loaded_at")))
        joined.append(F.struct(F.col("old_set_id").alias("set_id"), F.col("old_cluster").alias("cluster"), F.lit(-1).cast("long").alias("delta")))
    return newest.select(F.inline(F.array(*joined))).where(F.col("cluster") >= 0)


def cluster_count_stream(spark: SparkSession, source: str, point_sets: DataFrame, models: DataFrame, like: DataFrame,
                         out: str, max_files: int | None = None, available_now: bool = True):
    """Keep the cluster in which each point is counted, and add up the points' moves in the table of counts.

    When a newer version of a point arrives, it leaves its old cluster and joins the new one.  A version
    that is excluded by its set's rule counts in no cluster (cluster -1).  Every micro-batch is joined with
    the table of members, so a few large ones cost less than many small ones.
    """
    checked = checked_points_stream(file_stream(spark, source, like, max_files), point_sets)
    valid = checked.where(F.col("bad_axis").isNull()).withColumn("point", point_of(AXES))
    versions = assign.label_points(valid, assign.current_models(models), dims=len(AXES)).select(
        "point_id", "set_id", F.coalesce("loaded_at", F.lit(_NO_TIME)).alias("loaded_at"),
        F.when(F.col("excluded"), -1).otherwise(F.col("cluster")).alias("cluster"),
    )

    def add(batch: DataFrame, number: int) -> None:
        members, counts = (table_of(batch.sparkSession, out, name) for name in ("members", "counts"))
        newest = members.reduce(batch).persist()
        # The members go last: until they are there, a repeated micro-batch finds the same moves.
        counts.add(_moves(newest, members.rows() if members.exists() else None), number)
        members.add(newest, number)
        newest.unpersist()

    return run(versions.writeStream.foreachBatch(add), f"{out}/checkpoint", available_now)


def cluster_counts(spark: SparkSession, out: str) -> DataFrame:
    """Current point count per (set, cluster), for clusters with points."""
    counts = table_of(spark, out, "counts").rows()
    return counts.where(F.col("delta") > 0).select("set_id", "cluster", F.col("delta").alias("n"))


# --- running axis bounds ------------------------------------------------------------------


def axis_bounds_stream(spark: SparkSession, source: str, point_sets: DataFrame, like: DataFrame, out: str,
                       max_files: int | None = None, available_now: bool = True):
    """Running min, max and count of valid rows per set, kept in streaming state.

    Each micro-batch replaces the rows of the sets it has updated.
    """
    checked = checked_points_stream(file_stream(spark, source, like, max_files), point_sets)
    valid = checked.where(F.col("bad_axis").isNull())
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for j, c in enumerate(AXES):
        aggs += [F.min(c).alias(f"lo_{j}"), F.max(c).alias(f"hi_{j}")]
    running = valid.groupBy("set_id").agg(*aggs)

    return keep_current(running, out, ["bounds"], available_now, mode="update")


def running_axis_bounds(spark: SparkSession, out: str) -> DataFrame:
    """Latest running bounds per (set, axis)."""
    latest = table_of(spark, out, "bounds").rows()
    rows = F.array(
        *[F.struct(F.lit(j).alias("axis"), F.col(f"lo_{j}").alias("lo"), F.col(f"hi_{j}").alias("hi")) for j in range(len(AXES))]
    )
    return latest.select("set_id", "row_count", F.inline(rows)).select("set_id", "axis", "lo", "hi", "row_count")


# --- merged change feed -------------------------------------------------------------------


def merge_stream(spark: SparkSession, points_source: str, changes_source: str, point_sets: DataFrame,
                 points_like: DataFrame, changes_like: DataFrame, out: str,
                 max_files: int | None = None, available_now: bool = True):
    """Stream delivered points and changes, in any interleaving, into the merged point table.

    Deletes stay in the table, so that an older upsert can't revive a point.  Invalid upserts go to
    the quarantine.
    """
    pts = file_stream(spark, points_source, points_like, max_files)
    chs = file_stream(spark, changes_source, changes_like, max_files)
    cands, quarantine = C.candidates(pts, chs, point_sets)
    q1 = keep_current(cands, out, ["merged"], available_now)
    q2 = keep_current(quarantine, f"{out}/quarantine", ["invalid_changes"], available_now)
    return q1, q2


def merged_table(spark: SparkSession, out: str) -> DataFrame:
    """The merged point table: the winning candidate per point, deletes removed."""
    return C.merged_points(table_of(spark, out, "merged").rows())


# --- tables ---------------------------------------------------------------------------------


@dataclass(frozen=True)
class Kept:
    """Which rows of a micro-batch a table takes, and how its rows replace each other."""

    reduce: Callable[[DataFrame], DataFrame]
    taken: Callable[[DataFrame], DataFrame] = lambda batch: batch


def _latest_deliveries(lines: DataFrame) -> DataFrame:
    """Lines of the latest delivery of each path, once each."""
    latest = lines.groupBy("path").agg(F.max("loaded_at").alias("loaded_at"))
    return lines.join(latest, ["path", "loaded_at"]).dropDuplicates(["path", "line_no", "loaded_at"]).select(lines.columns)


def _valid(batch: DataFrame) -> DataFrame:
    return batch.where(F.col("bad_axis").isNull()).select(*CURATED_COLUMNS)


def _invalid(batch: DataFrame) -> DataFrame:
    rows = batch.where(F.col("bad_axis").isNotNull())
    return rows.select("point_id", "set_id", "loaded_at", "batch", F.col("bad_axis").alias("axis"))


TABLES = {
    "lines": Kept(_latest_deliveries),
    "points": Kept(latest_by("point_id", "loaded_at"), _valid),
    "invalid_points": Kept(lambda rows: rows, _invalid),
    "scores": Kept(latest_by("point_id", "loaded_at")),
    "members": Kept(latest_by("point_id", "loaded_at")),
    "counts": Kept(lambda moves: moves.groupBy("set_id", "cluster").agg(F.sum("delta").alias("delta"))),
    # Running counts never fall, so the row with the most rows behind it is the latest.
    "bounds": Kept(latest_by("set_id", "row_count")),
    "merged": Kept(C.winners),
    "invalid_changes": Kept(lambda rows: rows),
}


def table_of(spark: SparkSession, out: str, name: str) -> CurrentTable:
    """One of the tables that a streaming job keeps below its folder."""
    return CurrentTable(spark, f"{out}/{name}", TABLES[name].reduce)


def compact_tables(spark: SparkSession, out: str) -> dict[str, list[str]]:
    """Compact all tables of a streaming job: those in its folder and in its quarantine.

    Returns, for each table, the superseded folders that are left for storage clean-up.
    """
    left = {}
    for name in TABLES:
        folder = f"{out}/quarantine" if name == "invalid_changes" else out
        table = table_of(spark, folder, name)
        if table.exists():
            left[name] = table.compact()
    return left
