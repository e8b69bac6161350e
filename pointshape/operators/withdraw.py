"""Taking back faulty loads from the curated point table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointshape.operators.curate import CURATED_COLUMNS, validate_points

_ROW = CURATED_COLUMNS[1:]


def newest_batches(points: DataFrame) -> DataFrame:
    """Each set's batch (set_id, batch) that was loaded last; ties go to the greater name."""
    newest = F.max(F.struct("loaded_at", "batch"))
    return points.groupBy("set_id").agg(newest.alias("newest")).select("set_id", "newest.batch")


def mark_withdrawn(points: DataFrame, batches: DataFrame) -> DataFrame:
    """Add ``withdrawn``: whether a delivered row belongs to one of the (set_id, batch) pairs."""
    named = batches.select("set_id", "batch").distinct().withColumn("withdrawn", F.lit(True))
    return points.join(named, ["set_id", "batch"], "left").withColumn("withdrawn", F.coalesce("withdrawn", F.lit(False)))


def versions(marked: DataFrame, point_sets: DataFrame) -> DataFrame:
    """For every point with a valid row: its curated row with and without the withdrawn rows.

    Columns: point_id, ``former`` and ``current``, both structs; ``former.withdrawn`` tells whether
    the former row was taken back, and ``current`` is null if no valid row remains.  One aggregate
    gives both, so the points are shuffled once.
    """
    valid = validate_points(marked, point_sets).where(F.col("bad_axis").isNull())
    row = F.struct(*_ROW)
    return valid.groupBy("point_id").agg(
        F.max_by(F.struct("set_id", "withdrawn"), "loaded_at").alias("former"),
        F.max_by(row, F.when(~F.col("withdrawn"), F.col("loaded_at"))).alias("current"),
    )


def remaining_points(found: DataFrame) -> DataFrame:
    """The curated table without the withdrawn rows."""
    return found.where(F.col("current").isNotNull()).select("point_id", "current.*")


def changed_points(found: DataFrame) -> DataFrame:
    """The points whose curated row was withdrawn: ``restored`` to an older version, or ``removed``."""
    kept = F.col("current").isNotNull()
    return found.where("former.withdrawn").select(
        "point_id",
        F.coalesce("current.set_id", "former.set_id").alias("set_id"),
        F.when(kept, "restored").otherwise("removed").alias("change"),
        *(f"current.{name}" for name in _ROW[1:]),
    )
