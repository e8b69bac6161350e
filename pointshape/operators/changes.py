"""Merging a change feed of upserts and deletes into the delivered points.

Candidates for a point are its delivered rows (time ``loaded_at``) and its changes (time
``changed_at``).  The winner has the greatest ordering key (time, source, change_id), a
change beating a delivered row at equal time; a delete that wins removes the point and,
being kept as a tombstone, stops any older upsert from reviving it.  The winner per point
is a ``max_by`` aggregate, combined on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointshape.functions.joins import broadcast_checked
from pointshape.functions.vectors import AXES
from pointshape.operators.curate import first_bad_axis

CANDIDATE_COLUMNS = ("point_id", "set_id", *AXES, "time", "source", "change_id", "is_delete")


def candidates(points: DataFrame, changes: DataFrame, point_sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid candidates and the quarantine of invalid upserts.

    Delivered rows and upserts must have all coordinates non-null, finite and inside the
    cube; deletes carry no coordinates.
    """
    sides = broadcast_checked(point_sets.select("set_id", "side"))
    op = F.lower(F.regexp_replace("op", r"\A\s+|\s+\z", ""))
    delivered = points.join(sides, "set_id").where(first_bad_axis(AXES, F.col("side")).isNull()).select(
        "point_id", "set_id", *AXES, F.col("loaded_at").alias("time"), F.lit(0).alias("source"),
        F.lit(None).cast("bigint").alias("change_id"), F.lit(False).alias("is_delete"),
    )
    ch = changes.join(sides, "set_id", "left").withColumn("_op", op)
    bad_axis = first_bad_axis(AXES, F.col("side"))
    upserts = ch.where(F.col("_op") == "upsert")
    quarantine = upserts.where(F.col("side").isNull() | bad_axis.isNotNull()).select(
        "change_id", "point_id", "set_id", "changed_at", bad_axis.alias("axis")
    )
    good = upserts.where(F.col("side").isNotNull() & bad_axis.isNull()).select(
        "point_id", "set_id", *AXES, F.col("changed_at").alias("time"), F.lit(1).alias("source"),
        "change_id", F.lit(False).alias("is_delete"),
    )
    deletes = ch.where(F.col("_op") == "delete").select(
        "point_id", "set_id", *[F.lit(None).cast("double").alias(c) for c in AXES],
        F.col("changed_at").alias("time"), F.lit(1).alias("source"), "change_id", F.lit(True).alias("is_delete"),
    )
    return delivered.unionByName(good).unionByName(deletes), quarantine


def winners(cands: DataFrame) -> DataFrame:
    """The winning candidate of every point, deletes included as tombstones."""
    order = F.struct("time", "source", F.coalesce("change_id", F.lit(-1)).alias("cid"))
    cols = [c for c in CANDIDATE_COLUMNS if c != "point_id"]
    best = F.max_by(F.struct(*cols), order).alias("w")
    return cands.groupBy("point_id").agg(best).select("point_id", *[F.col(f"w.{c}").alias(c) for c in cols])


def merged_points(win: DataFrame) -> DataFrame:
    """Remaining points from winners: tombstones dropped."""
    return win.where(~F.col("is_delete")).select("point_id", "set_id", *AXES, F.col("time").alias("version_at"))
