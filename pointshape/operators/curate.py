"""Curation of delivered points: validity, latest versions, exclusion rules, change feeds.

A delivered row is valid when all coordinates are non-null, finite and inside the cube of
its set.  Latest versions are picked with ``max_by`` aggregates, which combine on the map
side, so a point set holding a large share of the rows never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointshape.functions.joins import broadcast_checked
from pointshape.functions.vectors import AXES, axis_column, finite_in_cube

SET_COLUMNS = ("set_id", "n_dims", "side", "exclude_axis", "exclude_values")


def _sets(point_sets: DataFrame) -> DataFrame:
    return broadcast_checked(point_sets.select(*SET_COLUMNS))


def first_bad_axis(cols: Sequence[str], side: Column) -> Column:
    """The lowest axis whose value is missing, non-finite or outside ``[0, side]``."""
    expr = F.lit(None).cast("int")
    for j in reversed(range(len(cols))):
        expr = F.when(~finite_in_cube(F.col(cols[j]), side), F.lit(j)).otherwise(expr)
    return expr


def validate_points(points: DataFrame, point_sets: DataFrame) -> DataFrame:
    """Add ``side``, the rule columns and ``bad_axis`` (NULL for a valid row) to delivered points."""
    sets = _sets(point_sets).drop("n_dims")
    return points.join(sets, "set_id").withColumn("bad_axis", first_bad_axis(AXES, F.col("side")))


def latest_by_key(df: DataFrame, key: str, order: str, cols: Sequence[str]) -> DataFrame:
    """Keep, per ``key``, the row with the greatest ``order``; ties must be copies.

    Plain columns are picked one by one: unlike a struct of them, they need no sorting.
    """
    return df.groupBy(key).agg(*(F.max_by(c, order).alias(c) for c in cols))


CURATED_COLUMNS = ("point_id", "set_id", *AXES, "captured_at", "loaded_at")


def curate_points(points: DataFrame, point_sets: DataFrame) -> DataFrame:
    """One current valid version per point_id: the valid row with the greatest ``loaded_at``.

    Exact repeats collapse; a later correction replaces an earlier version; an invalid
    later version does not hide an earlier valid one.
    """
    valid = validate_points(points, point_sets).where(F.col("bad_axis").isNull())
    return latest_by_key(valid, "point_id", "loaded_at", CURATED_COLUMNS[1:]).select(*CURATED_COLUMNS)


def point_quarantine(points: DataFrame, point_sets: DataFrame) -> DataFrame:
    """Invalid delivered rows with the first failing axis (rows of unknown sets get axis NULL)."""
    sets = _sets(point_sets).drop("n_dims")
    checked = points.join(sets, "set_id", "left").withColumn(
        "bad_axis", first_bad_axis(AXES, F.col("side"))
    )
    return checked.where(F.col("side").isNull() | F.col("bad_axis").isNotNull()).select(
        "point_id", "set_id", "loaded_at", "batch", F.col("bad_axis").alias("axis"),
        F.when(F.col("side").isNull(), F.lit("unknown_set")).otherwise(F.lit("bad_value")).alias("reason"),
    )


def excluded_by_rule(cols: Sequence[str] = AXES) -> Column:
    """True when the row's value on its set's rule axis equals one of the listed values.

    NULL on the rule axis counts as excluded; NaN, infinities and near values do not.
    Needs ``exclude_axis`` and ``exclude_values`` joined from the sets table.
    """
    v = axis_column(F.col("exclude_axis"), cols)
    hit = F.exists(F.col("exclude_values"), lambda x: x == v)
    return F.col("exclude_axis").isNotNull() & (v.isNull() | F.coalesce(hit, F.lit(False)))


def exclude_values(points: DataFrame, point_sets: DataFrame) -> DataFrame:
    """Drop delivered rows whose rule-axis value equals one of their set's bad values.

    Every other row is kept as stored, repeats included.
    """
    rules = broadcast_checked(point_sets.select("set_id", "exclude_axis", "exclude_values"))
    cols = points.columns
    return points.join(rules, "set_id", "left").where(~excluded_by_rule()).select(*cols)


def clean_points(curated: DataFrame, point_sets: DataFrame) -> DataFrame:
    """Curated points minus those matching their set's exclusion rule: the analysis input."""
    rules = broadcast_checked(point_sets.select("set_id", "exclude_axis", "exclude_values"))
    return (
        curated.join(rules, "set_id", "left")
        .where(~excluded_by_rule())
        .select("point_id", "set_id", *AXES)
    )


def point_quality_report(points: DataFrame, point_sets: DataFrame) -> DataFrame:
    """Per (set_id, axis): rows, NULLs, NaNs, infinities and finite values outside the cube."""
    sides = broadcast_checked(point_sets.select("set_id", "side"))
    df = points.join(sides, "set_id", "left")
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for j, c in enumerate(AXES):
        x = F.col(c)
        finite = x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
        aggs += [
            F.count_if(x.isNull()).alias(f"nulls_{j}"),
            F.count_if(F.isnan(x)).alias(f"nans_{j}"),
            F.count_if(F.abs(x) == float("inf")).alias(f"inf_{j}"),
            F.count_if(finite & ((x < 0) | (x > F.col("side")))).alias(f"out_{j}"),
        ]
    per_set = df.groupBy("set_id").agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(j).alias("axis"),
                F.col(f"nulls_{j}").alias("nulls"),
                F.col(f"nans_{j}").alias("nans"),
                F.col(f"inf_{j}").alias("infinities"),
                F.col(f"out_{j}").alias("outside"),
            )
            for j in range(len(AXES))
        ]
    )
    return per_set.select("set_id", "row_count", F.inline(rows)).select(
        "set_id", "axis", "row_count", "nulls", "nans", "infinities", "outside"
    )


def duplicate_points_report(points: DataFrame) -> DataFrame:
    """Per set: rows, distinct rows, repeated rows, distinct point_ids and corrected ids.

    Rows are compared on every column, with NULL equal to NULL and NaN equal to NaN
    (Spark's grouping treats both that way).
    """
    distinct_rows = points.groupBy(*points.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_point = distinct_rows.groupBy("set_id", "point_id").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("copies").alias("rows")
    )
    return per_point.groupBy("set_id").agg(
        F.sum("rows").cast("bigint").alias("row_count"),
        F.sum("versions").cast("bigint").alias("distinct_rows"),
        (F.sum("rows") - F.sum("versions")).cast("bigint").alias("repeated_rows"),
        F.count(F.col("point_id")).alias("point_ids"),
        F.count_if(F.col("versions") > 1).alias("corrected_ids"),
    )


def coordinate_summary(clean: DataFrame) -> DataFrame:
    """Per (set_id, axis) of the clean points: n, mean, sample stddev, lo and hi."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for j, c in enumerate(AXES):
        aggs += [
            F.avg(c).alias(f"mean_{j}"),
            F.stddev_samp(c).alias(f"sd_{j}"),
            F.min(c).alias(f"lo_{j}"),
            F.max(c).alias(f"hi_{j}"),
        ]
    per_set = clean.groupBy("set_id").agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(j).alias("axis"),
                F.col(f"mean_{j}").alias("mean"),
                F.col(f"sd_{j}").alias("stddev"),
                F.col(f"lo_{j}").alias("lo"),
                F.col(f"hi_{j}").alias("hi"),
            )
            for j in range(len(AXES))
        ]
    )
    return per_set.select("set_id", "n", F.inline(rows)).select(
        "set_id", "axis", "n", "mean", "stddev", "lo", "hi"
    )
