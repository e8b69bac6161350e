"""Jobs that curate the delivered points and report on their quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointshape.functions.vectors import AXES, point_of
from pointshape.operators import curate
from pointshape.plans import inputs
from pointshape.session import run_dir
from pointshape.sources import tables


def curate_points(spark: SparkSession, folder: str) -> DataFrame:
    """Write the curated point table and the quarantine of invalid rows; return the table."""
    out = run_dir(spark, "curate_points")
    pts, sets = tables.points(spark, folder), tables.point_sets(spark, folder)
    curate.point_quarantine(pts, sets).write.mode("errorifexists").parquet(f"{out}/quarantine")
    curate.curate_points(pts, sets).write.mode("errorifexists").parquet(f"{out}/curated")
    return spark.read.parquet(f"{out}/curated")


def clean_points(spark: SparkSession, folder: str) -> DataFrame:
    """The analysis input: curated points without the stray points of each set's rule."""
    return inputs.clean(spark, folder)


def exclude_values(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered rows, as stored, minus those whose rule-axis value is a listed bad value."""
    return curate.exclude_values(tables.points(spark, folder), tables.point_sets(spark, folder))


def assemble_vector(spark: SparkSession, folder: str) -> DataFrame:
    """Clean points with their six coordinates packed into one ordered ``point`` vector."""
    return inputs.clean(spark, folder).select("point_id", "set_id", point_of(AXES).alias("point"))


def preview_points(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The ``n`` clean point vectors with the smallest point_id (a top-k, not a sample)."""
    return assemble_vector(spark, folder).orderBy("point_id").limit(n)


def point_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, non-finite and out-of-cube counts per set and axis over the stored rows."""
    return curate.point_quality_report(tables.points(spark, folder), tables.point_sets(spark, folder))


def duplicate_points_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated rows and corrected points per set."""
    return curate.duplicate_points_report(tables.points(spark, folder))


def coordinate_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample standard deviation and range per set and axis of the clean points."""
    return curate.coordinate_summary(inputs.clean(spark, folder))


def export_points(spark: SparkSession, folder: str) -> DataFrame:
    """Write every valid point (before the exclusion rule) as Parquet by set and as text.

    Returns the Parquet folder read back; the text copy holds the same rows.
    """
    from pointshape.sources.export import export_points as write_export

    out = run_dir(spark, "export_points")
    cur = inputs.curated(spark, folder).select("point_id", "set_id", *AXES)
    write_export(cur, out)
    back = spark.read.parquet(f"{out}/parquet")
    return back.select("point_id", F.col("set_id").cast("bigint").alias("set_id"), *AXES)
