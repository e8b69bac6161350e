"""Jobs over raw upload lines: scanning, parsing, ingest with quarantine, error summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointshape.functions.joins import broadcast_checked
from pointshape.session import run_dir
from pointshape.sources import lines as L
from pointshape.sources import tables


def scan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of each file's latest delivery, text unchanged."""
    return L.latest_deliveries(tables.point_lines(spark, folder)).select("set_id", "path", "line_no", "value")


def parse_points(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of six-dimensional sets read into a to f with an ``ok`` flag."""
    six = broadcast_checked(tables.point_sets(spark, folder).where(F.col("n_dims") == 6).select("set_id"))
    return L.parse_six(scan_lines(spark, folder).join(six, "set_id"))


def _checked(spark: SparkSession, folder: str) -> DataFrame:
    return L.check_lines(tables.point_lines(spark, folder), tables.point_sets(spark, folder))


def ingest_point_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every set's upload files at the set's width; write accepted points by set and
    quarantine rejected lines with their reason.  Returns the accepted table read back."""
    out = run_dir(spark, "ingest_point_lines")
    checked = _checked(spark, folder).cache()
    L.rejected_lines(checked).write.mode("errorifexists").parquet(f"{out}/quarantine")
    L.accepted_lines(checked).write.mode("errorifexists").partitionBy("set_id").parquet(f"{out}/points")
    checked.unpersist()
    back = spark.read.parquet(f"{out}/points")
    return back.select(F.col("set_id").cast("bigint").alias("set_id"), "path", "line_no", "coords")


def quarantine_point_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected line with the first reason it failed."""
    return L.rejected_lines(_checked(spark, folder))


def parse_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines and affected files per set and reason."""
    return (
        quarantine_point_lines(spark, folder)
        .groupBy("set_id", "reason")
        .agg(F.count(F.lit(1)).alias("line_count"), F.count_distinct("path").alias("file_count"))
    )
