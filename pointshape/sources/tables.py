"""Readers for the stored Parquet tables of a point warehouse.

Every table lives at ``<folder>/<name>.parquet``.  Readers only name columns; Catalyst
prunes the rest at the scan and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def points(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered six-dimensional points, as stored (repeats, corrections and bad values kept)."""
    return read_table(spark, folder, "points")


def point_sets(spark: SparkSession, folder: str) -> DataFrame:
    """One row per point set: width, cube side and the exclusion rule."""
    return read_table(spark, folder, "point_sets")


def point_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered points of sets that are not six-dimensional, as arrays."""
    return read_table(spark, folder, "point_vectors")


def point_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw upload lines, one row per line of each delivered file."""
    return read_table(spark, folder, "point_lines")


def point_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Change feed of upserts and deletes against the delivered points."""
    return read_table(spark, folder, "point_changes")


def centroid_models(spark: SparkSession, folder: str) -> DataFrame:
    """Published cluster centres, one row per (model, cluster)."""
    return read_table(spark, folder, "centroid_models")
