"""The derived inputs most jobs start from: curated, clean and labelled points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointshape.operators import assign, curate
from pointshape.sources import tables


def curated(spark: SparkSession, folder: str) -> DataFrame:
    """One current valid version of every delivered point."""
    return curate.curate_points(tables.points(spark, folder), tables.point_sets(spark, folder))


def clean(spark: SparkSession, folder: str) -> DataFrame:
    """Curated points minus those named by their set's exclusion rule."""
    return curate.clean_points(curated(spark, folder), tables.point_sets(spark, folder))


def labelled(spark: SparkSession, folder: str) -> DataFrame:
    """Clean points labelled by their set's current published model, with ``point``."""
    return assign.labelled_points(clean(spark, folder), tables.centroid_models(spark, folder))
