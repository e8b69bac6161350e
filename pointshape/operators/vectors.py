"""Points of sets of any width, delivered as arrays: validity classes and curation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointshape.functions.joins import broadcast_checked
from pointshape.operators.curate import latest_by_key


def vector_class(coords: Column, width: Column, side: Column) -> Column:
    """The first class that applies: null_array, wrong_length, bad_element, outside, good."""
    bad = F.exists(coords, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    out = F.exists(coords, lambda v: (v < 0) | (v > side))
    return (
        F.when(coords.isNull(), F.lit("null_array"))
        .when(F.size(coords) != width, F.lit("wrong_length"))
        .when(bad, F.lit("bad_element"))
        .when(out, F.lit("outside"))
        .otherwise(F.lit("good"))
    )


def classify_vectors(vectors: DataFrame, point_sets: DataFrame) -> DataFrame:
    """Delivered vectors with their set's width, side, rule and validity ``class``."""
    sets = broadcast_checked(point_sets.select("set_id", "n_dims", "side", "exclude_axis", "exclude_values"))
    df = vectors.join(sets, "set_id")
    return df.withColumn("class", vector_class(F.col("coords"), F.col("n_dims"), F.col("side")))


def vector_quality_report(vectors: DataFrame, point_sets: DataFrame) -> DataFrame:
    """Per set: rows and the count of each validity class."""
    df = classify_vectors(vectors, point_sets)
    kinds = ("null_array", "wrong_length", "bad_element", "outside", "good")
    return df.groupBy("set_id").agg(
        F.count(F.lit(1)).alias("row_count"), *[F.count_if(F.col("class") == k).alias(k) for k in kinds]
    )


def curate_point_vectors(vectors: DataFrame, point_sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean vectors and the quarantine of invalid rows.

    Clean: per vector_id the valid row with the greatest ``loaded_at``, minus vectors whose
    rule-axis element equals one of the set's excluded values.
    """
    df = classify_vectors(vectors, point_sets)
    quarantine = df.where(F.col("class") != "good").select("vector_id", "set_id", "loaded_at", "class")
    latest = latest_by_key(
        df.where(F.col("class") == "good"), "vector_id", "loaded_at",
        ["set_id", "coords", "loaded_at", "exclude_axis", "exclude_values", "n_dims"],
    )
    v = F.get(F.col("coords"), F.col("exclude_axis"))
    hit = F.coalesce(F.exists(F.col("exclude_values"), lambda x: x == v), F.lit(False))
    excluded = F.col("exclude_axis").isNotNull() & (v.isNull() | hit)
    clean = latest.where(~excluded).select("vector_id", "set_id", "coords", "loaded_at", "n_dims")
    return clean, quarantine
