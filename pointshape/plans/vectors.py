"""Jobs over sets that are not six-dimensional, and grouped PCA of other numeric tables.

Sets of different widths are analysed width by width: the clean vectors are staged once
partitioned by width, so each width's pass reads only its own files, and every aggregate
is sized to that width.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointshape.operators import assign, pca, shape
from pointshape.operators import vectors as V
from pointshape.session import run_dir, stage
from pointshape.sources import tables


def curate_point_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean vector table and the quarantine; return the clean table."""
    out = run_dir(spark, "curate_point_vectors")
    clean, quarantine = V.curate_point_vectors(tables.point_vectors(spark, folder), tables.point_sets(spark, folder))
    quarantine.write.mode("errorifexists").parquet(f"{out}/quarantine")
    clean.drop("n_dims").write.mode("errorifexists").parquet(f"{out}/clean")
    return spark.read.parquet(f"{out}/clean").select("vector_id", "set_id", "coords", "loaded_at")


def _clean_vectors(spark: SparkSession, folder: str) -> DataFrame:
    clean, _ = V.curate_point_vectors(tables.point_vectors(spark, folder), tables.point_sets(spark, folder))
    return clean


def vector_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Validity classes of the delivered vectors per set."""
    return V.vector_quality_report(tables.point_vectors(spark, folder), tables.point_sets(spark, folder))


def select_axes(spark: SparkSession, folder: str, axes: Sequence[int] = (1, 4, 5)) -> DataFrame:
    """Chosen positions of each clean vector; NULL past a vector's end."""
    cols = [F.get(F.col("coords"), j).alias(f"x{j}") for j in axes]
    return _clean_vectors(spark, folder).select("vector_id", "set_id", *cols)


def widest(spark: SparkSession, folder: str) -> int:
    """The most axes that any set has."""
    return tables.point_sets(spark, folder).agg(F.max("n_dims")).first()[0] or 1


def _labelled(spark: SparkSession, folder: str, out: str) -> DataFrame:
    clean = _clean_vectors(spark, folder).select("vector_id", "set_id", F.col("coords").alias("point"))
    models = assign.current_models(tables.centroid_models(spark, folder))
    labelled = assign.label_points(clean, models).drop("d2", "model_id")
    return stage(labelled, f"{out}/labelled", spread=True)


def vector_pca(spark: SparkSession, folder: str) -> DataFrame:
    """Variance shares and intrinsic dimension per cluster, for sets of any width.

    All widths are analysed together: each cluster's moments have its set's width.
    """
    labelled = _labelled(spark, folder, run_dir(spark, "vector_pca"))
    return pca.describe(pca.pca_fit(labelled, widest(spark, folder))).select("set_id", "cluster", "n", "shares", "dimension")


def vector_structure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every cluster of every set of any width named and measured by its published model."""
    labelled = _labelled(spark, folder, run_dir(spark, "vector_structure_report"))
    centres = assign.current_models(tables.centroid_models(spark, folder)).select("set_id", "cluster", "center")
    return shape.shape_report(shape.cluster_geometry(labelled, widest(spark, folder)), centres)


def embedding_label_pca(spark: SparkSession, folder: str, width: int = 64) -> DataFrame:
    """Variance shares and intrinsic dimension of the shared embeddings per label."""
    emb = tables.read_table(spark, folder, "embeddings")
    vec = F.transform(F.col("embedding"), lambda v: v.cast("double"))
    ok = (
        F.col("embedding").isNotNull()
        & (F.size("embedding") == width)
        & F.forall(vec, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    )
    rows = emb.where(ok).select("label", vec.alias("point"))
    return pca.describe(pca.pca_fit(rows, width, keys=("label",)), keys=("label",)).select(
        "label", "n", "shares", "dimension"
    )


LINE_COLUMNS = ("l_quantity", "l_extendedprice", "l_discount", "l_tax", "l_partkey", "l_suppkey")


def finite_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line items as points of six numeric columns, with their status group; rows with a missing or non-finite value are left out."""
    items = tables.read_table(spark, folder, "lineitem")
    point = F.array(*[F.col(c).cast("double") for c in LINE_COLUMNS])
    ok = F.forall(point, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return items.select("l_returnflag", "l_linestatus", point.alias("point")).where(ok)


def table_group_pca(spark: SparkSession, folder: str) -> DataFrame:
    """Grouped PCA of six numeric line-item columns per (return flag, line status)."""
    keys = ("l_returnflag", "l_linestatus")
    rows = finite_lines(spark, folder)
    return pca.describe(pca.pca_fit(rows, 6, keys=keys), keys=keys).select(*keys, "n", "shares", "dimension")
