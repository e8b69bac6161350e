"""Jobs that fit k-means per point set: sweeps over k, the chosen labelling, published
models and the whole structure analysis.

The clean points are staged once as Parquet in the run folder; every k-means step and
scoring pass reads that table, so the plan never grows and a lost executor re-reads files.
All sets and all k are fitted together (see ``operators.kmeans``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointshape.functions.vectors import AXES, point_of
from pointshape.operators import kmeans, shape
from pointshape.plans import inputs
from pointshape.session import run_dir, stage
from pointshape.sources import tables

D = len(AXES)
SWEEP_KS = tuple(range(2, 10))


def staged_points(clean: DataFrame, out: str) -> DataFrame:
    """Clean points reduced to (set_id, point_id, point), written once and read back."""
    rows = clean.select("set_id", "point_id", point_of(AXES).alias("point"))
    return stage(rows, f"{out}/points", spread=True)


def sweep(
    points: DataFrame,
    plan: dict[int, list[int]] | Sequence[int] = SWEEP_KS,
    init: str = "parallel",
    seed: int = 42,
    dims: int = D,
    max_iter: int = 20,
    tol: float = 1e-4,
) -> tuple[kmeans.Centres, DataFrame, DataFrame]:
    """Fit every planned (set, k), label the points by the final centres and score them.

    Returns the centres, the labelled points (one row per point and k) and the curve
    (set_id, k, silhouette, clusters).  Models too big for their set are left out.
    """
    centres, fewer = kmeans.fit(points, plan, dims, init, seed, max_iter, tol)
    kept = {key: cs for key, cs in centres.items() if key not in fewer and cs}
    table = kmeans.centre_table(points.sparkSession, kept)
    labelled = kmeans.label_all(points, table)
    curve = kmeans.score_models(points, kept, dims)
    return kept, labelled, curve


def pick_best(curve: DataFrame) -> DataFrame:
    """Per set, the k with the highest non-NULL silhouette; ties to the smaller k."""
    w = Window.partitionBy("set_id").orderBy(F.desc("silhouette"), "k")
    return (
        curve.where(F.col("silhouette").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("set_id", "k", "silhouette")
    )


def with_best(curve: DataFrame) -> DataFrame:
    """The curve with ``best`` true on each set's chosen row."""
    best = pick_best(curve).select("set_id", "k", F.lit(True).alias("best"))
    return curve.join(best, ["set_id", "k"], "left").withColumn("best", F.coalesce("best", F.lit(False)))


def _centres_rows(spark: SparkSession, centres: kmeans.Centres) -> DataFrame:
    return kmeans.centres_frame(spark, centres)


def _fit_table(spark: SparkSession, centres: kmeans.Centres, labelled: DataFrame) -> DataFrame:
    sizes = labelled.groupBy("set_id", "k", "cluster").agg(F.count(F.lit(1)).alias("n"))
    rows = _centres_rows(spark, centres)
    return rows.join(sizes, ["set_id", "k", "cluster"], "left").select(
        "set_id", "cluster", "center", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def kmeans_fit(spark: SparkSession, folder: str, k: int = 6, seed: int = 42) -> DataFrame:
    """k-means|| fit with k = 6 per set; numbered centres and their point counts."""
    pts = staged_points(inputs.clean(spark, folder), run_dir(spark, "kmeans_fit"))
    centres, fewer = kmeans.fit(pts, [k], D, "parallel", seed)
    table = kmeans.centre_table(spark, centres)
    return _fit_table(spark, centres, kmeans.label_all(pts, table))


def kmeans_fit_first(spark: SparkSession, folder: str, k: int = 6) -> DataFrame:
    """k-means from each set's first k points by point_id; numbered centres and counts."""
    pts = staged_points(inputs.clean(spark, folder), run_dir(spark, "kmeans_fit_first"))
    centres, _ = kmeans.fit(pts, [k], D, "first")
    table = kmeans.centre_table(spark, centres)
    return _fit_table(spark, centres, kmeans.label_all(pts, table))


def k_sweep_first(spark: SparkSession, folder: str) -> DataFrame:
    """Deterministic silhouette curve for k = 2..9 per set, with non-empty cluster counts."""
    pts = staged_points(inputs.clean(spark, folder), run_dir(spark, "k_sweep_first"))
    _, _, curve = sweep(pts, SWEEP_KS, "first")
    return curve.select("set_id", "k", "silhouette", "clusters")


def k_sweep(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Randomised silhouette curve for k = 2..9 per set."""
    pts = staged_points(inputs.clean(spark, folder), run_dir(spark, "k_sweep"))
    _, _, curve = sweep(pts, SWEEP_KS, "parallel", seed)
    return curve.select("set_id", "k", "silhouette")


def best_k(spark: SparkSession, folder: str) -> DataFrame:
    """The best k of each set's deterministic silhouette curve."""
    return pick_best(k_sweep_first(spark, folder))


def choose_k(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Randomised sweep with the chosen k marked per set."""
    pts = staged_points(inputs.clean(spark, folder), run_dir(spark, "choose_k"))
    _, _, curve = sweep(pts, SWEEP_KS, "parallel", seed)
    return with_best(curve.select("set_id", "k", "silhouette"))


def _winning(points: DataFrame, centres: kmeans.Centres, curve: DataFrame) -> DataFrame:
    """Each point with its label in the chosen model of its set only."""
    best = {(row.set_id, row.k) for row in pick_best(curve).select("set_id", "k").collect()}
    return kmeans.label_all(points, kmeans.centre_table(points.sparkSession, {key: centres[key] for key in best}))


def cluster_points(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Choose k per set, keep the winning labelling; write membership and centres."""
    out = run_dir(spark, "cluster_points")
    pts = staged_points(inputs.clean(spark, folder), out)
    centres, _, curve = sweep(pts, SWEEP_KS, "parallel", seed)
    curve = curve.cache()
    best = pick_best(curve).select("set_id", "k")
    rows = _centres_rows(spark, centres).join(F.broadcast(best), ["set_id", "k"])
    rows.select("set_id", "cluster", "center").write.mode("errorifexists").parquet(f"{out}/centres")
    _winning(pts, centres, curve).select("point_id", "set_id", "cluster").write.mode("errorifexists").parquet(f"{out}/members")
    curve.unpersist()
    return spark.read.parquet(f"{out}/members")


def structure(
    spark: SparkSession,
    clean: DataFrame,
    out: str,
    set_ids: Sequence[int] | None = None,
    init: str = "parallel",
    seed: int = 42,
    ks: Sequence[int] = SWEEP_KS,
) -> DataFrame:
    """The whole analysis of a clean point table: choose k by silhouette, cluster, then
    name and measure every object.  Writes the report, the chosen k and the curve to ``out``.
    """
    if set_ids is not None:
        clean = clean.where(F.col("set_id").isin(list(set_ids)))
    return structure_points(staged_points(clean, out), out, init=init, seed=seed, ks=ks)


def structure_points(
    pts: DataFrame,
    out: str,
    init: str = "parallel",
    seed: int = 42,
    ks: Sequence[int] = SWEEP_KS,
    dims: int = D,
) -> DataFrame:
    """The analysis of staged (set_id, point_id, point) rows, writing below ``out``."""
    spark = pts.sparkSession
    centres, _, curve = sweep(pts, ks, init, seed, dims=dims)
    curve = stage(curve, f"{out}/curve")
    chosen = pick_best(curve)
    chosen.write.mode("errorifexists").parquet(f"{out}/chosen_k")
    members = stage(_winning(pts, centres, curve).select("set_id", "point_id", "cluster", "point"), f"{out}/members")
    best = chosen.select("set_id", "k")
    fitted = _centres_rows(spark, centres).join(F.broadcast(best), ["set_id", "k"]).select("set_id", "cluster", "center")
    geometry = shape.cluster_geometry(members, dims)
    report = shape.shape_report(geometry, fitted)
    report.write.mode("errorifexists").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def structure_report(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Choose k with randomised fits and report every object of every set."""
    return structure(spark, inputs.clean(spark, folder), run_dir(spark, "structure_report"), seed=seed)


def structure_report_first(spark: SparkSession, folder: str) -> DataFrame:
    """The same analysis from deterministic starts: every run gives the same report."""
    return structure(spark, inputs.clean(spark, folder), run_dir(spark, "structure_report_first"), init="first")


def mean_centres(labelled: DataFrame, dims: int = D, keys: Sequence[str] = ("set_id", "cluster")) -> DataFrame:
    """Each cluster's mean as its centre: (keys..., center)."""
    x = [F.get(F.col("point"), j) for j in range(dims)]
    return labelled.groupBy(*keys).agg(F.array(*[F.avg(v) for v in x]).alias("center"))


def report_labelled(labelled: DataFrame, dims: int = D) -> DataFrame:
    """Name and measure every cluster of an already labelled table (set_id, cluster, point),
    with each cluster's mean as its centre."""
    geometry = shape.cluster_geometry(labelled, dims)
    return shape.shape_report(geometry, mean_centres(labelled, dims))


def sweep_first_curve(points: DataFrame, ks: Sequence[int] = SWEEP_KS, dims: int = D) -> DataFrame:
    """Deterministic sweep of (set_id, point_id, point) rows: curve with ``best`` marked."""
    _, _, curve = sweep(points, ks, "first", dims=dims)
    return with_best(curve.select("set_id", "k", "silhouette"))
