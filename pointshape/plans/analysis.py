"""Jobs over clean points labelled by each set's current published model.

The model (centres, or per-cluster statistics derived from the points) is always a small
broadcast table; the points are labelled and measured where they lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointshape.functions.vectors import AXES
from pointshape.operators import assign, density, measure, pca, shape, silhouette, views
from pointshape.plans import inputs
from pointshape.session import run_dir, stage
from pointshape.sources import tables

D = len(AXES)


def _models(spark: SparkSession, folder: str) -> DataFrame:
    return tables.centroid_models(spark, folder)


def _staged_labelled(spark: SparkSession, folder: str, job: str) -> DataFrame:
    """Labelled points written once for jobs that pass over them more than once, so the
    curation shuffle runs once and later passes read a compact table."""
    return stage(inputs.labelled(spark, folder), f"{run_dir(spark, job)}/labelled", spread=True)


def cluster_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Current model centres, one row per (set, cluster, axis)."""
    return assign.cluster_centers(_models(spark, folder))


def kmeans_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Clean points labelled with the nearest centre of their set's current model."""
    return assign.kmeans_assign(inputs.clean(spark, folder), _models(spark, folder))


def score_points(spark: SparkSession, folder: str) -> DataFrame:
    """Score clean points against the current model and write the scores by set."""
    out = run_dir(spark, "score_points")
    scores = assign.score_points(inputs.clean(spark, folder), _models(spark, folder))
    scores.write.mode("errorifexists").partitionBy("set_id").parquet(f"{out}/scores")
    back = spark.read.parquet(f"{out}/scores")
    return back.select("point_id", F.col("set_id").cast("bigint").alias("set_id"), "model_id", "cluster", "distance")


def kmeans_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Sum and mean of squared distances to the nearest current centre, per set."""
    return assign.kmeans_cost(inputs.clean(spark, folder), _models(spark, folder))


def partition_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Adjusted Rand index between the current and the previous model, per set."""
    return assign.partition_agreement(inputs.clean(spark, folder), _models(spark, folder))


def cluster_members(spark: SparkSession, folder: str, set_id: int | None = None, cluster: int = 0) -> DataFrame:
    """Clean points of one cluster of one set (by default the largest set's cluster 0)."""
    lab = inputs.labelled(spark, folder)
    if set_id is None:
        set_id = (
            lab.groupBy("set_id").count().orderBy(F.desc("count"), "set_id").first()["set_id"]
        )
    return lab.where((F.col("set_id") == set_id) & (F.col("cluster") == cluster)).select("point_id", *AXES)


def cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Points per current-model cluster."""
    return measure.cluster_sizes(inputs.labelled(spark, folder))


def axis_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest and largest coordinate per cluster and axis."""
    return measure.axis_bounds(inputs.labelled(spark, folder), D)


def box_extents(spark: SparkSession, folder: str) -> DataFrame:
    """Sides of each cluster's axis-aligned bounding box."""
    return measure.box_extents(axis_bounds(spark, folder))


def _current_centres(spark: SparkSession, folder: str) -> DataFrame:
    return assign.current_models(_models(spark, folder)).select("set_id", "cluster", "center")


def center_to_max(spark: SparkSession, folder: str) -> DataFrame:
    """How far the largest coordinate reaches from the published centre, per cluster and axis."""
    return measure.center_to_max(axis_bounds(spark, folder), _current_centres(spark, folder))


def cube_side(spark: SparkSession, folder: str) -> DataFrame:
    """Cube side estimate: twice the mean reach from the centre."""
    return measure.cube_side(center_to_max(spark, folder))


def approx_axis_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of every axis per cluster."""
    return measure.approx_axis_quantiles(inputs.labelled(spark, folder), D)


def silhouette_score(spark: SparkSession, folder: str) -> DataFrame:
    """Mean squared-Euclidean silhouette of the current labelling, per set."""
    return silhouette.silhouette_score(_staged_labelled(spark, folder, "silhouette_score"), D).select("set_id", "silhouette")


def silhouette_sample_check(spark: SparkSession, folder: str, fraction: float = 0.1) -> DataFrame:
    """Each set's silhouette over a repeatable sample of its points, and its error against all of them."""
    scored = silhouette.point_silhouettes(_staged_labelled(spark, folder, "silhouette_sample_check"), D)
    kept = views.in_sample(fraction)
    totals = scored.groupBy("set_id").agg(
        F.count("*").alias("n"), F.avg("silhouette").alias("silhouette"),
        F.count_if(kept).alias("sample_n"), F.avg(F.when(kept, F.col("silhouette"))).alias("estimate"),
    )
    return totals.withColumn("error", F.col("estimate") - F.col("silhouette"))


def silhouette_by_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Mean silhouette of each cluster's points."""
    return silhouette.silhouette_by_cluster(_staged_labelled(spark, folder, "silhouette_by_cluster"), D)


def point_silhouettes(spark: SparkSession, folder: str) -> DataFrame:
    """Every labelled point's a, b and silhouette."""
    return silhouette.point_silhouettes(_staged_labelled(spark, folder, "point_silhouettes"), D).select(
        "point_id", "set_id", "cluster", "a", "b", "silhouette"
    )


def pca_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Principal components of every cluster at once."""
    return pca.pca_fit(_staged_labelled(spark, folder, "pca_fit"), D)


def cluster_covariance(spark: SparkSession, folder: str) -> DataFrame:
    """Sample covariance cells (i <= j) of every cluster."""
    return pca.covariance_cells(pca.covariance(_staged_labelled(spark, folder, "cluster_covariance"), D), D)


def center_points(spark: SparkSession, folder: str) -> DataFrame:
    """Points minus their cluster mean."""
    return pca.center_points(_staged_labelled(spark, folder, "center_points"), D).select("point_id", "set_id", "cluster", "centered")


def pca_project(spark: SparkSession, folder: str) -> DataFrame:
    """Principal scores of every labelled point and their norm."""
    lab = _staged_labelled(spark, folder, "pca_project")
    return pca.pca_project(lab, pca.pca_fit(lab, D)).select("point_id", "set_id", "cluster", "scores", "norm")


def explained_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Variance share and running total per cluster and component."""
    return pca.explained_variance(pca_fit(spark, folder))


def intrinsic_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Number of components carrying almost all of each cluster's variance."""
    return pca.intrinsic_dimension(explained_variance(spark, folder))


def describe_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Per cluster: count, mean, variance shares and intrinsic dimension."""
    return pca.describe(pca_fit(spark, folder))


def principal_extents(spark: SparkSession, folder: str) -> DataFrame:
    """Range of each principal score per cluster."""
    lab = _staged_labelled(spark, folder, "principal_extents")
    return measure.principal_extents(pca.pca_project(lab, pca.pca_fit(lab, D)), D)


def rectangle_size(spark: SparkSession, folder: str) -> DataFrame:
    """Each cluster measured as a rectangle."""
    return measure.rectangle_size(principal_extents(spark, folder))


def cuboid_size(spark: SparkSession, folder: str) -> DataFrame:
    """Each cluster measured as a square-based cuboid."""
    return measure.cuboid_size(principal_extents(spark, folder))


def circle_radius(spark: SparkSession, folder: str) -> DataFrame:
    """Each cluster measured as a circle."""
    return measure.circle_radius(principal_extents(spark, folder))


def segment_length(spark: SparkSession, folder: str) -> DataFrame:
    """Each cluster measured as a segment."""
    return measure.segment_length(principal_extents(spark, folder))


def scatter_raw(spark: SparkSession, folder: str, axes: tuple[int, ...] = (0, 1, 2)) -> DataFrame:
    """Plot data on raw axes for every labelled point."""
    from pointshape.operators.views import scatter

    return scatter(inputs.labelled(spark, folder), "point", axes)


def scatter_sample(spark: SparkSession, folder: str, fraction: float = 0.1) -> DataFrame:
    """A repeatable ``fraction`` of the raw plot data, chosen by a hash of point_id."""
    from pointshape.operators.views import thin

    return thin(scatter_raw(spark, folder), fraction)


def scatter_pca(spark: SparkSession, folder: str, components: tuple[int, ...] = (0, 1, 2)) -> DataFrame:
    """Plot data in each cluster's principal-component space."""
    from pointshape.operators.views import scatter

    lab = _staged_labelled(spark, folder, "scatter_pca")
    return scatter(pca.pca_project(lab, pca.pca_fit(lab, D)), "scores", components)


def classify_shape(spark: SparkSession, folder: str) -> DataFrame:
    """The shape name of every current-model cluster."""
    return shape.classify_shape(shape.cluster_geometry(_staged_labelled(spark, folder, "classify_shape"), D))


def shape_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every current-model cluster named and measured."""
    geometry = shape.cluster_geometry(_staged_labelled(spark, folder, "shape_report"), D)
    return shape.shape_report(geometry, _current_centres(spark, folder))



def _curated_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Curated points (before the exclusion rule) scored against the current model."""
    return assign.score_points(inputs.curated(spark, folder).select("point_id", "set_id", *AXES), _models(spark, folder))


def find_outliers(spark: SparkSession, folder: str, factor: float = 3.0) -> DataFrame:
    """Points beyond ``factor`` times their cluster's exact median distance."""
    from pointshape.operators import outliers

    scores = stage(_curated_scores(spark, folder), f"{run_dir(spark, 'find_outliers')}/scores")
    return outliers.find_outliers(scores, factor).select(
        "point_id", "set_id", "cluster", "distance", "ratio"
    )


def find_outliers_approx(spark: SparkSession, folder: str, factor: float = 3.0) -> DataFrame:
    """Points beyond ``factor`` times their cluster's sketched median distance."""
    from pointshape.operators import outliers

    return outliers.find_outliers_approx(_curated_scores(spark, folder), factor).select(
        "point_id", "set_id", "cluster", "distance"
    )


def outlier_rule_check(spark: SparkSession, folder: str, factor: float = 3.0) -> DataFrame:
    """Per set with a rule and a model: curated points, rule exclusions, distance flags and both."""
    from pointshape.operators import outliers
    from pointshape.operators.curate import excluded_by_rule

    sets = tables.point_sets(spark, folder)
    rules = F.broadcast(
        sets.where(F.col("exclude_axis").isNotNull()).select("set_id", "exclude_axis", "exclude_values")
    )
    scores = stage(_curated_scores(spark, folder), f"{run_dir(spark, 'outlier_rule_check')}/scores")
    flagged = outliers.find_outliers(scores, factor).select("point_id", F.lit(True).alias("flagged"))
    cur = inputs.curated(spark, folder).join(rules, "set_id")
    cur = cur.join(scores.select("point_id"), "point_id", "left_semi")
    marked = cur.withColumn("excluded", excluded_by_rule()).join(flagged, "point_id", "left")
    f = F.coalesce(F.col("flagged"), F.lit(False))
    return marked.groupBy("set_id").agg(
        F.count(F.lit(1)).alias("point_count"),
        F.count_if(F.col("excluded")).alias("excluded"),
        F.count_if(f).alias("flagged"),
        F.count_if(F.col("excluded") & f).alias("in_both"),
    )


def find_objects_by_density(spark: SparkSession, folder: str) -> DataFrame:
    """Every set's objects and stray points from where its curated points lie densely, without a model."""
    return density.find_objects(inputs.curated(spark, folder), tables.point_sets(spark, folder))
