"""Jobs that refit the sets' clusters and publish the centres as new model versions.

Published versions are kept in a lasting table of their own, one for each job and source folder,
beside the stored ``centroid_models``.  Both together are the model table: stored versions stay as
they are, and each run adds to what earlier runs have published.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointshape.operators import kmeans
from pointshape.operators.assign import current_models
from pointshape.operators.vectors import curate_point_vectors
from pointshape.plans import inputs
from pointshape.plans.clustering import D, SWEEP_KS, staged_points
from pointshape.session import run_dir, shared_dir, stage
from pointshape.sources import tables
from pointshape.streaming.current import CurrentTable

_ROWS = "model_id long, set_id long, version int, cluster int, center array<double>, trained_at timestamp"
_CURRENT = 0  # stands for the current model among the fits of a set, which have two clusters at least


def published(spark: SparkSession, folder: str, job: str) -> CurrentTable:
    """The versions that a job has published for a source folder so far."""
    name = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]
    return CurrentTable(spark, f"{shared_dir(spark)}/published_models/{job}-{name}", lambda rows: rows)


def model_table(stored: DataFrame, table: CurrentTable) -> DataFrame:
    """Stored and published versions together."""
    return stored.unionByName(table.rows().select(stored.columns)) if table.exists() else stored


def publish(models: DataFrame, table: CurrentTable, centres: dict[int, list[list[float]]]) -> None:
    """Add the given centres as the next version of each set, all under the same time."""
    versions = {row.set_id: row.version for row in models.groupBy("set_id").agg(F.max("version").alias("version")).collect()}
    last = models.agg(F.max("model_id")).first()[0] or 0
    now = dt.datetime.now(dt.timezone.utc)
    rows = [
        (last + 1 + i, set_id, versions.get(set_id, 0) + 1, cluster, [float(x) for x in centre], now)
        for i, set_id in enumerate(sorted(centres))
        for cluster, centre in enumerate(centres[set_id])
    ]
    if rows:
        table.add(table.spark.createDataFrame(rows, _ROWS), table.next_number())


def publish_centroid_model(spark: SparkSession, folder: str, seed: int = 42, default_k: int = 6) -> DataFrame:
    """Refit every set with points and publish the centres as its next model version.

    k is the number of clusters of the set's current model, or ``default_k`` without one.
    Returns the model table after publishing.
    """
    table, stored = published(spark, folder, "publish_centroid_model"), tables.centroid_models(spark, folder)
    models = model_table(stored, table)
    sizes = {row.set_id: row["count"] for row in current_models(models).groupBy("set_id").count().collect()}
    points = staged_points(inputs.clean(spark, folder), run_dir(spark, "publish_centroid_model"))
    plan = {row.set_id: [sizes.get(row.set_id, default_k)] for row in points.select("set_id").distinct().collect()}
    centres, _ = kmeans.fit(points, plan, D, "parallel", seed)
    publish(models, table, {set_id: found for (set_id, _), found in centres.items() if found})
    return model_table(stored, table)


def points_of_all_sets(spark: SparkSession, folder: str, out: str) -> list[tuple[DataFrame, int]]:
    """Staged clean points (set_id, point_id, point) with their width: six-dimensional ones, then all others.

    Vectors are filled up with zeros to the largest width, which changes no distance.
    """
    vectors, _ = curate_point_vectors(tables.point_vectors(spark, folder), tables.point_sets(spark, folder))
    width = vectors.agg(F.max("n_dims")).first()[0]
    found = [(staged_points(inputs.clean(spark, folder), f"{out}/six"), D)]
    if width:
        filled = F.concat("coords", F.array_repeat(F.lit(0.0), F.lit(width) - F.col("n_dims")))
        rows = vectors.select("set_id", F.col("vector_id").alias("point_id"), filled.alias("point"))
        found.append((stage(rows, f"{out}/vectors", spread=True), width))
    return found


def promote_better_models(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Refit every set and publish the best fit where it separates the points better than the current model.

    Both are scored by their silhouette over the same clean points.  Returns one row per set with
    both scores and whether the new fit was published.  A set's published silhouette never falls.
    """
    table, stored = published(spark, folder, "promote_better_models"), tables.centroid_models(spark, folder)
    models = model_table(stored, table)
    current: dict[int, list] = {}
    for row in current_models(models).select("set_id", "version", "cluster", "center").orderBy("set_id", "cluster").collect():
        current.setdefault(row.set_id, []).append((row.version, list(row.center)))
    rows, better = [], {}
    for points, width in points_of_all_sets(spark, folder, run_dir(spark, "promote_better_models")):
        counts = {row.set_id: row["count"] for row in points.groupBy("set_id").count().collect()}
        fits, fewer = kmeans.fit(points, SWEEP_KS, width, "parallel", seed)
        fits = {key: centres for key, centres in fits.items() if key not in fewer and centres}
        for set_id in counts.keys() & current.keys():
            fits[set_id, _CURRENT] = [centre + [0.0] * (width - len(centre)) for _, centre in current[set_id]]
        scores = {(row.set_id, row.k): row.silhouette for row in kmeans.score_models(points, fits, width).collect()} if fits else {}
        for set_id, n in counts.items():
            old = scores.get((set_id, _CURRENT))
            new = [(-score, k) for (one, k), score in scores.items() if one == set_id and k != _CURRENT and score is not None]
            score, k = min(new, default=(None, None))
            score = None if score is None else -score
            promoted = score is not None and (old is None or score > old + 1e-9)
            if promoted:
                better[set_id] = fits[set_id, k]
            rows.append((set_id, n, current[set_id][0][0] if set_id in current else None, old, k, score, promoted))
    widths = {row.set_id: row.n_dims for row in tables.point_sets(spark, folder).select("set_id", "n_dims").collect()}
    publish(models, table, {set_id: [list(centre)[: widths[set_id]] for centre in centres] for set_id, centres in better.items()})
    return spark.createDataFrame(
        rows,
        "set_id long, n long, current_version int, current_silhouette double, candidate_k int, candidate_silhouette double, promoted boolean",
    )
