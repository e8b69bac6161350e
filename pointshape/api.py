"""The analysis steps as DataFrame functions, for tables of points without set keys.

A table here is any DataFrame with a vector column ``point`` (see ``assemble_vector``);
``set_id`` is optional and a table without it is treated as one point set.  Labelled
tables carry ``cluster``.  Each function is a thin adapter over the grouped operators,
so every step runs for all sets and clusters at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointshape.functions.vectors import point_of
from pointshape.operators import assign, kmeans, measure, outliers, pca, shape, silhouette
from pointshape.operators.views import scatter, thin
from pointshape.plans import clustering
from pointshape.sources import lines as L

KEYS = ("set_id", "cluster")


def _with_set(df: DataFrame) -> tuple[DataFrame, bool]:
    if "set_id" in df.columns:
        return df, False
    return df.withColumn("set_id", F.lit(0).cast("long")), True


def _drop_set(df: DataFrame, added: bool) -> DataFrame:
    return df.drop("set_id") if added else df


def _dims(df: DataFrame, col: str = "point") -> int:
    return int(df.select(F.max(F.size(col))).first()[0] or 0)


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files, one row per line: ``value``."""
    return spark.read.text(path)


def parse_points(lines: DataFrame, names: Sequence[str], sep: str = ",") -> DataFrame:
    """Split each line on ``sep`` and read its first ``len(names)`` fields as doubles.

    Fields follow the number rule of ``sources.lines``; extra fields are ignored.  A short
    line or a field that is not a number raises an error naming the line.
    """
    import re

    fields = F.split(F.col("value"), re.escape(sep), -1)
    cols = []
    for j, name in enumerate(names):
        v = L.to_number(L.strip(F.get(fields, j)))
        bad = F.concat(F.lit(f"field {j} is not a number in line: "), F.col("value"))
        cols.append(F.when(v.isNull(), F.raise_error(bad)).otherwise(v).alias(name))
    return lines.select(*cols)


def export_points(df: DataFrame, path: str, format: str = "parquet", partition_by: Sequence[str] = ()) -> None:
    """Write all points for outside tools (``parquet``, ``csv`` without header, ...)."""
    writer = df.write.mode("errorifexists").format(format)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if format == "csv":
        writer = writer.option("header", False)
    writer.save(path)


def assemble_vector(df: DataFrame, cols: Sequence[str], out: str = "point") -> DataFrame:
    """Pack numeric columns into one vector, in order; NULL, NaN or infinite values raise."""
    vec = point_of(cols)
    bad = F.exists(vec, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    msg = F.lit("a coordinate is NULL, NaN or infinite")
    return df.withColumn(out, F.when(bad, F.raise_error(msg)).otherwise(vec))


def select_axes(df: DataFrame, axes: Sequence[int], col: str = "point") -> DataFrame:
    """Coordinates by position, as ``x<j>`` columns (NULL past a vector's end)."""
    return df.select(*[c for c in df.columns if c != col], *[F.get(F.col(col), j).alias(f"x{j}") for j in axes])


def exclude_values(df: DataFrame, col: str, values: Sequence[float]) -> DataFrame:
    """Drop rows whose ``col`` equals one of ``values`` (NULL dropped, NaN kept)."""
    return df.where(~F.col(col).isin(list(values)))


def cluster_members(df: DataFrame, cluster_id: int) -> DataFrame:
    """The rows of one cluster."""
    return df.where(F.col("cluster") == cluster_id)


def preview(df: DataFrame, n: int = 5, order_by: str | None = None) -> DataFrame:
    """``n`` rows; ordered by ``order_by`` for a repeatable result."""
    return (df.orderBy(order_by) if order_by else df).limit(n)


def kmeans_fit(
    df: DataFrame, k: int, init: str = "parallel", seed: int = 42, max_iter: int = 20, tol: float = 1e-4,
    order_by: str | None = None,
) -> DataFrame:
    """Fit k-means per set; centres table (set_id, cluster, center), numbered lexicographically."""
    pts, added = _with_set(df)
    key = order_by or "point_id"
    if key not in pts.columns:
        pts = pts.withColumn(key, F.monotonically_increasing_id())
    rows = pts.select("set_id", F.col(key).alias("point_id"), "point")
    centres, _ = kmeans.fit(rows, [k], _dims(rows), init, seed, max_iter, tol)
    table = kmeans.centres_frame(df.sparkSession, centres).drop("k")
    return _drop_set(table, added)


def kmeans_assign(df: DataFrame, centers: DataFrame) -> DataFrame:
    """Add ``cluster``: the nearest centre (ties to the lower cluster)."""
    pts, added = _with_set(df)
    cen, _ = _with_set(centers)
    return _drop_set(assign.label_points(pts, cen.select("set_id", "cluster", "center")).drop("d2"), added)


def cluster_centers(centers: DataFrame) -> DataFrame:
    """One row per (cluster, axis) with the centre's coordinate."""
    keys = [c for c in ("set_id", "cluster") if c in centers.columns]
    return centers.select(*keys, F.posexplode("center").alias("axis", "value"))


def silhouette_score(df: DataFrame) -> DataFrame:
    """Mean silhouette under squared Euclidean distance, per set."""
    pts, added = _with_set(df)
    return _drop_set(silhouette.silhouette_score(pts, _dims(pts)).drop("clusters"), added)


def k_sweep(df: DataFrame, ks: Sequence[int] = range(2, 10), init: str = "parallel", seed: int = 42,
            order_by: str | None = None) -> DataFrame:
    """Fit and score every k: (set_id, k, silhouette, clusters)."""
    pts, added = _with_set(df)
    key = order_by or "point_id"
    if key not in pts.columns:
        pts = pts.withColumn(key, F.monotonically_increasing_id())
    rows = pts.select("set_id", F.col(key).alias("point_id"), "point")
    _, _, curve = clustering.sweep(rows, list(ks), init, seed, dims=_dims(rows))
    return _drop_set(curve, added)


def best_k(sweep: DataFrame) -> DataFrame:
    """The best-scoring k per set, ties to the smaller k."""
    s, added = _with_set(sweep)
    return _drop_set(clustering.pick_best(s), added)


def center_points(df: DataFrame) -> DataFrame:
    """Add ``centered``: the point minus its cluster's mean."""
    pts, added = _with_set(df)
    return _drop_set(pca.center_points(pts, _dims(pts)), added)


def pca_fit(df: DataFrame, n_components: int | None = None) -> DataFrame:
    """Principal components per cluster; ``n_components`` components kept (all by default).

    Eigenvalues are always all kept, so variance shares refer to the total variance.
    """
    pts, added = _with_set(df)
    d = _dims(pts)
    if n_components is not None and n_components > d:
        raise ValueError(f"{n_components} components asked for {d} dimensions")
    model = pca.pca_fit(pts, d)
    if n_components is not None:
        model = model.withColumn("components", F.slice("components", 1, n_components))
    return _drop_set(model, added)


def pca_project(df: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``scores`` and ``norm``: rotation onto the cluster's components."""
    pts, added = _with_set(df)
    m, _ = _with_set(model)
    return _drop_set(pca.pca_project(pts, m), added)


def explained_variance(model: DataFrame) -> DataFrame:
    """Share of variance per component with running totals."""
    m, added = _with_set(model)
    return _drop_set(pca.explained_variance(m), added)


def intrinsic_dimension(model: DataFrame, threshold: float = pca.DIMENSION_THRESHOLD) -> DataFrame:
    """Number of components carrying ``threshold`` of each cluster's variance."""
    m, added = _with_set(model)
    return _drop_set(pca.intrinsic_dimension(pca.explained_variance(m), threshold=threshold), added)


def _grouped(fn):
    def run(df: DataFrame, *args) -> DataFrame:
        pts, added = _with_set(df)
        return _drop_set(fn(pts, *args), added)

    run.__doc__ = fn.__doc__
    return run


cluster_sizes = _grouped(measure.cluster_sizes)


def axis_bounds(df: DataFrame) -> DataFrame:
    """Smallest and largest coordinate per cluster and axis."""
    pts, added = _with_set(df)
    return _drop_set(measure.axis_bounds(pts, _dims(pts)), added)


def box_extents(df: DataFrame) -> DataFrame:
    """Sides of each cluster's axis-aligned bounding box."""
    pts, added = _with_set(df)
    return _drop_set(measure.box_extents(measure.axis_bounds(pts, _dims(pts))), added)


def center_to_max(df: DataFrame, centers: DataFrame) -> DataFrame:
    """``abs(max x_j - c_j)`` per cluster and axis."""
    pts, added = _with_set(df)
    cen, _ = _with_set(centers)
    return _drop_set(measure.center_to_max(measure.axis_bounds(pts, _dims(pts)), cen), added)


def cube_side(df: DataFrame, centers: DataFrame) -> DataFrame:
    """Twice the mean reach from the centre."""
    return _grouped(measure.cube_side)(center_to_max(df, centers))


def principal_extents(df: DataFrame) -> DataFrame:
    """Range of each principal score per cluster (input: ``pca_project`` output)."""
    pts, added = _with_set(df)
    return _drop_set(measure.principal_extents(pts, _dims(pts, "scores")), added)


rectangle_size = _grouped(lambda df: measure.rectangle_size(principal_extents(df)))
cuboid_size = _grouped(lambda df: measure.cuboid_size(principal_extents(df)))
circle_radius = _grouped(lambda df: measure.circle_radius(principal_extents(df)))
segment_length = _grouped(lambda df: measure.segment_length(principal_extents(df)))


def scatter_raw(df: DataFrame, axes: Sequence[int] = (0, 1, 2), fraction: float = 1.0) -> DataFrame:
    """Plot data on raw axes; ``fraction`` below 1 keeps a repeatable share by point key."""
    pts, added = _with_set(df)
    out = scatter(pts, "point", axes)
    return _drop_set(thin(out, fraction) if fraction < 1.0 else out, added)


def scatter_pca(df: DataFrame, model: DataFrame, axes: Sequence[int] = (0, 1, 2), fraction: float = 1.0) -> DataFrame:
    """Plot data in each cluster's principal-component space."""
    pts, added = _with_set(df)
    m, _ = _with_set(model)
    out = scatter(pca.pca_project(pts, m), "scores", axes)
    return _drop_set(thin(out, fraction) if fraction < 1.0 else out, added)


def classify_shape(df: DataFrame) -> DataFrame:
    """Dimension and shape name per cluster."""
    pts, added = _with_set(df)
    return _drop_set(shape.classify_shape(shape.cluster_geometry(pts, _dims(pts))), added)


def find_outliers(df: DataFrame, centers: DataFrame, factor: float = 3.0) -> DataFrame:
    """Points farther than ``factor`` times their cluster's median distance to its centre."""
    pts, added = _with_set(df)
    cen, _ = _with_set(centers)
    lab = assign.label_points(pts, cen.select("set_id", "cluster", "center"))
    scored = lab.withColumn("distance", F.sqrt(F.greatest(F.col("d2"), F.lit(0.0)))).drop("d2")
    return _drop_set(outliers.find_outliers(scored, factor), added)


def structure_report(df: DataFrame, out: str, k: int | None = None, init: str = "parallel", seed: int = 42,
                     order_by: str | None = None) -> DataFrame:
    """The whole analysis: choose k (or use ``k``), cluster, then name and measure each object.

    Writes the report, the chosen k and the silhouette curve below ``out``.
    """
    pts, added = _with_set(df)
    key = order_by or "point_id"
    if key not in pts.columns:
        pts = pts.withColumn(key, F.monotonically_increasing_id())
    rows = pts.select("set_id", F.col(key).alias("point_id"), "point")
    ks = [k] if k else list(clustering.SWEEP_KS)
    report = clustering.structure_points(rows, out, init=init, seed=seed, ks=ks, dims=_dims(rows))
    return _drop_set(report, added)

