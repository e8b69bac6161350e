"""Per-cluster measurements: counts, axis bounds, box extents, reaches and object sizes.

Every measure is a grouped aggregate over all clusters at once (partial aggregation on the
map side, one small shuffle of per-group buffers); no cluster is ever collected.  Points
carry their coordinates as an array column ``point`` (raw axes) or ``scores`` (principal
axes); ``dims`` is the widest vector, and positions past a vector's end are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointshape.functions.joins import small_table

KEYS = ("set_id", "cluster")


def cluster_sizes(labelled: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Points per cluster, for clusters with at least one point."""
    return labelled.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def _ranges(df: DataFrame, col: str, dims: int, keys: Sequence[str]) -> DataFrame:
    aggs = []
    for j in range(dims):
        aggs += [F.min(F.get(F.col(col), j)).alias(f"lo_{j}"), F.max(F.get(F.col(col), j)).alias(f"hi_{j}")]
    per = df.groupBy(*keys).agg(*aggs)
    rows = F.array(
        *[F.struct(F.lit(j).alias("axis"), F.col(f"lo_{j}").alias("lo"), F.col(f"hi_{j}").alias("hi")) for j in range(dims)]
    )
    return per.select(*keys, F.inline(rows)).where(F.col("lo").isNotNull())


def axis_bounds(labelled: DataFrame, dims: int, keys: Sequence[str] = KEYS, col: str = "point") -> DataFrame:
    """Smallest and largest coordinate per (cluster, axis)."""
    return _ranges(labelled, col, dims, keys).select(*keys, "axis", "lo", "hi")


def box_extents(bounds: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Sides of the axis-aligned bounding box: ``hi - lo`` per axis."""
    return bounds.select(*keys, "axis", (F.col("hi") - F.col("lo")).alias("extent"))


def center_to_max(bounds: DataFrame, centres: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """``abs(hi - c_axis)`` per axis, where ``c`` is the cluster's centre."""
    table = small_table(centres.select(*keys, "center"))
    joined = bounds.join(table, list(keys))
    return joined.select(
        *keys, "axis", F.abs(F.col("hi") - F.get(F.col("center"), F.col("axis"))).alias("reach")
    )


def cube_side(reaches: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Side of a cube-shaped cluster: twice the mean reach over the axes."""
    return reaches.groupBy(*keys).agg((2 * F.avg("reach")).alias("side"))


def principal_extents(scored: DataFrame, dims: int, keys: Sequence[str] = KEYS) -> DataFrame:
    """Range of each principal score per cluster: ``max z_j - min z_j``."""
    return _ranges(scored, "scores", dims, keys).select(
        *keys, F.col("axis").alias("component"), (F.col("hi") - F.col("lo")).alias("extent")
    )


def _first_two(extents: DataFrame, keys: Sequence[str]) -> DataFrame:
    return extents.groupBy(*keys).agg(
        F.max(F.when(F.col("component") == 0, F.col("extent"))).alias("e0"),
        F.max(F.when(F.col("component") == 1, F.col("extent"))).alias("e1"),
    )


def rectangle_size(extents: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Length and width: the ranges of the first two principal scores."""
    return _first_two(extents, keys).select(*keys, F.col("e0").alias("length"), F.col("e1").alias("width"))


def cuboid_size(extents: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Height from the first range; base side ``sqrt(E_1^2 / 2)``, E_1 taken as the base diagonal."""
    return _first_two(extents, keys).select(
        *keys, F.col("e0").alias("height"), F.sqrt(F.col("e1") * F.col("e1") / 2).alias("side")
    )


def circle_radius(extents: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Radius: half the range of the first principal score."""
    return _first_two(extents, keys).select(*keys, (F.col("e0") / 2).alias("radius"))


def segment_length(extents: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Length: the range of the first principal score."""
    return _first_two(extents, keys).select(*keys, F.col("e0").alias("length"))


def approx_axis_quantiles(
    labelled: DataFrame, dims: int, keys: Sequence[str] = KEYS, accuracy: int = 10_000
) -> DataFrame:
    """Approximate quartiles of every axis per cluster, from mergeable quantile sketches.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at most
    ``n / accuracy``), so a huge cluster costs no more memory than a small one.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for j in range(dims):
        aggs.append(
            F.percentile_approx(F.get(F.col("point"), j), [0.25, 0.5, 0.75], accuracy).alias(f"q_{j}")
        )
    per = labelled.groupBy(*keys).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(j).alias("axis"), F.col(f"q_{j}").alias("q")) for j in range(dims)])
    return per.select(*keys, "n", F.inline(rows)).select(
        *keys, "axis", "n",
        F.get(F.col("q"), 0).alias("q1"), F.get(F.col("q"), 1).alias("q2"), F.get(F.col("q"), 2).alias("q3"),
    )
