"""Naming and measuring the object behind each cluster.

Two passes over the points cover any number of clusters: the first aggregates the
covariance of every cluster (see ``pca``), the second rotates each point onto its
cluster's components and aggregates raw bounds, principal ranges and the ellipse ratio
``R = max(z_0^2 / l_0 + z_1^2 / l_1)`` in one grouped aggregate.

Shape rule, by intrinsic dimension: 0 point; 1 segment; 2 circle when R < 5, else
rectangle; 3 cuboid; 4 or more cube when the smallest raw extent is at least 0.9 times the
largest, else box.  For uniform samples R tends to 2 on a ring, 4 on a disc and 6 on a
filled rectangle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointshape.functions.joins import small_table
from pointshape.functions.vectors import dot
from pointshape.operators.pca import DIMENSION_THRESHOLD, describe, pca_fit

KEYS = ("set_id", "cluster")

# Ellipse ratio below which a two-dimensional object is a circle rather than a rectangle.
CIRCLE_RATIO = 5.0
# Smallest-to-largest raw extent ratio from which a full-dimensional object is a cube.
CUBE_RATIO = 0.9


def cluster_geometry(
    labelled: DataFrame,
    dims: int,
    keys: Sequence[str] = KEYS,
    col: str = "point",
    threshold: float = DIMENSION_THRESHOLD,
) -> DataFrame:
    """Per group: n, dimension, eigenvalues, raw ``lo``/``hi`` arrays, principal
    ``extents`` and the ellipse ratio ``R``."""
    pca = pca_fit(labelled, dims, keys, col)
    model = small_table(
        describe(pca, keys, threshold).join(pca.select(*keys, "eigenvalues", "components"), list(keys))
    )
    joined = labelled.join(model.select(*keys, "mean", "eigenvalues", "components"), list(keys))
    centred = F.zip_with(F.col(col), F.col("mean"), lambda p, m: p - m)
    scored = joined.withColumn("_z", F.transform(F.col("components"), lambda c: dot(c, centred)))
    z0, z1 = F.get(F.col("_z"), 0), F.get(F.col("_z"), 1)
    l0, l1 = F.get(F.col("eigenvalues"), 0), F.get(F.col("eigenvalues"), 1)
    ratio = F.try_divide(z0 * z0, l0) + F.try_divide(z1 * z1, l1)
    x = [F.get(F.col(col), j) for j in range(dims)]
    z = [F.get(F.col("_z"), j) for j in range(dims)]
    agg = scored.groupBy(*keys).agg(
        F.array(*[F.min(v) for v in x]).alias("lo"),
        F.array(*[F.max(v) for v in x]).alias("hi"),
        F.array(*[F.max(v) - F.min(v) for v in z]).alias("extents"),
        F.max(ratio).alias("R"),
    )
    return agg.join(model.select(*keys, "n", "dimension", "shares"), list(keys))


def _width(lo: Column) -> Column:
    return F.size(F.filter(lo, lambda v: v.isNotNull()))


def shape_of(geometry: DataFrame) -> Column:
    """The shape name from a row of ``cluster_geometry``."""
    box = F.zip_with(F.col("hi"), F.col("lo"), lambda h, l: h - l)
    box = F.filter(box, lambda v: v.isNotNull())
    cube = F.array_min(box) >= CUBE_RATIO * F.array_max(box)
    d = F.col("dimension")
    return (
        F.when(d == 0, "point")
        .when(d == 1, "segment")
        .when(d == 2, F.when(F.coalesce(F.col("R") < CIRCLE_RATIO, F.lit(False)), "circle").otherwise("rectangle"))
        .when(d == 3, "cuboid")
        .when(cube, "cube")
        .otherwise("box")
    )


def classify_shape(geometry: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per group: dimension and shape name."""
    return geometry.select(*keys, "dimension", shape_of(geometry).alias("shape"))


def shape_report(geometry: DataFrame, centres: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """One row per (group, measure) with the size formula that suits the group's shape.

    point: length 0; segment: length = E_0; circle: radius = E_0 / 2; rectangle: length =
    E_0, width = E_1; cuboid: height = E_0, side = sqrt(E_1^2 / 2); cube: side = twice the
    mean over axes of |hi_j - c_j| with ``c`` the cluster's centre; box: extent_j = hi_j - lo_j.
    """
    table = small_table(centres.select(*keys, F.col("center").alias("_c")))
    g = geometry.join(table, list(keys), "left").withColumn("shape", shape_of(geometry))
    e0, e1 = F.get(F.col("extents"), 0), F.get(F.col("extents"), 1)
    width = _width(F.col("lo"))
    reach = F.transform(F.slice(F.col("hi"), 1, width), lambda h, i: F.abs(h - F.get(F.col("_c"), i)))
    cube_side = 2 * F.aggregate(reach, F.lit(0.0), lambda acc, v: acc + v) / width
    box = F.transform(
        F.slice(F.zip_with(F.col("hi"), F.col("lo"), lambda h, l: h - l), 1, width),
        lambda v, i: F.struct(F.concat(F.lit("extent_"), i.cast("string")).alias("measure"), v.alias("value")),
    )

    def m(name: str, value: Column) -> Column:
        return F.array(F.struct(F.lit(name).alias("measure"), value.cast("double").alias("value")))

    shape = F.col("shape")
    rows = (
        F.when(shape == "point", m("length", F.lit(0.0)))
        .when(shape == "segment", m("length", e0))
        .when(shape == "circle", m("radius", e0 / 2))
        .when(shape == "rectangle", F.concat(m("length", e0), m("width", e1)))
        .when(shape == "cuboid", F.concat(m("height", e0), m("side", F.sqrt(e1 * e1 / 2))))
        .when(shape == "cube", m("side", cube_side))
        .otherwise(box)
    )
    return g.select(*keys, "n", "dimension", "shape", F.inline(rows))
