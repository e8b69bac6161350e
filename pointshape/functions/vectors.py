"""Column expressions over coordinate columns and point vectors.

All of them are built-in Spark expressions, so they run in the JVM.  Distances of
six-dimensional points are unrolled into plain arithmetic; wider vectors use the
higher-order array functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The coordinate columns of a six-dimensional point, axes 0 to 5.
AXES = ("a", "b", "c", "d", "e", "f")


def point_of(cols: Sequence[str] = AXES) -> Column:
    """Pack coordinate columns into one ``ARRAY<DOUBLE>``, in order."""
    return F.array(*[F.col(c).cast("double") for c in cols])


def axis_column(axis: Column, cols: Sequence[str] = AXES) -> Column:
    """The coordinate chosen by an integer axis column (NULL when the axis is NULL)."""
    expr = F.lit(None).cast("double")
    for j in reversed(range(len(cols))):
        expr = F.when(axis == j, F.col(cols[j])).otherwise(expr)
    return expr


def squared_distance(u: Column, v: Column, dims: int | None = None) -> Column:
    """Squared Euclidean distance of two equally long arrays, summed over axes in order."""
    if dims is not None:
        terms = [(F.get(u, j) - F.get(v, j)) * (F.get(u, j) - F.get(v, j)) for j in range(dims)]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        return total
    return F.aggregate(
        F.zip_with(u, v, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, t: acc + t
    )


def dot(u: Column, v: Column) -> Column:
    """Dot product of two equally long arrays."""
    return F.aggregate(F.zip_with(u, v, lambda x, y: x * y), F.lit(0.0), lambda acc, t: acc + t)


def finite_in_cube(x: Column, side: Column) -> Column:
    """True when ``x`` is a non-null finite value inside ``[0, side]``."""
    return x.isNotNull() & ~F.isnan(x) & (x >= 0) & (x <= side)


def nearest(point: Column, centres: Column, dims: int | None = None) -> Column:
    """The nearest of ``centres`` (``ARRAY<STRUCT<cluster, center>>``) to ``point``.

    Returns ``STRUCT<d2, cluster>``; a tie in squared distance goes to the lower cluster,
    because structs compare field by field.
    """
    return F.array_min(
        F.transform(
            centres,
            lambda c: F.struct(
                squared_distance(c["center"], point, dims).alias("d2"), c["cluster"].alias("cluster")
            ),
        )
    )


def explode_axes(df: DataFrame, keys: Sequence[str], values: dict[str, Sequence[Column]]) -> DataFrame:
    """Turn per-axis column lists into one row per (keys, axis).

    ``values`` maps an output name to one column per axis; all lists have equal length.
    """
    names = list(values)
    width = len(next(iter(values.values())))
    rows = F.array(
        *[
            F.struct(F.lit(j).alias("axis"), *[values[n][j].alias(n) for n in names])
            for j in range(width)
        ]
    )
    return df.select(*keys, F.inline(rows))
