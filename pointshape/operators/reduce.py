"""Points as coordinates on the low-dimensional objects they lie on, and back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointshape.functions.joins import small_table
from pointshape.functions.vectors import dot
from pointshape.operators import pca as P


def object_basis(labelled: DataFrame, width: int, keys: Sequence[str] = P.KEYS) -> DataFrame:
    """Each cluster's count, mean, components and dimension, and its ``spread``.

    The spread is the root of the mean squared distance from the cluster's points to their mean.
    """
    fit = P.pca_fit(labelled, width, keys)
    total = F.aggregate("eigenvalues", F.lit(0.0), lambda total, value: total + value)
    dimension = P.dimension_of(P.shares_of(F.col("eigenvalues"), F.col("n")))
    return fit.select(*keys, "n", "mean", "components", dimension.alias("dimension"), F.sqrt(total * (F.col("n") - 1) / F.col("n")).alias("spread"))


def _along(coords: Column, components: Column, start: Column) -> Column:
    """``start`` plus each component times its coordinate."""
    steps = F.arrays_zip(coords.alias("x"), F.slice(components, 1, F.size(coords)).alias("of"))
    return F.aggregate(steps, start, lambda at, step: F.zip_with(at, step["of"], lambda a, b: a + step["x"] * b))


def reduce_points(labelled: DataFrame, basis: DataFrame, keys: Sequence[str] = P.KEYS) -> DataFrame:
    """Add ``dimension``, ``coords`` (as many principal coordinates) and ``residual``, the distance that is lost."""
    names = {key: f"_of_{key}" for key in keys}
    known = basis.dropna(subset=list(keys)).select(*(F.col(k).alias(n) for k, n in names.items()), "dimension", "mean", "components")
    # A plain equality also tests each point's cluster for NULL, and so finds its nearest centre twice.
    rows = labelled.join(small_table(known), [F.col(k).eqNullSafe(F.col(n)) for k, n in names.items()])
    rows = rows.withColumn("centred", F.zip_with("point", "mean", lambda x, m: x - m))
    first = F.slice("components", 1, F.col("dimension"))
    rows = rows.withColumn("coords", F.transform(first, lambda c: dot(c, F.col("centred"))))
    none = F.transform("mean", lambda _: F.lit(0.0))
    lost = F.zip_with("centred", _along(F.col("coords"), F.col("components"), none), lambda a, b: a - b)
    residual = F.sqrt(F.aggregate(lost, F.lit(0.0), lambda total, x: total + x * x))
    others = [c for c in labelled.columns if c not in keys]
    return rows.select(*keys, *others, "dimension", "coords", residual.alias("residual"))


def rebuild_points(reduced: DataFrame, basis: DataFrame, keys: Sequence[str] = P.KEYS) -> DataFrame:
    """Add ``rebuilt``, the place in the original space that reduced coordinates stand for."""
    model = small_table(basis.select(*keys, "mean", "components"))
    rebuilt = _along(F.col("coords"), F.col("components"), F.col("mean"))
    return reduced.join(model, list(keys)).withColumn("rebuilt", rebuilt).drop("mean", "components")
