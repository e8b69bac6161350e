"""Principal components for every group at once.

Spark computes each group's count, mean and sample covariance in one grouped aggregate
(``covar_samp`` merges centred co-moments across partitions, so there is no cancellation
for clusters far from the origin).  Only the resulting ``d x d`` matrices, one per group,
reach Python, where NumPy decomposes them in a ``mapInPandas`` over that small table.
Points are then rotated with array expressions against the broadcast model.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pointshape.functions.joins import small_table
from pointshape.functions.vectors import dot

# The decomposition runs in Python workers; ship this module's code with the task so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEYS = ("set_id", "cluster")

# Loadings within this distance of the largest magnitude count as tied for the sign rule.
SIGN_TIE = 1e-9
# Default share of variance that the intrinsic dimension must carry.
DIMENSION_THRESHOLD = 0.999


def _pairs(dims: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(dims) for j in range(i, dims)]


# Widths above this use the co-moment path; narrower ones use Spark's own covar_samp.
WIDE = 8


def covariance(df: DataFrame, dims: int, keys: Sequence[str] = KEYS, col: str = "point") -> DataFrame:
    """Per group: n, ``mean`` and ``cov``, the upper triangle (i <= j, row by row) of the
    sample covariance matrix (NULL cells when n = 1)."""
    if dims > WIDE:
        return _wide_covariance(df, dims, keys, col)
    x = [F.get(F.col(col), j) for j in range(dims)]
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.avg(v) for v in x]).alias("mean"),
        F.array(*[F.covar_samp(x[i], x[j]) for i, j in _pairs(dims)]).alias("cov"),
    )


def _comoment_batches(key_names: list[str], dims: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            out = []
            for key, part in pdf.groupby(key_names, dropna=False, sort=False):
                x = np.stack(part["_x"].to_numpy())
                width = x.shape[1]
                x = x - np.asarray(part["_shift"].iloc[0], dtype=float)[:width]
                row = dict(zip(key_names, key if isinstance(key, tuple) else (key,)))
                row["n"] = len(x)
                row["s"] = x.sum(axis=0).tolist()
                row["m"] = (x.T @ x)[np.triu_indices(width)].tolist()
                out.append(row)
            yield pd.DataFrame(out, columns=key_names + ["n", "s", "m"])

    return run


def _finish_moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Mean and upper-triangle sample covariance from merged co-moments (one row per group)."""
    for pdf in batches:
        means, covs = [], []
        for n, shift, s, m in zip(pdf["n"], pdf["_shift"], pdf["s"], pdf["m"]):
            width = math.isqrt(2 * len(m))  # m is the upper triangle of a matrix; s is filled up to its length
            s = np.asarray(s[:width], dtype=float)
            upper = np.triu_indices(width)
            means.append((np.asarray(shift, dtype=float)[:width] + s / n).tolist())
            if n > 1:
                covs.append(((np.asarray(m, dtype=float) - np.outer(s, s)[upper] / n) / (n - 1)).tolist())
            else:
                covs.append([None] * len(m))
        yield pd.DataFrame({"_g": pdf["_g"], "n": pdf["n"], "mean": means, "cov": covs})


def _wide_covariance(df: DataFrame, dims: int, keys: Sequence[str], col: str) -> DataFrame:
    """Covariance of wide vectors from per-partition co-moments.

    A first grouped average gives each group's mean.  Each task then sums, per group,
    the vectors and their outer products after subtracting that mean (NumPy over Arrow
    batches), and Spark adds these partial sums per cell in one pass.  Subtracting the mean first keeps
    the sums free of cancellation; the partial rows are few (tasks x groups).
    """
    keys = list(keys)
    base = df.select(*keys, F.to_json(F.struct(*keys)).alias("_g"), F.col(col).alias("_x"))
    x = [F.get(F.col("_x"), j) for j in range(dims)]
    means = small_table(
        base.groupBy("_g").agg(*[F.first(k).alias(k) for k in keys], F.array(*[F.avg(v) for v in x]).alias("_shift"))
    )
    # A plain equality also tests the keys for NULL, and so computes a derived key twice.
    shifts = means.select(F.col("_g").alias("_of"), "_shift")
    joined = base.select("_g", "_x").join(shifts, F.col("_g").eqNullSafe(F.col("_of"))).drop("_of")
    schema = "_g string, n long, s array<double>, m array<double>"
    parts = joined.mapInPandas(_comoment_batches(["_g"], dims), schema)
    cells = parts.select("_g", "n", F.posexplode(F.arrays_zip("s", "m")).alias("i", "cell"))
    cells = cells.groupBy("_g", "i").agg(F.sum("n").alias("n"), F.sum("cell.s").alias("s"), F.sum("cell.m").alias("m"))
    totals = cells.groupBy("_g").agg(F.max("n").alias("n"), F.array_sort(F.collect_list(F.struct("i", "s", "m"))).alias("cells"))
    flat = small_table(totals.join(means, "_g").select("_g", "n", "_shift", "cells.s", "cells.m"))
    done = flat.mapInPandas(_finish_moments, "_g string, n long, mean array<double>, cov array<double>")
    return done.join(means.select("_g", *keys), "_g").select(*keys, "n", "mean", "cov")



def covariance_cells(cov: DataFrame, dims: int, keys: Sequence[str] = KEYS) -> DataFrame:
    """The covariance table as one row per (group, i, j) with i <= j."""
    index = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in _pairs(dims)])
    cells = F.arrays_zip(index.alias("ij"), F.col("cov").alias("covariance"))
    return cov.select(*keys, "n", F.inline(cells)).select(*keys, "ij.i", "ij.j", "n", "covariance")


def _decompose(upper, dims: int, n: int) -> tuple[list[float], list[list[float]]]:
    if n is None or n < 2 or upper is None or any(v is None for v in upper):
        return [0.0] * dims, np.eye(dims).tolist()
    m = np.zeros((dims, dims))
    m[np.triu_indices(dims)] = np.asarray(upper, dtype=float)
    m = m + np.triu(m, 1).T
    if not np.any(m):
        return [0.0] * dims, np.eye(dims).tolist()
    values, vectors = np.linalg.eigh(m)
    order = np.argsort(values, kind="stable")[::-1]
    values = np.clip(values[order], 0.0, None)
    comps = vectors[:, order].T.copy()
    for row in comps:
        mags = np.abs(row)
        lead = int(np.argmax(mags >= mags.max() - SIGN_TIE))
        if row[lead] < 0:
            row *= -1.0
    return values.tolist(), comps.tolist()


def _eigen_batches(dims_by_row: str, key_names: list[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            values, comps = [], []
            for upper, d, n in zip(pdf["cov"], pdf[dims_by_row], pdf["n"]):
                v, c = _decompose(None if upper is None else list(upper), int(d), None if pd.isna(n) else int(n))
                values.append(v)
                comps.append(c)
            out = pdf[key_names + ["n", "mean"]].copy()
            out["eigenvalues"] = values
            out["components"] = comps
            yield out

    return run


def pca_fit(df: DataFrame, dims: int, keys: Sequence[str] = KEYS, col: str = "point") -> DataFrame:
    """Per group: n, mean, the ``dims`` eigenvalues of the sample covariance (descending,
    negatives raised to 0) and the matching unit eigenvectors as ``components``.

    Each component is signed so that its largest-magnitude loading is positive.  A group of
    one point, or of identical points, gets zero eigenvalues and the identity basis.
    """
    cov = covariance(df, dims, keys, col).withColumn("_d", F.size("mean"))
    key_fields = [f for f in cov.schema.fields if f.name in keys]
    schema = T.StructType(
        key_fields
        + [
            T.StructField("n", T.LongType()),
            T.StructField("mean", T.ArrayType(T.DoubleType())),
            T.StructField("eigenvalues", T.ArrayType(T.DoubleType())),
            T.StructField("components", T.ArrayType(T.ArrayType(T.DoubleType()))),
        ]
    )
    model = small_table(cov)
    return model.mapInPandas(_eigen_batches("_d", list(keys)), schema)


def shares_of(eigenvalues, n):
    """Eigenvalues divided by their sum; an array of NULLs when n = 1 or the sum is 0."""
    total = F.aggregate(eigenvalues, F.lit(0.0), lambda acc, v: acc + v)
    ok = (n > 1) & (total > 0)
    return F.transform(eigenvalues, lambda v: F.when(ok, v / total))


def dimension_of(shares, threshold: float = DIMENSION_THRESHOLD):
    """Smallest m whose first m shares sum to at least ``threshold``; 0 for NULL shares."""
    prefix = F.transform(
        shares, lambda _, i: F.aggregate(F.slice(shares, 1, i + 1), F.lit(0.0), lambda acc, v: acc + v)
    )
    below = F.size(F.filter(prefix, lambda c: c < threshold))
    dim = F.least(below + 1, F.size(shares))
    return F.when(F.get(shares, 0).isNull(), F.lit(0)).otherwise(dim).cast("int")


def describe(pca: DataFrame, keys: Sequence[str] = KEYS, threshold: float = DIMENSION_THRESHOLD) -> DataFrame:
    """Per group: n, mean, variance shares and intrinsic dimension."""
    shares = shares_of(F.col("eigenvalues"), F.col("n"))
    return pca.select(*keys, "n", "mean", shares.alias("shares")).withColumn(
        "dimension", dimension_of(F.col("shares"), threshold)
    )


def explained_variance(pca: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """One row per (group, component): its share of the variance and the running total."""
    shares = shares_of(F.col("eigenvalues"), F.col("n"))
    rows = pca.select(*keys, F.posexplode(shares).alias("component", "ratio"))
    w = Window.partitionBy(*keys).orderBy("component").rowsBetween(Window.unboundedPreceding, 0)
    return rows.select(
        *keys, F.col("component").cast("int").alias("component"), "ratio",
        F.when(F.col("ratio").isNotNull(), F.sum("ratio").over(w)).alias("cumulative"),
    )


def intrinsic_dimension(variance: DataFrame, keys: Sequence[str] = KEYS, threshold: float = DIMENSION_THRESHOLD) -> DataFrame:
    """Smallest component + 1 whose running share reaches ``threshold``; 0 for NULL shares."""
    return variance.groupBy(*keys).agg(
        F.coalesce(
            F.min(F.when(F.col("cumulative") >= threshold, F.col("component") + 1)),
            F.when(F.max("cumulative").isNotNull(), F.max("component") + 1),
            F.lit(0),
        ).cast("int").alias("dimension")
    )


def center_points(df: DataFrame, dims: int, keys: Sequence[str] = KEYS, col: str = "point") -> DataFrame:
    """Add ``centered``: the point minus its group's mean, not divided by any spread."""
    x = [F.get(F.col(col), j) for j in range(dims)]
    means = small_table(df.groupBy(*keys).agg(F.array(*[F.avg(v) for v in x]).alias("_mean")))
    joined = df.join(means, list(keys))
    centred = F.zip_with(F.col(col), F.col("_mean"), lambda p, m: p - m)
    return joined.withColumn("centered", centred).drop("_mean")


def pca_project(df: DataFrame, pca: DataFrame, keys: Sequence[str] = KEYS, col: str = "point") -> DataFrame:
    """Add ``scores`` (component j dotted with point - mean) and their Euclidean ``norm``.

    NULL keys form groups like any other.
    """
    names = {key: f"_of_{key}" for key in keys}
    model = small_table(pca.select(*(F.col(k).alias(n) for k, n in names.items()), F.col("mean").alias("_mean"), F.col("components").alias("_comp")))
    joined = df.join(model, [F.col(k).eqNullSafe(F.col(n)) for k, n in names.items()]).drop(*names.values())
    centred = F.zip_with(F.col(col), F.col("_mean"), lambda p, m: p - m)
    scores = F.transform(F.col("_comp"), lambda c: dot(c, centred))
    out = joined.withColumn("scores", scores).drop("_mean", "_comp")
    norm = F.sqrt(F.aggregate(F.col("scores"), F.lit(0.0), lambda acc, v: acc + v * v))
    return out.withColumn("norm", norm)
