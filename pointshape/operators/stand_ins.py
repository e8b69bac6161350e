"""Stand-ins for confidential points: random points with the same moments as each cluster.

Normal numbers are derived from hashes of a seed, the cluster and a running number, so they do not depend
on partitioning.  A linear map per cluster then gives them exactly the mean and covariance of the originals.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointshape.functions.joins import small_table
from pointshape.functions.vectors import AXES, dot
from pointshape.operators import pca

# The maps are found in Python workers; the module's code travels with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK = 10_000  # points that are generated from one row


def cluster_moments(labelled: DataFrame, least: int = 10) -> DataFrame:
    """Count, mean and covariance of every cluster with at least ``least`` distinct positions."""
    positions = labelled.groupBy(*pca.KEYS, "point").agg(F.lit(1).alias("one")).groupBy(*pca.KEYS).agg(F.count("*").alias("positions"))
    large = positions.where(F.col("positions") >= least)
    return pca.covariance(labelled, len(AXES)).join(large, list(pca.KEYS), "left_semi")


def point_blocks(moments: DataFrame) -> DataFrame:
    """One row for every block of points to generate, so that a large cluster is spread over many tasks."""
    blocks = F.sequence(F.lit(0).cast("long"), F.floor((F.col("n") - 1) / _BLOCK))
    return moments.select(*pca.KEYS, "n", F.explode(blocks).alias("block"))


def _normal(seed: int, axis: int) -> Column:
    share = lambda part: (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *pca.KEYS, "i", F.lit(2 * axis + part)), 11) + 1) / float(2**53)
    return F.sqrt(-2 * F.log(share(0))) * F.cos(2 * np.pi * share(1))


def normal_points(blocks: DataFrame, seed: int) -> DataFrame:
    """As many points of independent normal coordinates as every cluster has points."""
    first = F.col("block") * _BLOCK
    rows = blocks.select(*pca.KEYS, F.explode(F.sequence(first, F.least(first + _BLOCK, "n") - 1)).alias("i"))
    return rows.select(*pca.KEYS, F.array(*(_normal(seed, axis) for axis in range(len(AXES)))).alias("point"))


def _root(cells: np.ndarray, power: float) -> np.ndarray:
    upper = np.zeros((len(AXES), len(AXES)))
    upper[np.triu_indices(len(AXES))] = cells
    values, vectors = np.linalg.eigh(upper + np.triu(upper, 1).T)
    values = np.clip(values, 0, None)
    return (vectors * values**power) @ vectors.T


def _maps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        maps = [(_root(wanted, 0.5) @ _root(drawn, -0.5)).tolist() for wanted, drawn in zip(rows["cov"], rows["drawn_cov"])]
        yield rows[[*pca.KEYS, "mean", "drawn_mean"]].assign(map=maps)


def stand_in_points(moments: DataFrame, blocks: DataFrame, seed: int) -> DataFrame:
    """Random points (set_id, cluster and the axes) with each cluster's count, mean and covariance.

    ``moments`` and ``blocks`` come from the functions above and should be stored tables.
    """
    drawn = normal_points(blocks, seed)
    own = pca.covariance(drawn, len(AXES)).select(*pca.KEYS, F.col("mean").alias("drawn_mean"), F.col("cov").alias("drawn_cov"))
    keys = ", ".join(f"{key} {moments.schema[key].dataType.simpleString()}" for key in pca.KEYS)
    both = moments.join(own, list(pca.KEYS))
    maps = small_table(both.mapInPandas(_maps, f"{keys}, mean array<double>, drawn_mean array<double>, map array<array<double>>"))
    rows = drawn.join(maps, list(pca.KEYS)).withColumn("apart", F.zip_with("point", "drawn_mean", lambda x, m: x - m))
    value = lambda i: F.get("mean", F.lit(i)) + dot(F.get("map", F.lit(i)), F.col("apart"))
    return rows.select(*pca.KEYS, *(value(i).alias(axis) for i, axis in enumerate(AXES)))
