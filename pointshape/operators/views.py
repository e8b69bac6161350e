"""Plot data: the coordinates behind scatter plots, and repeatable thinning for huge sets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Seed of the hash that decides which points a thinned plot keeps.
THIN_SEED = 42


def scatter(df: DataFrame, col: str, axes: Sequence[int], keys: Sequence[str] = ("set_id", "cluster")) -> DataFrame:
    """One row per point: keys, point_id (if there is one) and x, y, z taken from array ``col`` at ``axes``.

    Two axes give a NULL ``z``.
    """
    if len(axes) not in (2, 3):
        raise ValueError("a scatter plot takes two or three axes")
    picks = [F.get(F.col(col), j) for j in axes]
    z = picks[2] if len(axes) == 3 else F.lit(None).cast("double")
    return df.select(*keys, *({"point_id"} & {*df.columns}), picks[0].alias("x"), picks[1].alias("y"), z.alias("z"))


def on_axes(
    col: str, axes: Mapping[int, Sequence[int]], names: Sequence[str], others: Sequence[int] = (0, 1, 2), cluster: str = "cluster"
) -> list[Column]:
    """The plot coordinates of points whose clusters have axes of their own.

    ``axes`` gives the two or three axes of a cluster by its number; ``others`` are those of all
    other clusters.  Two axes leave the last coordinate NULL.
    """
    if any(len(chosen) not in (2, 3) for chosen in (others, *axes.values())):
        raise ValueError("a scatter plot takes two or three axes")
    pick = lambda chosen, i: F.get(F.col(col), chosen[i]) if i < len(chosen) else F.lit(None).cast("double")
    found = []
    for i, name in enumerate(names):
        value = pick(others, i)
        for number, chosen in axes.items():
            value = F.when(F.col(cluster) == number, pick(chosen, i)).otherwise(value)
        found.append(value.alias(name))
    return found


def in_sample(fraction: float, key: str = "point_id") -> Column:
    """Whether a 64-bit hash of a row's key falls in the lowest ``fraction`` of the range.

    The choice depends on the key alone, so every run and partitioning keeps the same rows.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    u = F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(THIN_SEED)), 11) / F.lit(float(2**53))
    return u < fraction


def thin(df: DataFrame, fraction: float, key: str = "point_id") -> DataFrame:
    """Keep a repeatable ``fraction`` of the rows."""
    return df.where(in_sample(fraction, key))
