"""Stray points: points much farther from their centre than the cluster's typical point.

The typical distance is the median distance of the cluster's points to their centre.
``exact_median`` finds it without sorting a whole cluster in one task: a quantile sketch
brackets the two middle ranks, one counting pass checks the bracket and counts the
points below it, and only the distinct values inside the bracket (a small band around the
middle) are ranked, each with its number of points.  Equal distances are thus counted
where they lie, however many they are.  A bracket that misses is widened and the pass
repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointshape.functions.joins import small_table

KEYS = ("set_id", "cluster")

# Rank error of the quantile sketch is at most n / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def exact_median(df: DataFrame, value: str, keys: Sequence[str] = KEYS) -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values for even n)."""
    keys = list(keys)
    spread = 2.0 / SKETCH_ACCURACY
    guess = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, [0.5 - spread, 0.5 + spread], SKETCH_ACCURACY).alias("q"),
        F.min(value).alias("vmin"),
        F.max(value).alias("vmax"),
    )
    bounds = small_table(
        guess.select(
            *keys, "n",
            ((F.col("n") + 1) / 2).cast("long").alias("r1"),
            ((F.col("n") + 2) / 2).cast("long").alias("r2"),
            F.get("q", 0).alias("lo"), F.get("q", 1).alias("hi"), "vmin", "vmax",
        )
    )
    for _ in range(3):
        counted = df.join(bounds, keys).groupBy(*keys).agg(
            F.count_if(F.col(value) < F.col("lo")).alias("below"),
            F.count_if((F.col(value) >= F.col("lo")) & (F.col(value) <= F.col("hi"))).alias("band"),
        )
        checked = small_table(bounds.join(counted, keys))
        ok = (F.col("below") < F.col("r1")) & (F.col("below") + F.col("band") >= F.col("r2"))
        if checked.where(~ok).limit(1).count() == 0:
            break
        # A bracket that missed the middle ranks falls back to the full range.
        bounds = small_table(
            checked.select(
                *keys, "n", "r1", "r2",
                F.when(ok, F.col("lo")).otherwise(F.col("vmin")).alias("lo"),
                F.when(ok, F.col("hi")).otherwise(F.col("vmax")).alias("hi"),
                "vmin", "vmax",
            )
        )
    band = df.join(checked.select(*keys, "lo", "hi", "below", "r1", "r2"), keys).where(
        (F.col(value) >= F.col("lo")) & (F.col(value) <= F.col("hi"))
    )
    values = band.groupBy(*keys, value, "below", "r1", "r2").agg(F.count(F.lit(1)).alias("copies"))
    up_to = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = values.withColumn("_last", F.col("below") + F.sum("copies").over(up_to))
    holds = lambda rank: (F.col(rank) <= F.col("_last")) & (F.col(rank) > F.col("_last") - F.col("copies"))
    middle = (F.max(F.when(holds("r1"), F.col(value))) + F.max(F.when(holds("r2"), F.col(value)))) / 2
    return ranked.groupBy(*keys).agg(middle.alias("median"))


def find_outliers(scored: DataFrame, factor: float = 3.0, keys: Sequence[str] = KEYS) -> DataFrame:
    """Points whose ``distance`` exceeds ``factor`` times their cluster's exact median.

    Adds ``ratio`` = distance / median, NULL when the median is 0 (then every point with a
    positive distance is flagged).
    """
    medians = small_table(exact_median(scored, "distance", keys))
    joined = scored.join(medians, list(keys))
    flagged = joined.where(F.col("distance") > factor * F.col("median"))
    return flagged.withColumn(
        "ratio", F.when(F.col("median") != 0, F.col("distance") / F.col("median"))
    ).drop("median")


def find_outliers_approx(
    scored: DataFrame, factor: float = 3.0, keys: Sequence[str] = KEYS, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Like ``find_outliers`` but against a sketched median: one aggregate, any cluster size."""
    medians = small_table(
        scored.groupBy(*keys).agg(F.percentile_approx("distance", 0.5, accuracy).alias("median"))
    )
    return scored.join(medians, list(keys)).where(F.col("distance") > factor * F.col("median")).drop("median")
