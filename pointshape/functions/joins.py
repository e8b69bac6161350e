"""Size-checked handling of model-sized tables.

Model tables (centres, per-cluster statistics, covariance matrices) grow with the number
of sets and clusters, never with the number of points.  They are computed once, brought
to the driver, and broadcast to every task that labels or measures points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a model table may have to be shipped whole to every executor.
BROADCAST_ROW_LIMIT = 200_000


def broadcast_checked(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast a stored table only when it really holds at most ``limit`` rows."""
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


def small_table(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Compute a model-sized table once and return it as a broadcast local table.

    The table is collected only after checking it has at most ``limit`` rows.  A larger
    one is checkpointed into the shared folder instead and joined without a broadcast.
    """
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        return df.checkpoint()
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))
