"""Job that applies the change feed to the delivered points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointshape.operators import changes as C
from pointshape.session import run_dir
from pointshape.sources import tables


def merge_point_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Write the merged point table (winners, tombstones kept) and the upsert quarantine.

    The stored table keeps tombstones, so running again with the same changes yields the
    same table.  Returns the remaining points read back.
    """
    out = run_dir(spark, "merge_point_changes")
    cands, quarantine = C.candidates(
        tables.points(spark, folder), tables.point_changes(spark, folder), tables.point_sets(spark, folder)
    )
    quarantine.write.mode("errorifexists").parquet(f"{out}/quarantine")
    C.winners(cands).write.mode("errorifexists").parquet(f"{out}/merged")
    return C.merged_points(spark.read.parquet(f"{out}/merged"))
