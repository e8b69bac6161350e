"""Session helpers: a shared work folder and staged tables.

Jobs that write tables, stream checkpoints or cut long lineages need a folder every
executor can reach.  That folder is the one the cluster names in ``spark.checkpoint.dir``.
Only a local session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set up for local sessions that lack one."""
    path = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{_CHECKPOINT_KEY} is not set; point it to a folder shared by all executors"
        )
    path = tempfile.mkdtemp(prefix="pointshape-")
    spark.conf.set(_CHECKPOINT_KEY, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job inside the shared folder."""
    path = f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def stage(
    df: DataFrame, path: str, partition_by: list[str] | None = None, spread: bool = False
) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and read it back.

    Cuts the lineage of an input that iterative jobs read many times; a lost executor
    then re-reads the written files instead of recomputing the whole plan.  With
    ``spread`` the rows are first dealt round-robin over at least one partition per core,
    so CPU-heavy passes over a small table still use the whole cluster.
    """
    if spread:
        spark = df.sparkSession
        n = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
        df = df.repartition(n)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
