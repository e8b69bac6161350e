"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from pointshape.session import shared_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table below the session's checkpoint folder and read it back.

    That cuts the lineage, and a lost executor takes no part of the table with it.
    """
    path = f"{shared_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
