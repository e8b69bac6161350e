"""Shared fixtures: one local Spark session and the folder of stored test tables."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("pointshape-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        path = tempfile.mkdtemp(prefix="pointshape-tests-")
        session.conf.set("spark.checkpoint.dir", path)
        session.sparkContext.setCheckpointDir(path)
    yield session
    session.stop()


def norm(value, digits: int = 7):
    """A value made comparable across engines: floats rounded to ``digits`` significant
    digits, sequences normalised element-wise, timestamps without time zone."""
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if math.isinf(value) or value == 0.0:
            return value + 0.0
        return round(value, digits - 1 - int(math.floor(math.log10(abs(value)))))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    if hasattr(value, "tolist"):
        return norm(value.tolist(), digits)
    return value


def rows_of(records, digits: int = 7) -> list[tuple]:
    """Sorted normalised tuples of a list of row tuples."""
    return sorted((tuple(norm(v, digits) for v in r) for r in records), key=repr)
