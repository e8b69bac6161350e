"""Export of points for outside tools: Parquet partitioned by set and headerless text.

Both are distributed writes: every task writes its own files, nothing passes through the
driver.  Doubles are written in Java's shortest round-trip form, so the text copy reads
back to exactly the same values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pointshape.functions.vectors import AXES

EXPORT_SCHEMA = T.StructType(
    [T.StructField("point_id", T.LongType()), T.StructField("set_id", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in AXES]
)


def export_points(points: DataFrame, out: str) -> None:
    """Write ``points`` (point_id, set_id, a..f) to ``out/parquet`` and ``out/text``."""
    cols = [f.name for f in EXPORT_SCHEMA.fields]
    rows = points.select(*cols)
    rows.write.mode("errorifexists").partitionBy("set_id").parquet(f"{out}/parquet")
    rows.write.mode("errorifexists").option("header", False).csv(f"{out}/text")


def read_text_export(spark: SparkSession, out: str) -> DataFrame:
    """Read the headerless text copy written by ``export_points``."""
    return spark.read.schema(EXPORT_SCHEMA).option("header", False).option("mode", "FAILFAST").csv(f"{out}/text")
