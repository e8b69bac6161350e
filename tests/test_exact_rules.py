"""Number patterns and operation names with unusual white space."""

from __future__ import annotations

from pyspark.sql import functions as F

from pointshape.sources import lines


def test_number_patterns_reject_a_trailing_line_end(spark):
    rows = [("1.5",), ("1.5\u0085",), ("nan",), ("nan\u0085",), ("nan ",)]
    values = spark.createDataFrame(rows, "x string")
    found = values.select(F.col("x").rlike(lines.DECIMAL_PATTERN), F.col("x").rlike(lines.SPECIAL_PATTERN)).collect()
    assert [tuple(r) for r in found] == [(True, False), (False, False), (False, True), (False, False), (False, False)]


def test_a_line_with_another_line_end_is_not_blank(spark):
    rows = spark.createDataFrame([(" \t\r",), (" \u0085",)], "x string")
    assert [r[0] for r in rows.select(F.col("x").rlike(lines.BLANK_PATTERN)).collect()] == [True, False]
