"""Raw upload lines: latest deliveries, the number rule, validation and quarantine.

A line is split on commas.  Each of the first n fields (n = the set's width), stripped of
surrounding spaces, tabs and carriage returns, must be a number: an optional sign, digits
with an optional decimal point (or a leading point) and an optional exponent, or one of
nan, inf, infinity in any case.  Fields after the n-th are ignored.  Everything is built
from Spark string and array functions, so parsing runs in the JVM without Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointshape.functions.joins import broadcast_checked

# The patterns end with \z, as $ also matches before a last line end such as U+0085.
# Numbers written with digits: optional sign, digits with an optional point or a leading
# point, optional exponent.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Spellings of the non-finite values, with an optional sign, in any case.
SPECIAL_PATTERN = r"(?i)\A[+-]?(nan|inf|infinity)\z"
# Characters stripped from both ends of a field, and the whole of a blank line.
STRIP_PATTERN = r"\A[ \t\r]+|[ \t\r]+\z"
BLANK_PATTERN = r"\A[ \t\r]*\z"

REASONS = ("blank", "short", "not_a_number", "not_finite", "outside_cube")


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """Rows of each path's latest delivery (greatest ``loaded_at``), repeats once.

    The latest load time per path is a small aggregate (one row per file); lines are
    then matched to it with an equi-join that AQE may split when one file is huge.
    """
    latest = lines.groupBy("path").agg(F.max("loaded_at").alias("loaded_at"))
    return lines.join(latest, ["path", "loaded_at"]).dropDuplicates(["path", "line_no", "loaded_at"])


def strip(field: Column) -> Column:
    """Remove surrounding spaces, tabs and carriage returns."""
    return F.regexp_replace(field, STRIP_PATTERN, "")


def to_number(field: Column) -> Column:
    """The value of a stripped field under the number rule; NULL when it is not a number."""
    special = F.lower(F.regexp_replace(field, r"^[+-]", ""))
    negative = F.startswith(field, F.lit("-"))
    inf = F.when(negative, F.lit(float("-inf"))).otherwise(F.lit(float("inf")))
    return (
        F.when(field.rlike(DECIMAL_PATTERN), field.try_cast("double"))
        .when(field.rlike(SPECIAL_PATTERN) & (special == "nan"), F.lit(float("nan")))
        .when(field.rlike(SPECIAL_PATTERN), inf)
    )


def parse_fields(value: Column, width: Column) -> tuple[Column, Column, Column]:
    """Split a line and read its first ``width`` fields.

    Returns (field count, ARRAY of stripped fields, ARRAY of values with NULL for a field
    that is not a number).
    """
    fields = F.split(value, ",", -1)
    first = F.transform(F.slice(fields, 1, width), strip)
    return F.size(fields), first, F.transform(first, to_number)


def check_lines(lines: DataFrame, point_sets: DataFrame) -> DataFrame:
    """Latest-delivery lines with ``coords`` and ``reason`` (NULL for an accepted line)."""
    sets = broadcast_checked(point_sets.select("set_id", "n_dims", "side"))
    df = latest_deliveries(lines).join(sets, "set_id")
    n_fields, _, values = parse_fields(F.col("value"), F.col("n_dims"))
    side = F.col("side")
    reason = (
        F.when(F.col("value").rlike(BLANK_PATTERN), F.lit("blank"))
        .when(n_fields < F.col("n_dims"), F.lit("short"))
        .when(F.exists(F.col("coords"), lambda v: v.isNull()), F.lit("not_a_number"))
        .when(F.exists(F.col("coords"), lambda v: F.isnan(v) | (F.abs(v) == float("inf"))), F.lit("not_finite"))
        .when(F.exists(F.col("coords"), lambda v: (v < 0) | (v > side)), F.lit("outside_cube"))
    )
    return df.withColumn("coords", values).withColumn("reason", reason)


def accepted_lines(checked: DataFrame) -> DataFrame:
    """Accepted lines as typed points: set_id, path, line_no, coords."""
    return checked.where(F.col("reason").isNull()).select("set_id", "path", "line_no", "coords")


def rejected_lines(checked: DataFrame) -> DataFrame:
    """Rejected lines with their unchanged text and the first reason that applies."""
    return checked.where(F.col("reason").isNotNull()).select("set_id", "path", "line_no", "value", "reason")


def parse_six(lines: DataFrame) -> DataFrame:
    """Six-field lines read into a to f, with ``ok`` false (and NULL values) when a line
    has fewer than six fields or one of the first six is not a number."""
    n_fields, _, values = parse_fields(F.col("value"), F.lit(6))
    ok = (n_fields >= 6) & ~F.exists(values, lambda v: v.isNull())
    cols = [F.when(ok, F.get(values, j)).alias(c) for j, c in enumerate("abcdef")]
    return lines.select("path", "line_no", *cols, ok.alias("ok"))
