"""The numeric interchange text: 18 decimals per line, label first.

The encoded survey table travels between jobs as text lines of 18 numbers
joined by ", " (heartDisease first, then the 17 features). A line is a valid
point when it splits at commas into exactly 18 tokens (outer spaces trimmed)
that are all finite ASCII decimals and the label is 0 or 1. Repeated lines stay
distinct points; ``point_id`` identifies them.

Validation and parsing are one narrow projection per line: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolens.schema import FEATURES, FIELDS


_DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# A whole line of 18 space-padded decimals separated by commas, checked by one anchored regex.
_POINT_LINE = rf"\A *{_DECIMAL} *(?:, *{_DECIMAL} *){{{len(FIELDS) - 1}}}\z"


def classify_encoded_lines(parts: DataFrame, line_col: str = "line") -> DataFrame:
    """Every line with token_count, reject reason (null for valid points) and parsed values.

    One anchored regex validates the whole line and the parse is an array
    cast, so the projection stays inside whole-stage code generation; the
    finite check compares the array's extremes with infinity (text that passed
    the regex cannot be NaN).
    """
    line = F.col(line_col)
    # Exploded from an array of one, the values are parsed once, not again for each use.
    parsed = parts.select("*", F.explode(F.array(F.split(line, ",", -1).try_cast("array<double>"))).alias("_parsed"))
    values = F.col("_parsed")
    finite = (F.array_max(values) < F.lit(float("inf"))) & (F.array_min(values) > F.lit(float("-inf")))
    n = len(FIELDS)
    reason = (
        F.when(F.trim(line) == "", F.lit("empty"))
        .when(F.col("token_count") != n, F.lit("width"))
        .when(~line.rlike(_POINT_LINE) | ~finite, F.lit("not_number"))
        .when(~F.get(values, 0).isin(0.0, 1.0), F.lit("label"))
    )
    return (
        parsed.withColumn("token_count", F.size(values).cast("int"))
        .withColumn("reason", reason)
        .withColumn("values", F.when(F.col("reason").isNull(), values))
        .drop("_parsed")
    )


def encoded_parts_rejects(parts: DataFrame) -> DataFrame:
    """Lines that are not valid points, with the first reason that applies."""
    return (
        classify_encoded_lines(parts)
        .where(F.col("reason").isNotNull())
        .select("point_id", "part_name", "line_no", "token_count", "reason")
    )


def read_encoded(parts: DataFrame) -> DataFrame:
    """Valid points as id plus the 18 named double columns."""
    valid = classify_encoded_lines(parts).where(F.col("reason").isNull())
    return valid.select(
        F.col("point_id").alias("id"), *[F.get(F.col("values"), i).alias(n) for i, n in enumerate(FIELDS)]
    )


def read_points(parts: DataFrame) -> DataFrame:
    """Valid points as id, label and the 17 features as array<double>."""
    # Lines without values fall away in the explode; a filter would parse every line again.
    valid = classify_encoded_lines(parts).select("point_id", F.explode(F.when(F.col("values").isNotNull(), F.array("values"))).alias("values"))
    return valid.select(
        F.col("point_id").alias("id"),
        F.get(F.col("values"), 0).alias("label"),
        F.slice(F.col("values"), 2, len(FEATURES)).alias("features"),
    )


def points_from_wide(df: DataFrame, id_col: str = "id") -> DataFrame:
    """id, label, features from a table with the 18 named columns."""
    return df.select(
        F.col(id_col).alias("id"),
        F.col(FIELDS[0]).alias("label"),
        F.array(*[F.col(f) for f in FEATURES]).alias("features"),
    )


def wide_from_points(points: DataFrame) -> DataFrame:
    """id plus the 18 named columns from id, label, features."""
    return points.select(
        "id",
        F.col("label").alias(FIELDS[0]),
        *[F.get(F.col("features"), i).alias(n) for i, n in enumerate(FEATURES)],
    )
