"""Decimal text validation and parsing as Column expressions.

A number answer is good when, after trimming ASCII spaces, it is an optional
sign, ASCII digits with an optional point and fraction (or a point and
fraction), and an optional exponent. Everything runs JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted decimal form, anchored at both ends of the trimmed text.
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def ascii_trim(c: Column) -> Column:
    """Strip leading and trailing U+0020 spaces only (tabs, NBSP and others stay)."""
    return F.trim(c)


def is_decimal(c: Column) -> Column:
    """True when the text is a good decimal, null for null text."""
    return ascii_trim(c).rlike(DECIMAL_PATTERN)


def parse_decimal(c: Column) -> Column:
    """The double value of good decimal text; null for null or bad text."""
    return F.when(is_decimal(c), ascii_trim(c).try_cast("double"))


def is_bad_number(c: Column) -> Column:
    """True for non-null text that is not a good decimal."""
    return c.isNotNull() & ~is_decimal(c)


def is_finite(c: Column) -> Column:
    """True for a double that is neither NaN nor infinite."""
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
