"""Predicates and arithmetic for numeric columns that may be null, NaN or infinite."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_absent(value: Column) -> Column:
    """Return whether the value is null or NaN."""
    return value.isNull() | F.isnan(value)


def is_finite(value: Column) -> Column:
    """Return whether the value is finite, or null for null input. NaN is false because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def floor_div(value: Column, divisor: int) -> Column:
    """Perform integer floor division, exact over the full bigint range."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
