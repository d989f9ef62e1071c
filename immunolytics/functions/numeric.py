"""Numeric expressions with the NULL behaviour the analyses need."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """NaN read from a source means missing: make it NULL so aggregates skip it."""
    return F.nanvl(c, F.lit(None).cast("double"))


def clip(c: Column, lo: float, hi: float) -> Column:
    """Clamp into [lo, hi]; NULL stays NULL (unlike least/greatest, which would pick a bound)."""
    return F.when(c < lo, F.lit(float(lo))).when(c > hi, F.lit(float(hi))).otherwise(c)


def round_half_up(c: Column, digits: int = 0) -> Column:
    """Round half away from zero on the value's decimal form (Spark's ROUND)."""
    return F.round(c, digits)


def safe_divide(num: Column, den: Column) -> Column:
    """Double division that yields NULL on a zero or missing divisor instead of raising."""
    return F.try_divide(num.cast("double"), den.cast("double"))


# Decimal type used to average or subtract measures exactly before rounding:
# 18 integer digits and 10 decimals cover percentages, rates and years.
EXACT = "decimal(28,10)"


def exact_mean(c: Column, digits: int) -> Column:
    """Mean rounded half away from zero, computed in decimal so float summation order cannot flip a tie."""
    return F.round(F.avg(c.cast(EXACT)), digits).cast("double")


def exact_difference(a: Column, b: Column, digits: int) -> Column:
    """``a - b`` rounded half away from zero, computed in decimal."""
    return F.round(a.cast(EXACT) - b.cast(EXACT), digits).cast("double")
