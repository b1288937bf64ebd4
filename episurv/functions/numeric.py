"""Arithmetic with explicit handling of nulls and zero denominators."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

PER_100K = 100_000
# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, value)


def coalesce_zero(value: Column) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def floor_at_zero(value: Column) -> Column:
    """Clamp negative values to 0. Unlike ``greatest``, this preserves nulls."""
    return F.when(value < 0, 0).otherwise(value)


def ratio_or_zero(part: Column, whole: Column) -> Column:
    """Return ``part / whole``; 0 if either is null or both are 0, and null if only ``whole`` is 0."""
    defaults_to_zero = part.isNull() | whole.isNull() | (part == 0)
    return F.when(defaults_to_zero, 0.0).otherwise(F.try_divide(part, whole))


def share_of_total(value: Column, group_cols: Sequence[str]) -> Column:
    """Divide each value by its group total; null if the total is 0. Intended for one row per label and group."""
    return F.try_divide(value, F.sum(value).over(Window.partitionBy(*group_cols)))
