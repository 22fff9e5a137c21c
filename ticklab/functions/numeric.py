"""Numeric helpers that safely handle zeros, negative numbers and NaN, including in ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticklab.functions.columns import ColumnOrName, as_column


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is not infinite or NaN (which Spark sorts highest), preserving nulls."""
    return F.abs(value) < math.inf


def floor_div(value: ColumnOrName, divisor: Column | int) -> Column:
    """Divide integers and round down, unlike SQL's ``div``, which truncates towards zero."""
    value, divisor = as_column(value), F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, divisor), divisor)


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with zero."""
    return F.coalesce(value, F.lit(0))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def relative_change(value: ColumnOrName, previous: ColumnOrName) -> Column:
    """Compute the simple return relative to ``previous``; null if ``previous`` is null or zero."""
    previous = as_column(previous)
    return F.try_divide(as_column(value) - previous, previous)


def has_multiple_values(value: ColumnOrName) -> Column:
    """Check whether a group's values differ, without the rounding error of a variance test."""
    return F.min(value) < F.max(value)


def pearson(
    covariance: ColumnOrName, variance1: ColumnOrName, variance2: ColumnOrName
) -> Column:
    """Compute Pearson correlation from centred second moments; null if either variance is zero.

    Spark's built-in ``corr`` fails the whole query on a constant series in ANSI mode.
    """
    ratio = F.try_divide(covariance, F.sqrt(variance1) * F.sqrt(variance2))
    return F.when(is_finite(ratio), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio)))
