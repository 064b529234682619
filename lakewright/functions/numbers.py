"""Numeric helper expressions shared by the reports."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, lit, when


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is not positive."""
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))


def clamp_non_negative(value: Column | str) -> Column:
    """Replace null and negative values with 0."""
    return greatest(value, lit(0))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))
