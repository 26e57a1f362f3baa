"""Numeric column expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    get,
    lit,
    shiftright,
    sort_array,
    transform,
    when,
    zip_with,
)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide when the denominator is positive. Otherwise the rate is not meaningful, so return null."""
    return when(denominator > 0, numerator / denominator)


def is_within_tolerance(
    left: Column, right: Column, tolerance: Column | float
) -> Column:
    """Return whether two values differ by at most `tolerance`; null if either is null."""
    return F.abs(left - right) <= tolerance


def clip(value: Column, bound: float) -> Column:
    """Clip the value to the range [-bound, bound]."""
    return when(value > bound, bound).when(value < -bound, -bound).otherwise(value)


def array_sum(values: Column) -> Column:
    """Sum an array of non-null doubles."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def squared_distance(left: Column, right: Column) -> Column:
    """Return the squared Euclidean distance between two arrays."""
    return array_sum(zip_with(left, right, lambda x, y: (x - y) * (x - y)))


def array_median(values: Column) -> Column:
    """Return the exact median of a small array of non-null values; null if the array is empty."""

    def compute_median(sorted_values: Column) -> Column:
        size = F.size(sorted_values)
        return (
            get(sorted_values, shiftright(size - 1, 1))
            + get(sorted_values, shiftright(size, 1))
        ) / 2

    # The single-element transform binds the sorted array to a lambda variable so it is sorted only once.
    return transform(array(sort_array(values)), compute_median)[0]
