"""Numeric expressions that treat NaN as missing and floating-point error as zero."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadshift.schemas import quoted

# Absolute tolerance for equality: floating-point sums vary slightly with summation order.
TOLERANCE = 1e-9


def nan_as_null(col_name: str) -> Column:
    """Replace NaN with null. Spark would otherwise count NaN and sort it above all other values."""
    return F.expr(f"nanvl({quoted(col_name)}, NULL)")


def snap_to_zero(value: Column, tolerance: float = TOLERANCE) -> Column:
    """Replace values whose magnitude is below ``tolerance`` with zero."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)


def sum_non_null(values: Iterable[Column]) -> Column:
    """Return the row-wise sum of non-null values, or 0 if there are none."""
    zero = F.lit(0.0)
    return reduce(operator.add, (F.coalesce(value, zero) for value in values), zero)


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row. Conditions must not be null."""
    return reduce(
        operator.add, (condition.cast("int") for condition in conditions), F.lit(0)
    )


def is_non_constant(col_name: str) -> Column:
    """Check whether a column has more than one distinct value per group.

    Compares min and max, as a constant column's variance may not be exactly 0 after merging partial aggregates.
    """
    return F.min(col_name) < F.max(col_name)


def pearson(x: str, y: str) -> Column:
    """Return the Pearson correlation of two non-null columns per group, or null if either is constant."""
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        is_non_constant(x) & is_non_constant(y),
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation)),
    )


def sample_stddev(col_name: str) -> Column:
    """Return the sample standard deviation per group: null for a single value, 0 for identical values."""
    return F.when(is_non_constant(col_name), F.stddev_samp(col_name)).when(
        F.count(col_name) > 1, 0.0
    )
