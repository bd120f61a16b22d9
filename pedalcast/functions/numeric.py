"""Numeric column expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Absolute tolerance for floating-point comparisons.
TOLERANCE = 1e-9

# Replaces non-positive metrics so that their logarithm is defined.
METRIC_FLOOR = 1e-9

# The 0.975 quantile of Student's t for 1 to 10 degrees of freedom.
T_CRITICAL_VALUES = (
    12.7062,
    4.3027,
    3.1824,
    2.7764,
    2.5706,
    2.4469,
    2.3646,
    2.3060,
    2.2622,
    2.2281,
)

# Cornish-Fisher expansion of that quantile in 1 / dof, as accurate as the table for dof >= 11.
T_SERIES_COEFFICIENTS = (1.959964, 2.372271, 2.822499, 2.555850, 1.589534)


def is_finite(value: Column | str) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    return F.abs(value) < math.inf


def all_finite(*values: Column | str) -> Column:
    """Check whether all values are non-null and finite. Never returns null."""
    condition = F.lit(True)
    for value in values:
        condition &= F.isnotnull(value) & is_finite(value)
    return condition


def euclidean_distance(dx: Column, dy: Column) -> Column:
    """Return the Euclidean length of the planar offset ``(dx, dy)``."""
    return F.sqrt(dx * dx + dy * dy)


def array_mean(values: Column) -> Column:
    """Return the mean of an array, or null if it is empty."""
    total = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
    return F.try_divide(total, F.array_size(values))


def sanitize_metrics(metrics: Column) -> Column:
    """Drop non-finite metrics from an array and replace non-positive ones with ``METRIC_FLOOR``."""
    return F.transform(
        F.filter(metrics, is_finite),
        lambda value: F.when(value > 0, value).otherwise(METRIC_FLOOR),
    )


def signal_to_noise(metrics: Column) -> Column:
    """Compute Taguchi's larger-is-better signal-to-noise ratio of a metrics array, in decibels.

    The ratio rewards high values with low variance. Returns null if no metric is finite.
    """
    losses = F.transform(sanitize_metrics(metrics), lambda value: F.pow(value, -2))
    return -10 * F.log10(array_mean(losses))


def margin_of_error(stddev: Column, count: Column) -> Column:
    """Return the half-width of a sample mean's 95% confidence interval; null for a single value."""
    dof = F.nullif(count - 1, F.lit(0))
    t_approx = sum(
        coeff / F.pow(dof, power) for power, coeff in enumerate(T_SERIES_COEFFICIENTS)
    )
    t_critical = F.coalesce(
        F.try_element_at(F.lit(list(T_CRITICAL_VALUES)), dof.try_cast("int")), t_approx
    )
    return t_critical * stddev / F.sqrt(count)
