"""Numeric expressions that return null instead of an error or NaN for undefined results."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywell.functions.columns import ColumnOrName, as_column

MONEY_TOTAL_TYPE = "decimal(28,2)"

# Statistics are compared at this precision so that summation order does not affect tie-breaking.
COMPARISON_DECIMALS = 9


def as_double(column: ColumnOrName) -> Column:
    """Cast a column to double."""
    return as_column(column).cast("double")


def is_finite(column: ColumnOrName) -> Column:
    """Check that a value is finite. NaN fails the check because Spark orders it above infinity."""
    return F.abs(as_double(column)) < math.inf


def finite_or_null(column: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null, preserving the data type."""
    return F.when(is_finite(column), as_column(column))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide in double precision, returning null for a zero denominator."""
    return F.try_divide(as_double(numerator), as_double(denominator))


def lift(value: ColumnOrName, baseline: ColumnOrName) -> Column:
    """Return the relative change of ``value`` over ``baseline``."""
    return safe_divide(value, baseline) - 1


def round_for_comparison(statistic: ColumnOrName) -> Column:
    """Round a statistic to remove floating-point noise before ranking or thresholding."""
    return F.round(statistic, COMPARISON_DECIMALS)


def meets_threshold(ratio: ColumnOrName, threshold: float) -> Column:
    """Check that a ratio is at least the threshold, allowing for rounding error."""
    return as_column(ratio) >= threshold - 1e-13


def money(amount: ColumnOrName) -> Column:
    """Cast an amount to the decimal type used for totals, replacing null with 0."""
    return F.zeroifnull(amount).cast(MONEY_TOTAL_TYPE)


def total(column: ColumnOrName) -> Column:
    """Aggregate: return the sum, or 0 if there are no values."""
    return F.zeroifnull(F.sum(column))


def sum_money(amount: ColumnOrName) -> Column:
    """Aggregate: return the exact sum of amounts, or 0 if there are no values."""
    return money(F.sum(amount))


def mean(column: ColumnOrName) -> Column:
    """Aggregate: return the mean of the finite values, in double precision."""
    return F.avg(finite_or_null(as_double(column)))


def has_multiple_values(column: ColumnOrName) -> Column:
    """Aggregate: check for at least two distinct values.

    Variance is unreliable here: merging partial aggregates can yield 1e-30 for a constant column.
    """
    return F.min(column) < F.max(column)


def sample_variance(column: ColumnOrName) -> Column:
    """Aggregate: return the sample variance.

    The result is exactly 0 for a constant column and null for fewer than two values.
    """
    return F.when(has_multiple_values(column), F.var_samp(column)).when(
        F.count(column) > 1, 0.0
    )


def pearson(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate: return the Pearson correlation, or null if either column is constant.

    Both columns must be null in the same rows.
    """
    correlation = safe_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        has_multiple_values(x) & has_multiple_values(y), clamp(correlation, -1.0, 1.0)
    )


def clamp(column: ColumnOrName, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    value = as_column(column)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def floor_to(column: ColumnOrName, width: int | float) -> Column:
    """Round a value down to the nearest multiple of ``width``."""
    return F.try_multiply(F.floor(finite_or_null(column) / width), F.lit(width))


def equal_width_bin(
    value: Column, low: Column, high: Column, num_bins: int, exact: bool = False
) -> Column:
    """Return the zero-based bin index of a value among ``num_bins`` bins over ``[low, high]``.

    Bins include their lower edge, and the last also includes ``high``. A zero-width range maps to
    bin 0. ``exact`` divides decimals without rounding, so boundary values land in the right bin.
    """
    scaled = num_bins * (value - low)
    width = high - low
    raw_index = (
        F.call_function("div", scaled, width) if exact else F.floor(scaled / width)
    )
    bin_index = F.when(high > low, F.least(raw_index, F.lit(num_bins - 1))).otherwise(0)
    return F.when(value.isNotNull(), bin_index).cast("int")


def bin_edge(bin_index: Column, low: Column, high: Column, num_bins: int) -> Column:
    """Return the lower edge of the given bin."""
    return low + bin_index * (high - low) / num_bins
