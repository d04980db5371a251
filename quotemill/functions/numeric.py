"""Small numeric helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide in double precision, returning null when the denominator is zero.

    Decimal division has a fixed scale, which loses precision for very small quotients.
    """
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def clip(value: Column, bound: float) -> Column:
    """Clip ``value`` to ``[-bound, bound]``, preserving nulls."""
    return F.when(value > bound, bound).when(value < -bound, -bound).otherwise(value)


def twice_median(sorted_values: Column) -> Column:
    """Return twice the median of a sorted array, avoiding division so that decimals stay exact."""
    size = F.size(sorted_values)
    lower = F.shiftright(size - 1, 1)
    upper = F.shiftright(size, 1)
    return F.get(sorted_values, lower) + F.get(sorted_values, upper)


def grid_quantile(value: Column, quantile: float, bound: float) -> Column:
    """Aggregate a quantile of ``value`` rounded to a 200,001-point grid over ``[-bound, bound]``.

    The grid bounds memory usage and, unlike a sketch, gives a result independent of row order.
    """
    step = bound / 100_000
    return F.percentile(F.rint(clip(value, bound) / step), quantile) * step
