"""Null-safe arithmetic, rounding and small lookups."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    bround,
    floor,
    get,
    isnan,
    lit,
    nanvl,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    try_divide,
    when,
)

NANOS_PER_UNIT = 1e9


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND."""
    return reduce(and_, conditions)


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree to keep the expression shallow."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else lit(False)
    middle = len(conditions) // 2
    return any_of(conditions[:middle]) | any_of(conditions[middle:])


def null_to_false(condition: Column) -> Column:
    """Treat a null condition as false."""
    return condition.eqNullSafe(True)


def is_finite(value: Column) -> Column:
    """Check that the value is not null, NaN or infinite. Spark orders NaN above infinity."""
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def is_present(value: Column) -> Column:
    """Check that the value is neither null nor NaN."""
    return value.isNotNull() & ~isnan(value)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return nanvl(value, lit(None))


def to_nanos(value: Column) -> Column:
    """Convert to fixed-point integer billionths, so that sums are exact and order-independent."""
    return floor(value * NANOS_PER_UNIT + 0.5)


def stable_mean(total: Column, count: Column) -> Column:
    """Round the mean to nine decimals so that summation order cannot push it past a threshold."""
    return to_nanos(total / count) / NANOS_PER_UNIT


def comparable(value: Column) -> Column:
    """Round to six decimals so that ranks and threshold checks ignore floating-point error.

    Means such as 55.5859375 fall exactly on a rounding tie, where that error alone would decide
    the result. Rounding to ten decimals first removes it.
    """
    return F.round(F.round(value, 10), 6)


def one_decimal(value: Column) -> Column:
    """Round for display: cast to six decimals, then round half to even (34.45 gives 34.4)."""
    return bround(value.cast("decimal(18,6)"), 1).cast("double")


def element_at_index(values: Iterable, index: Column) -> Column:
    """Return the element at a zero-based index, or null if the index is out of bounds."""
    return get(lit(list(values)), index)


def array_argmax(values: Column) -> Column:
    """Return the zero-based index of an array's maximum, taking the lowest index on ties."""
    return (array_position(values, array_max(values)) - 1).cast("int")


def has_variation(value: Column) -> Column:
    """Check whether a group has more than one distinct value. Unlike variance, this is exact."""
    return F.min(value) < F.max(value)


def pearson_corr(x: Column, y: Column) -> Column:
    """Compute a group's Pearson correlation over non-null pairs; null if either is constant."""
    both_present = x.isNotNull() & y.isNotNull()
    is_defined = has_variation(when(both_present, x)) & has_variation(
        when(both_present, y)
    )
    denominator = sqrt(regr_sxx(x, y) * regr_syy(x, y))
    return when(is_defined, clamp(try_divide(regr_sxy(x, y), denominator), -1.0, 1.0))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to `[low, high]`, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
