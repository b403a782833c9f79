"""Aggregate expressions with exact arithmetic on prices.

Prices are doubles. Summing doubles in row order loses precision once a total
passes 2^53 and makes the result depend on partitioning, so totals go through
``decimal(38, 10)`` wherever every value of the group is exact in it, as whole
numbers and amounts with a few decimals below 10^28 are. A group with another
value (very large, very small or infinite), or with a total beyond the decimal
range, is summed as doubles, so that no value is lost. NaN counts as missing.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradestat.functions.numbers import not_nan

EXACT = T.DecimalType(38, 10)


def _changed(value: Column, exact: Column) -> Column:
    """Whether ``exact``, the value as a decimal, is another number."""
    return value.isNotNull() & ~F.coalesce(exact.cast("double") == value, F.lit(False))


def exact_sum(value: Column, window: WindowSpec | None = None) -> Column:
    """Sum of the non-NULL, non-NaN values, of a group or over a window; NULL when there are none."""

    def over(aggregate: Column) -> Column:
        return aggregate if window is None else aggregate.over(window)

    kept = not_nan(value)
    exact = kept.try_cast(EXACT)
    changed = over(F.max(_changed(kept, exact)))
    return F.when(changed, over(F.sum(kept))).otherwise(F.coalesce(over(F.try_sum(exact)).cast("double"), over(F.sum(kept))))


def exact_mean(value: Column) -> Column:
    """Mean of the non-NULL, non-NaN values, rounded once where the sum is exact; NULL when there are none.

    A sum that fits a double is divided as one. A longer one is divided as a
    decimal, whose digits after the point suffice for means of that size. Groups
    with a value beyond the decimal range, 10^28 or more, are summed as doubles.
    """
    kept = not_nan(value)
    exact = kept.try_cast(EXACT)
    changed, total, count = F.max(_changed(kept, exact)), F.try_sum(exact), F.count(kept)
    fits = F.coalesce(total.cast("double").try_cast(EXACT) == total, F.lit(True))
    as_double = F.try_divide(F.coalesce(total.cast("double"), F.sum(kept)), count)
    return F.when(changed, F.try_divide(F.sum(kept), count)).when(fits, as_double).otherwise(F.try_divide(total, count).cast("double"))


def finite_max(value: Column) -> Column:
    """Largest value, NaN counting as NULL."""
    return F.max(not_nan(value))


def finite_min(value: Column) -> Column:
    """Smallest value, NaN counting as NULL."""
    return F.min(not_nan(value))


def is_subtotal(category: Column) -> Column:
    """Subtotal rows carry the category ``all_commodities`` (NULL is detail)."""
    return F.coalesce(category == F.lit("all_commodities"), F.lit(False))
