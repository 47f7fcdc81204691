"""Numeric expressions that safely handle nulls, NaN, infinities and overflow."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnan,
    least,
    lit,
    try_divide,
    try_subtract,
    when,
)


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(column_name: str) -> Column:
    """Replace NaN and infinities with null so that aggregates skip them."""
    return when(is_finite(column_name), col(column_name))


def above(value: Column, limit: float) -> Column:
    """Return ``value > limit``, or false if the value is NaN."""
    return (value > limit) & ~isnan(value)


def at_least(value: Column, limit: float) -> Column:
    """Return ``value >= limit``, or false if the value is NaN."""
    return (value >= limit) & ~isnan(value)


def null_to_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to ``[low, high]``. Null maps to ``low`` and NaN maps to ``high``."""
    return least(greatest(value, lit(low)), lit(high))


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is null or zero."""
    return try_divide(part, total) * 100


def percent_change(current: Column, previous: Column) -> Column:
    """Return the change as a percentage of signed ``previous``, or null if it is null or zero."""
    change = coalesce(
        try_subtract(current, previous).cast("double"),
        current.cast("double") - previous,
    )
    return percent(change, previous)


def float_sum(amount: Column | str) -> Column:
    """Sum as double to avoid overflow. Intended for totals that are only used in ratios."""
    return F.sum((col(amount) if isinstance(amount, str) else amount).cast("double"))


def sum_if(condition: Column, amount: Column) -> Column:
    """Sum ``amount`` over the rows matching the condition, returning 0 if none match."""
    return F.sum(when(condition, amount).otherwise(0))
