"""Finiteness checks, integer arithmetic and forecast rounding."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import bround, isnan, lit, pmod, rint, when

from skytally.functions.columns import ColumnOrName, as_column


def is_finite(value: ColumnOrName) -> Column:
    """Return true unless the value is null, NaN or infinite. Spark orders NaN above infinity."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def is_number(value: ColumnOrName) -> Column:
    """Return true unless the value is null or NaN. Infinite values count as numbers."""
    return as_column(value).isNotNull() & ~isnan(value)


def floor_to_multiple(value: ColumnOrName, step: int) -> Column:
    """Round an integer down to the nearest multiple of `step`."""
    return as_column(value) - pmod(as_column(value), lit(step))


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp a value to [`low`, `high`]. Unlike `least` and `greatest`, this preserves nulls."""
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def clamp_round(prediction: ColumnOrName) -> Column:
    """Clamp a negative prediction to 0 and round to two decimal places, half to even."""
    return bround(clamp(prediction, 0.0, math.inf), 2)


def round_whole(prediction: ColumnOrName) -> Column:
    """Round to the nearest integer, half to even. Negative values are not clamped."""
    return rint(prediction).cast("long")
