"""Numeric helpers that behave the same with ANSI mode on or off."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_NUMBER = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_GROUPED_NUMBER = r"\A[+-]?[1-9][0-9]{0,2}(,[0-9]{3})+(\.[0-9]*)?\z"


def int_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact integer quotient of non-negative values."""
    return F.call_function("div", dividend, F.lit(divisor))


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Return the exact integer quotient, rounding towards negative infinity."""
    return int_divide(dividend - F.pmod(dividend, F.lit(divisor)), divisor)


def share(count: Column, total: Column) -> Column:
    """Return ``count / total``, or 0 when both counts are 0."""
    return count / F.greatest(total, F.lit(1))


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def round_for_ranking(value: Column) -> Column:
    """Round a ranking value so that equal results tie regardless of floating-point summation order."""
    return F.round(value, 12)


def sigmoid(value: Column) -> Column:
    """Apply the logistic function."""
    return 1.0 / (1.0 + F.exp(-value))


def clip(
    value: Column, low: Column | float | None = None, high: Column | float | None = None
) -> Column:
    """Clip a value to optional bounds, preserving nulls unlike ``least`` and ``greatest``."""
    clipped = value if low is None else F.greatest(value, F.lit(low))
    clipped = clipped if high is None else F.least(clipped, F.lit(high))
    return F.when(value.isNotNull(), clipped)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def parse_number(text: Column) -> Column:
    """Trim spaces and parse a decimal number; return null for other text, such as "NA", "$99" or "inf"."""
    trimmed = F.trim(text)
    return F.when(
        trimmed.rlike(_DECIMAL_NUMBER), finite_or_null(trimmed.try_cast("double"))
    )


def strip_thousands_separators(text: Column) -> Column:
    """Trim spaces and remove thousands separators, as in "1,024.50"; keep other commas, as in "1,5"."""
    trimmed = F.trim(text)
    has_separators = trimmed.contains(",") & trimmed.rlike(_GROUPED_NUMBER)
    return F.when(has_separators, F.translate(trimmed, ",", "")).otherwise(trimmed)
