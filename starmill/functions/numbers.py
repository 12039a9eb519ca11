"""Counts, sums, and exact division that rounds half away from zero.

Rounding a floating-point quotient gets ties wrong (1.005 is stored as 1.00499...), and
floating-point sums depend on row order. Integer arithmetic avoids both problems.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    call_function,
    count,
    count_if,
    try_divide,
    try_mod,
    when,
)

# Wide enough to sum any realistic number of 64-bit values without overflow.
WIDE_INTEGER = "decimal(38,0)"

_MAX_SAFE_LONG = 10**18


def rounded_quotient(numerator: Column, denominator: Column) -> Column:
    """Divide two integers and round to the nearest integer; null if the denominator is zero."""
    dividend = numerator.cast(WIDE_INTEGER)
    divisor = denominator.cast(WIDE_INTEGER)
    remainder = try_mod(dividend, divisor)
    truncated = try_divide(dividend - remainder, divisor).cast(WIDE_INTEGER)
    return truncated + when(divisor != 0, call_function("div", remainder * 2, divisor))


def scaled_ratio(numerator: Column, denominator: Column, digits: int) -> Column:
    """Return the ratio of two bigints, scaled by ``10 ** digits`` and rounded to an integer.

    This runs per row, so it uses 64-bit arithmetic wherever that cannot overflow.
    """
    scale = 10**digits
    limit = _MAX_SAFE_LONG // scale
    fits_in_long = numerator.between(-limit, limit) & denominator.between(1, limit)
    rounding_offset = when(numerator < 0, -denominator).otherwise(denominator)
    long_ratio = call_function(
        "div", numerator * (2 * scale) + rounding_offset, denominator * 2
    )
    decimal_ratio = rounded_quotient(numerator.cast(WIDE_INTEGER) * scale, denominator)
    return when(fits_in_long, long_ratio.cast(WIDE_INTEGER)).otherwise(decimal_ratio)


def scaled_to_double(scaled_value: Column, digits: int) -> Column:
    """Convert a fixed-point integer scaled by ``10 ** digits`` to a double."""
    return scaled_value.cast("double") / 10**digits


def conditional_counts(conditions: Mapping[str, Column]) -> list[Column]:
    """Return aggregates that count the rows matching each condition, aliased to its name."""
    return [count_if(condition).alias(name) for name, condition in conditions.items()]


def sum_columns(column_names: Iterable[str]) -> list[Column]:
    """Return aggregates that sum each column and keep its name."""
    return [F.sum(name).alias(name) for name in column_names]


def wide_sum(value: Column) -> Column:
    """Sum an integer column as a wide decimal to avoid overflow."""
    return F.sum(value.cast(WIDE_INTEGER))


def rounded_mean(value: Column) -> Column:
    """Average an integer column and round to the nearest integer; null if there are no values."""
    return rounded_quotient(wide_sum(value), count(value)).cast("double")


def descending_sort_keys(value: Column) -> list[Column]:
    """Return two bigint keys that, sorted ascending, order ``value`` descending with nulls last."""
    return [value.isNull().cast("bigint"), bitwise_not(value)]
