"""Deterministic arithmetic that does not depend on partitioning or row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, rint, try_divide, when

from plugtrace.functions.evaluation import reusable

_DECIMAL_NUMBER = r"^[+-]?(\d++(\.\d*+)?|\.\d++)([eE][+-]?\d++)?\z"
_MILLION = 1e6
_FIXED_POINT_SCALE = 2**32
_FIXED_POINT_LIMIT = 1e12
_RELATIVE_EPSILON = 2.0**-51


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number; return null for other text, such as ``NaN`` or ``1,5``."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_NUMBER) & (F.abs(number) < float("inf")), number)


def to_fixed_point_parts(value: Column | str) -> tuple[Column, Column]:
    """Convert a double to a (fixed-point units, overflow) pair, of which at most one is non-null.

    The units are decimals, so their sum is exact and independent of order. The floating-point
    error of a short decimal, such as 0.1, is dropped. A magnitude of 1e12 or more, which no meter
    reports, is returned as the overflow and summed as a plain double.
    """
    value = col(value) if isinstance(value, str) else value
    scaled = value * _MILLION
    millionths = rint(scaled)
    residual = scaled - millionths
    residual_units = when(
        F.abs(residual) > F.abs(scaled) * _RELATIVE_EPSILON,
        rint(residual * _FIXED_POINT_SCALE),
    ).otherwise(0)
    units = millionths.cast("bigint").cast(
        "decimal(19, 0)"
    ) * _FIXED_POINT_SCALE + residual_units.cast("bigint")
    is_in_range = F.abs(value) < _FIXED_POINT_LIMIT
    return when(is_in_range, units), when(~is_in_range, value)


def from_fixed_point_parts(units: Column, overflow: Column) -> Column:
    """Convert ``to_fixed_point_parts`` results, or their sums, to a double. Null counts as 0."""
    exact = coalesce(units.cast("double") / _FIXED_POINT_SCALE / _MILLION, lit(0.0))
    return exact + coalesce(overflow, lit(0.0))


@reusable
def exact_sum(value: Column | str) -> Column:
    """Sum a column using decimal arithmetic. An empty sum is 0."""
    return from_fixed_point_parts(*map(F.sum, to_fixed_point_parts(value)))


def exact_weighted_sum(value: Column, weight: Column) -> Column:
    """Compute ``exact_sum`` as if each value occurred ``weight`` times, even for large weights."""
    units, overflow = to_fixed_point_parts(value)
    return from_fixed_point_parts(F.sum(units * weight), F.sum(overflow * weight))


@reusable
def exact_mean(value: Column | str) -> Column:
    """Average the non-null values using ``exact_sum``; return null if there are none."""
    return try_divide(exact_sum(value), count(value))


def exact_difference(left: Column, right: Column) -> Column:
    """Subtract two close meter readings, removing floating-point error from the difference."""
    rounded = rint((left - right) * _MILLION) / _MILLION + 0.0
    is_close = (
        F.abs(left - right - rounded)
        <= (F.abs(left) + F.abs(right)) * _RELATIVE_EPSILON
    )
    return when(is_close, rounded).otherwise(left - right)


@reusable
def round_half_even(value: Column | str, places: int) -> Column:
    """Round half to even, detecting ties on the decimal value that the double represents.

    A decimal tie such as 2.675 has no exact double representation, so a value within rounding
    error of a tie is treated as one.
    """
    scale = 10.0**places
    scaled = (col(value) if isinstance(value, str) else value) * scale
    nearest_half = rint(scaled * 2) / 2
    is_close = F.abs(scaled - nearest_half) <= F.abs(scaled) * 2e-15 + 1e-10
    return rint(when(is_close, nearest_half).otherwise(scaled)) / scale + 0.0
