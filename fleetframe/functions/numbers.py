"""Numeric validation and conversion for sensor readings and strings. Arguments are column names."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, rlike, when

BYTES_PER_MB = 1024 * 1024

# Possessive quantifiers keep matching linear-time on long runs of digits followed by invalid characters.
_DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def is_finite(value: str) -> Column:
    """Check that the value is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return expr(f"abs({value}) < CAST('Infinity' AS DOUBLE)")


def finite_or_null(value: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), expr(value))


def parse_decimal(text: str) -> Column:
    """Parse a finite decimal as a double, or return null. A plain cast would also accept ``1d`` or ``NaN``."""
    return when(
        rlike(text, lit(_DECIMAL_PATTERN)),
        finite_or_null(f"try_cast({text} AS DOUBLE)"),
    )


def floor_to(value: str, step: int) -> Column:
    """Round the value down to a multiple of ``step``, returning a bigint."""
    return expr(f"try_subtract(floor({value}), pmod(floor({value}), {step}))")


def percent(numerator: str, denominator: str) -> Column:
    """Return ``100 * numerator / denominator``, or null if the denominator is zero."""
    return expr(f"try_divide(100D * {numerator}, {denominator})")
