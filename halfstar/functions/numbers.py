"""Column expressions for strict number parsing and for number formatting."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than Spark's casts, which also accept 'NaN', '1d', hex floats and control-char padding.
INTEGER_PATTERN = r"\A[ \t]*+[+-]?[0-9]++[ \t]*+\z"
DECIMAL_PATTERN = (
    r"\A[ \t]*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[ \t]*+\z"
)


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed 64-bit ASCII integer, ignoring padding; null if invalid."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite ASCII decimal number, ignoring padding; null if invalid."""
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def double_array(values: Iterable[float]) -> Column:
    """Build a constant array of one or more doubles.

    The values are passed as a single string literal, which is cheap to serialize and analyse.
    """
    return F.split(F.lit(",".join(repr(float(value)) for value in values)), ",").cast(
        "array<double>"
    )


def format_count(count: Column) -> Column:
    """Format an integer with thousands separators, such as '12,345'."""
    return F.format_number(count, 0)


def format_plain_number(value: Column) -> Column:
    """Format a number without trailing zeros or an exponent, such as '5' or '0.00071'."""
    return F.call_function("format_number", value, F.lit("0.#################"))


def format_percent(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Format a ratio as a percentage, such as '31.40%', rounding half to even."""
    percent = F.bround(F.try_divide(numerator * 100, denominator), decimals)
    return F.concat(F.format_number(percent, decimals), F.lit("%"))
