"""Numeric parsing for dirty strings, and null-safe sums."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER = r"[+-]?\d+"
DECIMAL = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
FLOAT_PATTERN = rf"{DECIMAL}|(?i:nan|[+-]?inf(?:inity)?)"


def is_number(text: Column, pattern: str = DECIMAL) -> Column:
    """Check whether the whole string matches the numeric pattern, ignoring surrounding spaces."""
    return text.rlike(rf"^ *(?:{pattern}) *\z")


def parse_number(value: Column, data_type: str, pattern: str = DECIMAL) -> Column:
    """Cast the value to `data_type`, returning null if it is non-numeric or out of range.

    A plain cast would also accept Java literals such as `1f` and `0x1p3`. Casting to `int`
    truncates the fractional part, so `2019.0` becomes 2019.
    """
    text = value.cast("string")
    number = text.try_cast("double") if data_type == "int" else text
    return F.when(is_number(text, pattern), number.try_cast(data_type))


def finite_or_zero(number: Column) -> Column:
    """Replace null, NaN and infinite values with 0 so that they don't propagate into a sum."""
    return F.when(F.abs(number) < float("inf"), number).otherwise(0.0)


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))
