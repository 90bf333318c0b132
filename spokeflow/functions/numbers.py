"""Strict number parsing. Unlike Spark's casts, these parsers reject padding, ``+1``, ``NaN`` and ``1d``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

_INTEGER_PATTERN = r"\A-?\d{1,15}\z"
_DECIMAL_PATTERN = r"\A-?\d++(?:\.\d++)?(?:[eE][+-]?\d++)?\z"


def whole_number(text: Column) -> Column:
    """Parse an integer of up to 15 digits with an optional minus sign; return null if invalid."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def decimal_number(text: Column) -> Column:
    """Parse a double with an optional minus sign, fraction and exponent; return null if invalid."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null so that aggregations skip them."""
    return when(F.abs(value) < float("inf"), value)


def is_positive(value: Column) -> Column:
    """Check whether the value is finite and positive; never returns null. Spark sorts NaN above infinity."""
    return value.isNotNull() & (value > 0) & (value < float("inf"))
