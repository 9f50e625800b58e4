"""Strict parsers for exported strings. Invalid input returns null instead of raising an error.

Spark's casts are too permissive (they accept ``NaN``, ``1d``, or ``2004`` as a date), so values are
validated against a regex first.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, date_from_unix_date, lit, when

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
_DATE_PATTERN = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"
_SECONDS_PER_DAY = 86_400


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def _cast_if_matches(text: Column | str, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    return when(text.rlike(pattern), text.try_cast(data_type))


def whole_number(text: Column | str) -> Column:
    """Parse a 64-bit integer with an optional sign; ``007`` and `` 7 `` both parse as 7."""
    return _cast_if_matches(text, _INTEGER_PATTERN, "bigint")


def number(text: Column | str) -> Column:
    """Parse a finite double with an optional fraction and exponent."""
    value = _cast_if_matches(text, _NUMBER_PATTERN, "double")
    return when(F.abs(value) < math.inf, value)


def calendar_date(text: Column | str) -> Column:
    """Parse a valid date in ``yyyy-mm-dd`` format."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Return the integer quotient, exact over the full 64-bit range."""
    return call_function("div", as_column(dividend), lit(divisor))


def utc_day(epoch_seconds: Column | str) -> Column:
    """Convert a positive Unix timestamp to a UTC date, regardless of the session time zone."""
    return date_from_unix_date(
        integer_divide(epoch_seconds, _SECONDS_PER_DAY).cast("int")
    )


def positive_or_null(value: Column) -> Column:
    """Return the value if it is positive, otherwise null. The exports use 0 for unknown amounts."""
    return when(value > 0, value)
