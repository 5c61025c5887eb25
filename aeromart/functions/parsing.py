"""Parsers for feed strings. Each returns null for invalid input; combine with `assert_condition` to fail instead.

Spark's casts are more permissive than the feed formats (they accept `2d`, `NaN` or `2024-3`), so values are validated
against a pattern and the cast is used only for conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_FORMAT = "yyyy-MM-dd"

_DAY_FIRST_TIME_PATTERN = r"^(\d{1,2})-(\d{1,2})-(?!0000)(\d{4}) (\d{1,2}:\d{1,2})\z"
_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"
_DECIMAL_PATTERN = r"^ *+[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_INTEGER_PATTERN = r"^ *+[+-]?\d++ *+\z"


def parse_timestamp(text: Column) -> Column:
    """Parse `day-month-year hour:minute` as `timestamp_ntz`. Zero padding is optional."""
    year_first_text = F.regexp_replace(text, _DAY_FIRST_TIME_PATTERN, "$3-$2-$1 $4")
    return F.when(
        text.rlike(_DAY_FIRST_TIME_PATTERN), year_first_text.try_cast("timestamp_ntz")
    )


def parse_date(text: Column, pattern: str = ISO_DATE_FORMAT) -> Column:
    """Parse a date using the given Spark datetime pattern."""
    if pattern == ISO_DATE_FORMAT:
        return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))
    return F.try_to_date(text, pattern)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number as a double, allowing an exponent and surrounding spaces."""
    value = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer. Decimal notation such as `12.0` is invalid."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def assert_condition(condition: Column, message: Column) -> Column:
    """Return true where `condition` holds; fail the job with `message` if it is false or null."""
    return F.when(condition, True).otherwise(F.raise_error(message))
