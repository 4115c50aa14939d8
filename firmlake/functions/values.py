"""Parse dates, timestamps and numbers from the register's strings. Values in any other format become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts are much more lenient than these patterns: they accept "2020" as a date and "1e3" or "NaN" as a number.
_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = (
    _DATE_PATTERN + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"
)
_NUMBER_PATTERN = r"^[ \t\r\n]*[+-]?[0-9]+(\.[0-9]+)?[ \t\r\n]*\z"

_SECONDS_PER_DAY = 86_400


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def day(text: Column | str) -> Column:
    """Parse a leading ``yyyy-MM-dd`` date, ignoring any time or time zone after it."""
    text = _to_column(text)
    return F.when(text.rlike(_DATE_PATTERN), text.substr(1, 10)).try_cast("date")


def instant(text: Column | str) -> Column:
    """Parse a ``yyyy-MM-ddTHH:mm:ss`` timestamp with optional fractional seconds and a required ``Z`` or offset."""
    text = _to_column(text)
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text).try_cast("timestamp")


def number(text: Column | str) -> Column:
    """Parse a plain decimal number as a double, allowing a sign and surrounding whitespace."""
    text = _to_column(text)
    return F.when(text.rlike(_NUMBER_PATTERN), text).cast("double")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def year_end(year: Column | str) -> Column:
    """Return 31 December of the given year."""
    return F.make_date(year, F.lit(12), F.lit(31))


def lenient_year(text: Column | str) -> Column:
    """Extract the year from a date string, returning null if it cannot be parsed."""
    return F.year(day(text))


def is_malformed_date(text: Column | str) -> Column:
    """Return whether the string is non-empty but cannot be parsed as a date."""
    text = _to_column(text)
    return text.isNotNull() & (text != "") & day(text).isNull()


def strict_year(text: Column | str) -> Column:
    """Extract the year from a date string. Null or empty input returns null; a malformed date fails the query."""
    parse_error = F.raise_error(F.concat(F.lit("Not a date: "), _to_column(text)))
    return F.when(is_malformed_date(text), parse_error).otherwise(lenient_year(text))


def safe_ratio(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide ``dividend`` by ``divisor``, returning null unless the divisor is positive."""
    divisor = _to_column(divisor)
    return F.when(divisor > 0, F.try_divide(dividend, divisor))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to the range ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def clean_tag(name: Column | str) -> Column:
    """Strip the ``{namespace}`` prefix and surrounding whitespace from an XML name."""
    return F.btrim(F.substring_index(name, "}", -1), F.lit(" \t\r\n"))
