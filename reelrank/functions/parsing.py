"""Strict parsers for raw values. Invalid input becomes null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts are more lenient than these patterns, accepting "12d" or a date with trailing text.
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_NUMBER_PATTERN = r"\A *[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]+)? *\z"
_DATE_PATTERN = r"\A *(?!0000)[0-9]{4}(-[0-9]{2}){0,2} *\z"

_LONG_RANGE = 2.0**63


def safe_int(text: Column) -> Column:
    """Parse ``text`` as an optionally signed 64-bit integer, ignoring surrounding spaces."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))


def safe_number(text: Column) -> Column:
    """Parse ``text`` as a finite double with an optional sign and exponent."""
    return F.when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null so they do not propagate into aggregates."""
    return F.when(F.abs(value) < float("inf"), value)


def truncate_int(value: Column) -> Column:
    """Truncate a double toward zero; return null if it is not finite or overflows a long."""
    return F.when(
        (value >= -_LONG_RANGE) & (value < _LONG_RANGE), value.try_cast("long")
    )


def truncated_number(text: Column) -> Column:
    """Parse a decimal and truncate it toward zero, preserving digits that a double would lose."""
    integer_part = F.regexp_extract(text, r"\A *([+-]?[0-9]+)(\.[0-9]*)? *\z", 1)
    return F.when(integer_part != "", integer_part.try_cast("long")).otherwise(
        truncate_int(safe_number(text))
    )


def release_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd``, ``yyyy-MM`` or ``yyyy`` date; month and day default to 1."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def release_year(text: Column) -> Column:
    """Return the year of :func:`release_date`."""
    return F.year(release_date(text))
