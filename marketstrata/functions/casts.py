"""Safe casts that parse raw strings into typed values and return null for invalid input.

Spark's ``try_cast`` is too permissive for dirty exports: it accepts ``2018-03`` as a date and
``NaN`` as a number, yet rejects ``3.0`` as an integer. Each cast therefore validates the format
first. The functions return SQL strings because the staging views store these expressions in the catalog.
"""

from __future__ import annotations

# Accepted formats. Numbers may be padded with ASCII whitespace, timestamps only with trailing spaces.
_NUMBER_PATTERN = r"\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+"
_TIMESTAMP_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d++)?(?:Z|[+-]\d\d(?::?\d\d)?)?)?)? *+"

# Fast-path formats that cover nearly all values. They are tried first because they match in about half the time.
_COMMON_INTEGER_PATTERN = r"\d+"
_COMMON_NUMBER_PATTERN = r"-?\d+\.\d+|\d+"
_COMMON_TIMESTAMP_PATTERN = r"2\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d"


def _full_match_sql(column: str, *patterns: str) -> str:
    return rf"{column} RLIKE r'\A(?:{'|'.join(patterns)})\z'"


def as_is(column: str) -> str:
    """Return the column unchanged. Identifiers are never cleaned because a padded ID is a distinct ID."""
    return column


def as_trimmed(column: str) -> str:
    """Trim surrounding spaces. Tabs and non-breaking spaces are preserved, and an all-space value becomes ''."""
    return f"trim({column})"


def as_time(column: str) -> str:
    """Cast to TIMESTAMP_NTZ, independent of the session time zone. Any time zone suffix is ignored."""
    return f"CASE WHEN {_full_match_sql(column, _COMMON_TIMESTAMP_PATTERN, _TIMESTAMP_PATTERN)} THEN try_cast({column} AS TIMESTAMP_NTZ) END"


def as_number(column: str) -> str:
    """Cast a number of any magnitude to an unrounded double."""
    return f"CASE WHEN {_full_match_sql(column, _NUMBER_PATTERN)} THEN try_cast({column} AS DOUBLE) END"


def as_decimal(column: str, precision: int, scale: int) -> str:
    """Cast to a decimal, rounding once (half away from zero) and returning null on overflow.

    Values in scientific notation are range-checked as doubles first: expanding ``1e-999999999`` digit by
    digit would stall the task.
    """
    magnitude = f"abs(try_cast({column} AS DOUBLE))"
    sanitized_sql = (
        f"CASE WHEN {_full_match_sql(column, _COMMON_NUMBER_PATTERN)} THEN {column} "
        f"WHEN NOT {_full_match_sql(column, _NUMBER_PATTERN)} THEN NULL "
        f"WHEN {magnitude} < 1e-39 THEN '0' WHEN {magnitude} < 1e39 THEN {column} END"
    )
    return f"try_cast({sanitized_sql} AS DECIMAL({precision}, {scale}))"


def as_integer(column: str) -> str:
    """Cast to a 32-bit integer: ``'3.5'`` is 4 and ``'1e3'`` is 1000. Digit-only values skip the decimal cast."""
    return (
        f"CASE WHEN {_full_match_sql(column, _COMMON_INTEGER_PATTERN)} THEN try_cast({column} AS INT) "
        f"ELSE try_cast({as_decimal(column, 10, 0)} AS INT) END"
    )


def as_money(column: str) -> str:
    """Cast a monetary amount to DECIMAL(10, 2)."""
    return as_decimal(column, 10, 2)


def as_coordinate(column: str) -> str:
    """Cast a coordinate in degrees to DECIMAL(10, 6)."""
    return as_decimal(column, 10, 6)
