"""Lenient casts that turn unreadable input into NULL instead of an error.

All of them are built-in expressions (``try_cast``, ``rlike``), so they stay
inside whole-stage code generation and behave the same whatever the session's
ANSI setting is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted timestamp text: date, a space or "T", time, optional fraction.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"
# Text of a whole number, optionally signed.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# A decimal number: the whole part can be empty, and one digit at least is there.
DECIMAL_TEXT = r"^([+-]?[0-9]*)\.[0-9]*$"
# Any number, with or without an exponent, or NaN or an infinity; no type suffix such as 5d.
NUMBER_TEXT = r"^[+-]?((([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)|(?i:nan|inf|infinity))$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_timestamp_text(text: Column | str) -> Column:
    """True when the text has the accepted timestamp form (calendar not checked)."""
    return _col(text).rlike(TIMESTAMP_TEXT)


def parse_utc_timestamp(text: Column | str) -> Column:
    """Read wall-clock text as a UTC timestamp; anything unreadable gives NULL.

    Only ``YYYY-MM-DD HH:MM:SS`` (or with ``T``), optionally with a fraction,
    is read.  Impossible calendar dates such as 2024-02-30 give NULL.  The text
    is read as UTC whatever the session time zone is.
    """
    t = _col(text)
    return F.when(
        is_timestamp_text(t), F.concat(t, F.lit("Z")).try_cast("timestamp")
    )


def timestamp_to_utc(value: Column | str) -> Column:
    """A timestamp column that may arrive as text or as a timestamp."""
    return parse_utc_timestamp(_col(value).cast("string"))


def to_float(value: Column | str) -> Column:
    """Narrow to a 32-bit float; NaN stays NaN and text that is no number is NULL."""
    return _col(value).try_cast("double").try_cast("float")


def to_int(value: Column | str) -> Column:
    """A 32-bit int, truncating fractions; NULL outside the int range or for NaN."""
    return _col(value).try_cast("double").try_cast("int")


def to_bigint_exact(value: Column | str) -> Column:
    """A bigint from an integer column; NULL outside the 64-bit range."""
    return _col(value).try_cast("bigint")


def parse_number(text: Column | str) -> Column:
    """A double from trimmed text; ``NaN`` is allowed, other non-numbers give NULL."""
    t = F.trim(_col(text))
    return F.when(t.rlike(NUMBER_TEXT), t.try_cast("double"))


def parse_whole_number(text: Column | str) -> Column:
    """A bigint from trimmed text, fractions truncated toward zero.

    Whole-number text is read exactly (no detour through double); of a decimal
    number only the whole part is read, so no digit can round it up; NaN,
    infinities and values beyond 64 bits are NULL.
    """
    t = F.trim(_col(text))
    whole = F.regexp_extract(t, DECIMAL_TEXT, 1)
    return (
        F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))
        .when(t.rlike(DECIMAL_TEXT) & t.rlike("[0-9]"),
              F.when(whole.isin("", "+", "-"), F.lit(0).cast("bigint")).otherwise(whole.try_cast("bigint")))
        .when(t.rlike(NUMBER_TEXT), t.try_cast("decimal(38,18)").try_cast("bigint"))
    )


def empty_as_null(text: Column | str) -> Column:
    """Trimmed text, with the empty string as NULL."""
    t = F.trim(_col(text))
    return F.when(t != "", t)
