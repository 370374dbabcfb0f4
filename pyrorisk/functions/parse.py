"""Strict, non-raising parsers for landed text columns.

Spark's own casts are lenient in ways that change results ('1d' casts to 1.0,
'2025' parses as a date) and raise under ANSI mode, so every parser here first
checks the text shape with a regular expression and then uses a ``try_`` form.
Patterns end in ``\\z``, as ``$`` would let a line break follow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# The same with an optional exponent, for JSON numbers rendered as text.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# ISO calendar date, optionally followed by a space and a time of day.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9]([.][0-9]+)?)?)?\z"
COMPACT_DATE_PATTERN = r"^[0-9]{8}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(col: Column | str) -> Column:
    return F.coalesce(_col(col).rlike(DECIMAL_PATTERN), F.lit(False))


def decimal_or_null(col: Column | str, allow_exponent: bool = False) -> Column:
    """Text holding a decimal number as a double; anything else (NaN, '1,5', '') is NULL."""
    c = _col(col)
    pattern = NUMBER_PATTERN if allow_exponent else DECIMAL_PATTERN
    return F.when(c.rlike(pattern), c.try_cast("double"))


def decimal_or_zero(col: Column | str) -> Column:
    """Count text as a double, where missing or unreadable text counts as 0."""
    return F.coalesce(decimal_or_null(col), F.lit(0.0))


def iso_date_prefix(col: Column | str) -> Column:
    """A real calendar date written YYYY-MM-DD (a time of day after a space is ignored), else NULL."""
    c = _col(col)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def is_compact_date(col: Column | str) -> Column:
    c = _col(col)
    return c.rlike(COMPACT_DATE_PATTERN) & F.try_to_date(c, "yyyyMMdd").isNotNull()


def compact_date_or_null(col: Column | str) -> Column:
    c = _col(col)
    return F.when(c.rlike(COMPACT_DATE_PATTERN), F.try_to_date(c, "yyyyMMdd"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(3_600_000_000.0)
