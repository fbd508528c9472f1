"""Numeric predicates and text-to-number rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")

# A decimal or E-notation number: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent. No hex, no type suffixes,
# no inner spaces.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def is_finite(c: Column) -> Column:
    """Non-null, not NaN and not infinite (Spark orders NaN above +inf)."""
    return F.coalesce(F.abs(c) < F.lit(INF), F.lit(False))


def is_nan(c: Column) -> Column:
    """True for NaN, false for null and for every other value."""
    return F.coalesce(F.isnan(c), F.lit(False))


def number_from_text(text: Column) -> Column:
    """Read a decimal or E-notation number after stripping spaces at both ends.

    Anything else (empty text, words, spreadsheet errors, tabs) is null. A
    number too large for a double becomes infinity.
    """
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))


def is_integer_text(t: Column) -> Column:
    """Integer text that fits a signed 64-bit value."""
    return t.rlike(INTEGER_PATTERN) & t.try_cast("bigint").isNotNull()


def epoch_to_time(seconds: Column) -> Column:
    """Seconds after 1970-01-01 00:00 UTC as a timestamp (null when not finite
    or beyond the timestamp range)."""
    return F.when(is_finite(seconds) & (F.abs(seconds) < F.lit(9.2e12)), F.timestamp_seconds(seconds))


def whole_units(seconds: Column, unit_seconds: int) -> Column:
    """How many whole units (minutes, hours) an epoch holds; null beyond the timestamp range."""
    in_range = F.when(is_finite(seconds) & (F.abs(seconds) < F.lit(9.2e12)), seconds)
    return F.floor(in_range / F.lit(unit_seconds))


def floor_epoch(seconds: Column, unit_seconds: int) -> Column:
    """Epoch seconds cut down to a whole unit (minute, hour), as a timestamp."""
    return epoch_to_time(whole_units(seconds, unit_seconds) * F.lit(unit_seconds))


def positive_zero(c: Column) -> Column:
    """Turn -0.0 into 0.0 so equal readings hash and print the same."""
    return c + F.lit(0.0)
