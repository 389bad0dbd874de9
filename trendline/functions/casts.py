"""Typing of landed text fields with unparsable values becoming null.

Every cast here is total: under ANSI mode a plain ``cast`` raises on bad
input, so each parser validates the text with a pattern and uses
``try_cast`` for range checks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_MIN, _INT_MAX = -(2 ** 31), 2 ** 31 - 1

# ISO-8601 instant: date, 'T', time with optional fraction, then Z or an offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"


def strip_space(c: Column) -> Column:
    """Remove surrounding white space (space, tab, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def counter_from_text(c: Column) -> Column:
    """An optional sign and digits within BIGINT range, after trimming; else null."""
    t = strip_space(c)
    return F.when(t.rlike(r"^[+-]?\d+\z"), t.try_cast("bigint"))


def int_in_range(c: Column) -> Column:
    """An integral value kept only when it fits a 32-bit INT."""
    return F.when(c.between(_INT_MIN, _INT_MAX), c.cast("int"))


def instant_from_iso(c: Column) -> Column:
    """An ISO-8601 date-time with zone, as that instant; other text gives null."""
    return F.when(c.rlike(ISO_INSTANT_PATTERN), c.try_cast("timestamp"))


def date_from_text(c: Column) -> Column:
    """``yyyy-MM-dd`` text as a date; other text gives null."""
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
