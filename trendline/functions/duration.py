"""ISO-8601 duration text to clock text, as native Column expressions.

Two readings are offered:

* ``duration_compat`` keeps the positional reading the fact table has always
  stored: unit letters become separators and pieces are read by place, not by
  unit, so ``PT5M`` and ``PT5S`` both give ``00:05``.
* ``duration_exact`` reads units by name and gives an unambiguous
  ``HH:MM:SS`` clock with unbounded hours, or null for text that is not a
  duration.  ``duration_seconds`` exposes its intermediate value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A duration read by unit name: days, then an optional time part.
EXACT_DURATION_PATTERN = r"^P(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?)?\z"


def duration_compat(duration: Column) -> Column:
    """Clock text under the positional rule; null input gives ``00:00``.

    The last three places of a short text, or the first three of a long one,
    are hours, minutes and seconds, two characters each; zero seconds are left out.
    """
    found = F.split(F.translate(F.replace(duration, F.lit("PT"), F.lit("")), "HMS", ":::"), ":", -1)
    places = F.slice(F.concat(F.array_repeat(F.lit("0"), 3 - F.size(found)), found), 1, 3)
    clock = F.array_join(F.transform(places, lambda p: F.lpad(p, 2, "0")), ":")
    return F.coalesce(F.regexp_replace(clock, r"(?s)^(.*):00\z", "$1"), F.lit("00:00"))


def duration_seconds(duration: Column) -> Column:
    """Whole seconds of a duration read by unit names, or null when invalid."""
    valid = duration.rlike(EXACT_DURATION_PATTERN) & duration.rlike(r"\d")

    def part(i: int) -> Column:
        digits = F.regexp_replace(F.regexp_extract(duration, EXACT_DURATION_PATTERN, i), "^0+", "")
        return F.when(digits == "", F.lit(0)).otherwise(digits.try_cast("decimal(20,0)"))

    # A part or a total beyond BIGINT gives null.
    total = part(1) * 86400 + part(2) * 3600 + part(3) * 60 + part(4)
    return F.when(valid, total.try_cast("bigint"))


def duration_exact(duration: Column) -> Column:
    """``HH:MM:SS`` with at least two hour digits, or null when invalid."""
    s = duration_seconds(duration)
    hours = ((s - s % 3600).cast("decimal(19,0)") / 3600).cast("bigint")
    clock = F.format_string("%02d:%02d:%02d", hours, F.floor((s % 3600) / 60), s % 60)
    return F.when(s.isNotNull(), clock)


def duration_bucket(seconds: Column) -> Column:
    """Length class of a video from its exact seconds."""
    return (F.when(seconds.isNull(), "unknown")
            .when(seconds < 60, "short")
            .when(seconds < 1200, "medium")
            .when(seconds < 3600, "long")
            .otherwise("very_long"))
