"""Null-safe summary measures.

Totals skip nulls and give 0 for an all-null group.  Means leave nulls out of
the divisor, are rounded half away from zero to two decimals on the exact
quotient (integer arithmetic, no floating point before the last step) and give
0.0 for an all-null group.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def total(c: Column | str) -> Column:
    """Sum of the non-null values as BIGINT; 0 when there are none, an error beyond BIGINT."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c.cast("decimal(20,0)")), F.lit(0)).cast("bigint")


def rounded_quotient(s: Column, n: Column) -> Column:
    """``s / n`` rounded half away from zero to two decimals, exactly; null when n is 0."""
    s = s.cast(_WIDE)
    n = n.cast(_WIDE)
    num = F.abs(s) * 200 + n
    den = n * 2
    q = (num - num % den) / den
    return F.when(n > 0, (F.signum(s) * q).cast("double") / 100)


def mean_2dp(c: Column | str) -> Column:
    """Exact mean of the non-null values, rounded to two decimals; 0.0 when none."""
    c = F.col(c) if isinstance(c, str) else c
    s = F.sum(c.cast("decimal(20,0)"))
    return F.coalesce(rounded_quotient(s, F.count(c)), F.lit(0.0))
