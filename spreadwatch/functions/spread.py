"""Exact decimal spread arithmetic.

A spread is ``100 * |a - b| / min(a, b)`` percent. The threshold test is done by
cross-multiplying, before any rounding, so a true spread of 0.0499996 does not
pass a 0.05 threshold although it rounds to 0.050000. The stored value is the
exact quotient rounded half-up to six places; multiplying by 100 before dividing
keeps Spark's decimal division from rounding twice.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spreads of this many percent or more do not fit the stored decimal(10,6).
SPREAD_LIMIT_PCT = 10000


def pct_literal(pct: float | str | Decimal) -> Column:
    """A threshold in percent as an exact decimal literal (0.05 means 5 bp)."""
    return F.lit(Decimal(str(pct)))


def spread_abs(a: Column, b: Column) -> Column:
    return F.abs(a - b)


def reaches(a: Column, b: Column, pct: float | str | Decimal) -> Column:
    """``100 * |a - b| >= pct * min(a, b)``, compared exactly."""
    return F.abs(a - b) * F.lit(100) >= pct_literal(pct) * F.least(a, b)


def priceable(a: Column, b: Column) -> Column:
    """Both prices positive and the spread below the storable limit."""
    low = F.least(a, b)
    return (low > F.lit(0)) & (F.abs(a - b) < F.lit(SPREAD_LIMIT_PCT // 100) * low)


def spread_pct(a: Column, b: Column) -> Column:
    """Exact spread in percent, rounded half-up to six places; NULL when the
    lower price is not positive or the spread does not fit decimal(10,6)."""
    low = F.least(a, b)
    value = F.try_divide(F.abs(a - b) * F.lit(100), low)
    return F.when(priceable(a, b), F.round(value, 6).try_cast("decimal(10,6)"))


def relative_change_pct(new: Column, old: Column) -> Column:
    """``100 * |new - old| / old`` rounded half-up to six places, NULL when
    ``old`` is not positive or the value is 10000 or more."""
    ok = (old > F.lit(0)) & (F.abs(new - old) < F.lit(SPREAD_LIMIT_PCT // 100) * old)
    value = F.try_divide(F.abs(new - old) * F.lit(100), old)
    return F.when(ok, F.round(value, 6).try_cast("decimal(10,6)"))


def spread_double(a: Column, b: Column) -> Column:
    """The spread as a double, for sketches and percentiles."""
    low = F.least(a, b).cast("double")
    return F.abs(a - b).cast("double") * F.lit(100.0) / low
