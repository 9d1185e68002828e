"""Numeric conversions used when tables are typed for storage."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SMALLINT_MIN, SMALLINT_MAX = -32768, 32767


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: str | Column) -> Column:
    x = _col(c)
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def smallint_fits(c: str | Column) -> Column:
    """True when a double truncates to a value inside the ``SMALLINT`` range."""
    x = _col(c)
    return is_finite(x) & (x > F.lit(SMALLINT_MIN - 1)) & (x < F.lit(SMALLINT_MAX + 1))


def truncate_to_smallint(c: str | Column) -> Column:
    """Whole degrees, truncated toward zero (-34.65 -> -34, 58.99 -> 58).

    Null, NaN, infinite and out-of-range values give null instead of failing.
    """
    x = _col(c)
    return F.when(smallint_fits(x), x.cast("smallint"))


def nan_to_null(c: str | Column) -> Column:
    """Treat NaN as missing, as the cleaning rules do."""
    x = _col(c)
    return F.nanvl(x, F.lit(None).cast("double"))
