"""Numeric predicates and flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(value) -> Column:
    """True when the value is neither NULL nor NaN."""
    v = _col(value)
    return v.isNotNull() & ~F.isnan(v)


def increase_flag(other, current) -> Column:
    """1 when ``current > other`` with both present, non-zero and not NaN, else 0."""
    o, c = _col(other), _col(current)
    ok = (o.isNotNull() & c.isNotNull() & (o != 0) & (c != 0)
          & ~F.isnan(o) & ~F.isnan(c) & (c > o))
    return F.when(ok, F.lit(1)).otherwise(F.lit(0))


def outside_limits(value, lower, upper) -> Column:
    """True when ``value`` lies strictly outside [lower, upper]; a value equal to a limit is inside.

    A NaN value gives false; NULL inputs give NULL (treated as false by filters).
    """
    v = _col(value)
    return ~F.isnan(v) & ((v > _col(upper)) | (v < _col(lower)))
