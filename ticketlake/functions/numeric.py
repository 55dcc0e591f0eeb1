"""Exact decimal rounding of ratios and percentile positions.

Rounding a double to one place can go either way on values such as 1.45 that
have no exact binary form. Reports therefore round the exact rational
``num / den`` in long arithmetic: half away from zero, to tenths.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _long(c: Column | int) -> Column:
    return (c if isinstance(c, Column) else F.lit(c)).cast("long")


def round_ratio_tenths(num: Column, den: Column, scale: int = 1) -> Column:
    """``round(scale * num / den, 1)`` half away from zero; null when den is 0.

    ``scale`` is 100 for a percentage and 1 for a mean.
    """
    n = _long(num) * F.lit(scale)
    d = _long(den)
    # floor((20|n| + d) / 2d) in long arithmetic: subtract the remainder first
    # so that the division is exact.
    top = F.abs(n) * 20 + d
    q = ((top - F.pmod(top, d * 2)) / (d * 2)).cast("long")
    return F.when(d != 0, F.signum(n) * q / F.lit(10.0))


def pct_tenths(part: Column, whole: Column) -> Column:
    """Percentage ``100 * part / whole`` rounded half up to one place."""
    return round_ratio_tenths(part, whole, 100)


def mean_tenths(total: Column, count: Column) -> Column:
    """Mean ``total / count`` rounded half away from zero to one place."""
    return round_ratio_tenths(total, count, 1)


def ceil_rank(n: Column, p_percent: int) -> Column:
    """1-based position ``ceil(p * n)`` for ``p = p_percent / 100``, exactly."""
    return ((_long(n) * p_percent + 99) - F.pmod(_long(n) * p_percent + 99, F.lit(100))) / 100
