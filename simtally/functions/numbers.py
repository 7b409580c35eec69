"""Numeric helpers for comparisons and matrices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def gap(current: Column | str, prior: Column | str) -> Column:
    """Current minus prior."""
    return _col(current) - _col(prior)


def pct_change(gap_col: Column | str, base: Column | str) -> Column:
    """``gap / base * 100`` rounded half-to-even to 2 places; 0.0 when the base is 0, never -0.0.

    Rounding is ``rint(x * 100) / 100`` in doubles, which is exactly how
    NumPy rounds a float to two decimals.
    """
    ratio = F.try_divide(_col(gap_col).cast("double"), _col(base).cast("double")) * 100.0
    rounded = F.coalesce(F.rint(ratio * 100.0) / 100.0, F.lit(0.0))
    return F.when(rounded == 0.0, F.lit(0.0)).otherwise(rounded)


def blank_zero(c: Column | str) -> Column:
    """Null instead of zero, for matrix cells that should read as empty."""
    return F.nullif(_col(c), F.lit(0))
