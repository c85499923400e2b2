"""Measure handling: NaN as missing, single-precision limits, safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(value) -> Column:
    """True when a measure is neither null nor NaN."""
    v = _col(value)
    return v.isNotNull() & ~F.isnan(v)


def nan_to_null(value) -> Column:
    """NaN becomes null; aggregates then skip it as pandas does."""
    v = _col(value)
    return F.when(F.isnan(v), F.lit(None)).otherwise(v)


def limit_literal(limit: float, precision: str = "float") -> Column:
    """A limit in the stored precision, so 1.13 compares as the float 1.13."""
    lit = F.lit(float(limit))
    return lit.cast("float") if precision == "float" else lit


def at_most(value, limit: float, precision: str = "float") -> Column:
    """value <= limit in the stored precision; null and NaN give false."""
    v = _col(value)
    return present(v) & (v <= limit_literal(limit, precision))


def above(value, limit: float, precision: str = "float") -> Column:
    """value > limit in the stored precision; null and NaN give false."""
    v = _col(value)
    return present(v) & (v > limit_literal(limit, precision))


def not_above(value, limit: float, precision: str = "float") -> Column:
    """Keeps a row unless its value is > limit; null and NaN are kept."""
    return ~above(value, limit, precision)


def pct(part, whole) -> Column:
    """100 * part / whole, null when whole is 0 or null."""
    return F.try_divide(F.lit(100.0) * _col(part), _col(whole))


def kwh_to_watts(value, step_seconds: int = 900) -> Column:
    """Interval energy in kWh to mean power in W over the interval."""
    return _col(value) * F.lit(1000.0 * 3600.0 / step_seconds)
