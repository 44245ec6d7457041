"""Numeric Column expressions: NaN handling, safe division and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**27 + 1: Dekker's splitting constant for IEEE doubles.
_SPLITTER = 134217729.0


def _as_col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes null, so that max/avg skip it as a missing value."""
    c = _as_col(col)
    return F.when(~F.isnan(c), c)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Quotient, null when either side is null or the denominator is 0."""
    return F.try_divide(_as_col(numerator), _as_col(denominator))


def round_half_even(col: Column | str, digits: int) -> Column:
    """Round like Python's ``round(x, digits)``.

    Python rounds the exact binary value of ``x``: 2.675 is stored as
    2.67499999..., so it becomes 2.67, while Spark's round and bround
    give 2.68. Let ``p = x * 10**digits`` as computed in floating point;
    the exact product is ``p + err``, where ``err`` is recovered with
    Dekker's product splitting. Only when ``p`` lands exactly on a half
    does ``err`` decide the direction; a true tie rounds to even. Nulls,
    NaN and infinities pass through unchanged.
    """
    x = _as_col(col)
    k = float(10 ** digits)
    p = x * F.lit(k)
    c = x * F.lit(_SPLITTER)
    hi = c - (c - x)
    lo = x - hi
    err = (hi * F.lit(k) - p) + lo * F.lit(k)
    # |p - rint(p)| is computed exactly while p is below 2**52; above that
    # p is already an integer.
    on_half = F.abs(p - F.rint(p)) == F.lit(0.5)
    rounded = (F.when(on_half & (err > 0), p + F.lit(0.5))
                .when(on_half & (err < 0), p - F.lit(0.5))
                .otherwise(F.rint(p)))
    finite = ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return F.when(finite, rounded / F.lit(k)).otherwise(x)
