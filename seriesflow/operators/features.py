"""Rolling and lagged regressors per series.

All windows share one partitioning (the series keys) and one ordering
(date), so Spark sorts each series once for the whole chain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Endings of the lagged columns made of a series.
LAGS = ("short_lag", "long_lag", "delta")


def _ordered(keys: Sequence[str], date: str):
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return w.orderBy(date)


def rolling_mean(col: str, n: int, keys: Sequence[str] = (), date: str = "date") -> Column:
    """Trailing mean of ``n`` rows including the current one.

    Null unless all ``n`` rows exist and are non-null, as a pandas
    ``rolling(n).mean()`` gives.
    """
    frame = _ordered(keys, date).rowsBetween(1 - n, 0)
    return F.when(F.count(col).over(frame) == n, F.avg(col).over(frame))


def shift(col: Column | str, n: int, keys: Sequence[str] = (), date: str = "date") -> Column:
    """The value ``n`` rows earlier in the series (null before that)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lag(c, n).over(_ordered(keys, date))


def lag_feature_columns(cols: Sequence[str], rolling: int, predict: int, short_lag: int,
                        keys: Sequence[str] = (), date: str = "date",
                        smoothed_suffix: str = "_smoothed") -> dict[str, Column]:
    """Column expressions of the lagged regressors, given smoothed columns.

    For each ``c`` (whose trailing mean is ``c + smoothed_suffix``):
    ``c_short_lag`` is the mean ``predict`` rows earlier, ``c_long_lag``
    ``predict + short_lag`` rows earlier and ``c_delta`` = long - short.
    """
    out: dict[str, Column] = {}
    for c in cols:
        s = c + smoothed_suffix
        short = shift(s, predict, keys, date)
        long = shift(s, predict + short_lag, keys, date)
        out[f"{c}_short_lag"] = short
        out[f"{c}_long_lag"] = long
        out[f"{c}_delta"] = long - short
    return out


def with_smoothed(df: DataFrame, cols: Sequence[str], rolling: int, keys: Sequence[str] = (),
                  date: str = "date", suffix: str = "_smoothed") -> DataFrame:
    """Add ``c + suffix`` = trailing ``rolling``-row mean for each column."""
    return df.withColumns({c + suffix: rolling_mean(c, rolling, keys, date) for c in cols})


def with_lag_features(df: DataFrame, cols: Sequence[str], rolling: int = 7, predict: int = 14,
                      short_lag: int = 7, keys: Sequence[str] = (), date: str = "date") -> DataFrame:
    """Add short-lag, long-lag and delta columns for ``cols``.

    The smoothed columns are intermediate and dropped again; the features
    are not rounded.
    """
    smoothed = with_smoothed(df, cols, rolling, keys, date)
    lagged = smoothed.withColumns(lag_feature_columns(cols, rolling, predict, short_lag, keys, date))
    return lagged.drop(*[c + "_smoothed" for c in cols])
