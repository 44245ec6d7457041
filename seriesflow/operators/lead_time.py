"""By how many days one column of a series leads another."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

#: Changes within this range of each other, and correlations, count as equal.
SAME = 1e-9


def _correlations(leader: str, follower: str, keys: Sequence[str], lags: int, step: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def correlate(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("date")
        day = series["date"].to_numpy("datetime64[D]").astype(int)
        change = np.full((2, day[-1] - day[0] + 1 + lags), np.nan)
        values = np.full((2, day[-1] - day[0] + 1), np.nan)
        values[:, day - day[0]] = series[[leader, follower]].to_numpy(float).T
        change[:, lags + step:] = values[:, step:] - values[:, :-step]
        counts, found = [], []
        for lag in range(lags + 1):
            x, y = change[0, lags - lag:change.shape[1] - lag], change[1, lags:]
            both = ~np.isnan(x) & ~np.isnan(y)
            x, y = x[both], y[both]
            counts.append(len(x))
            flat = len(x) < 2 or np.ptp(x) <= SAME or np.ptp(y) <= SAME
            found.append(np.nan if flat else np.corrcoef(x, y)[0, 1])
        known = ~np.isnan(found)
        best = int(np.argmax(np.asarray(found) >= np.nanmax(found) - SAME)) if known.any() else -1
        return pd.DataFrame({k: series[k].iloc[0] for k in keys} | {
            "lag": range(lags + 1), "n": counts, "correlation": pd.array(found, "Float64"), "best": np.arange(lags + 1) == best})

    return correlate


def lead_correlations(df: DataFrame, leader: str, follower: str, keys: Sequence[str], lags: int = 28, step: int = 7) -> DataFrame:
    """(keys, lag, n, correlation, best) for each lag from 0 to ``lags`` days.

    A change is a value minus the one ``step`` days earlier. The follower's
    changes are correlated with the leader's ``lag`` days before; ``n`` counts
    the days with both. ``best`` marks the smallest lag with the largest
    correlation. The correlation is null below two days, or where one side does
    not move.

    A series has one row a day, so it is read once and shifted in memory; in
    SQL every lag would need columns and five aggregates of its own.
    """
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*keys).schema)
    return df.select(*keys, "date", leader, follower).groupBy(*keys).applyInPandas(
        _correlations(leader, follower, keys, lags, step), f"{types}, lag int, n bigint, correlation double, best boolean")
