"""Continuous training: every week's new model against the one in service."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.operators.regression import complete_rows
from seriesflow.plans.backtest import rolling_origin_test_rows
from seriesflow.plans.settings import ForecastSettings

#: A new model must be better by more than this, and smaller errors count as 0.
NOISE = 1e-9


def _decide(keys: Sequence[str]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def decide(tests: pd.DataFrame) -> pd.DataFrame:
        champion, since, rows = None, -1, []
        for run, days in tests.groupby("run"):
            features, actual = np.stack(days["features"].to_list()), days["actual"].to_numpy()
            challenger = days["coef"].iloc[0]
            error = float(np.mean((actual - features @ challenger) ** 2))
            current = None if champion is None else float(np.mean((actual - features @ champion) ** 2))
            promoted = current is None or error < current - NOISE
            if promoted:
                champion, since = challenger, run
            rows.append((run, error, current, promoted, since))
        found = pd.DataFrame(rows, columns=["run", "challenger_mse", "champion_mse", "promoted", "since"])
        return found.assign(**{k: tests[k].iloc[0] for k in keys})

    return decide


def champions(features: DataFrame, models: DataFrame, keys: Sequence[str], settings: ForecastSettings,
              run_dates: Sequence[dt.date]) -> DataFrame:
    """(run, keys, challenger_mse, champion_mse, promoted, since) in run order.

    ``models`` holds each run's model per series (run, keys, coef). On the test
    rows of each run the new model meets the one in service, which stays unless
    the new one is better. A series has few runs and test days, so its runs are
    decided one after another in one place.
    """
    keys = list(keys)
    tests = complete_rows(rolling_origin_test_rows(features, keys, settings, run_dates), settings.features, settings.target)
    rows = tests.join(models.select(*keys, "run", "coef"), [*keys, "run"]).select(
        *keys, "run", F.array(*settings.features).alias("features"), F.col(settings.target).alias("actual"), "coef")
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*keys).schema)
    decided = rows.groupBy(*keys).applyInPandas(
        _decide(keys), f"run int, challenger_mse double, champion_mse double, promoted boolean, since int, {types}")
    return decided.withColumns({c: F.when(F.col(c) < NOISE, 0.0).otherwise(F.col(c)) for c in ("challenger_mse", "champion_mse")})
