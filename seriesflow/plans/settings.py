"""Forecast settings: horizon, smoothing, lags, split dates and features."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from seriesflow.functions.dates import holdout_bounds_py


@dataclass(frozen=True)
class ForecastSettings:
    """Day counts and names of one forecasting set-up.

    ``predict`` is the horizon and the nearer lag; the farther lag is
    ``predict + short_lag`` rows back; ``rolling`` is the smoothing width
    and also the gap between train and test. ``long_lag`` only moves the
    holdout window. ``same_day_covariate`` adds the covariate of the day
    itself as a regressor (the production set-up does; it is not known
    ``predict`` days ahead, so the lagged-only set is offered too).
    """

    predict: int = 14
    rolling: int = 7
    short_lag: int = 7
    long_lag: int = 14
    first_training_date: dt.date = dt.date(2022, 1, 1)
    target: str = "Eu95"
    target_column: str = "BenzineEuro95_1"
    covariate: str = "Oil"
    same_day_covariate: bool = True

    @property
    def lagged_features(self) -> list[str]:
        out = []
        for c in (self.covariate, self.target):
            out += [f"{c}_short_lag", f"{c}_long_lag", f"{c}_delta"]
        return out

    @property
    def features(self) -> list[str]:
        return ([self.covariate] if self.same_day_covariate else []) + self.lagged_features

    @property
    def dataset_columns(self) -> list[str]:
        """Value columns of the stored dataset, in order."""
        return [self.covariate, *self.lagged_features, self.target]

    @property
    def warm_up(self) -> int:
        """Leading rows of a series without the farther lag."""
        return self.rolling - 1 + self.predict + self.short_lag

    def holdout(self, as_of: dt.date) -> dict[str, dt.date]:
        return holdout_bounds_py(as_of, self.predict, self.long_lag, self.rolling)

    def with_(self, **changes) -> "ForecastSettings":
        return replace(self, **changes)


#: The weekly production run: 14-day horizon, seven regressors.
PRODUCTION = ForecastSettings()

#: The exploratory set-up: 7-day horizon, six lagged regressors.
EXPLORATORY = ForecastSettings(predict=7, same_day_covariate=False)

#: Columns of the converted crude covariate.
COVARIATE_COLUMNS = ["Oil", "Oil_USD", "EUR_USD"]
