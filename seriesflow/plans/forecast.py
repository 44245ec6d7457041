"""Forecasts past the end of the data, from lagged regressors only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.operators import features as feat
from seriesflow.operators.regression import complete_rows, fit_ols, predict
from seriesflow.plans import dataset as ds
from seriesflow.plans.settings import ForecastSettings


def _fit_and_future(complete: DataFrame, keys: Sequence[str], settings: ForecastSettings,
                    horizon: int | None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(history, models, future): the feature rows from the first training date
    on, the models fitted on them, and the feature rows of the days after each
    series' last complete day.

    Future rows are appended to the smoothed series and their regressors come
    out of the same lag window as the history's, so no join is needed; with a
    horizon up to ``predict`` every lag points at an existing day.
    """
    s = settings
    history = ds.lag_features(complete, keys, s).where(F.col("date") >= F.lit(s.first_training_date))
    models = fit_ols(history, s.lagged_features, s.target, keys)
    cols = [s.covariate, s.target]
    smoothed = ds.smoothed(complete, keys, s).withColumn("__future", F.lit(False))
    last = complete.groupBy(*keys).agg(F.max("date").alias("__last"))
    future = last.select(
        *keys,
        F.explode(F.sequence(F.date_add("__last", 1), F.date_add("__last", horizon or s.predict))).alias("date"),
        *[F.lit(None).cast("double").alias(c + "_smoothed") for c in cols],
        F.lit(True).alias("__future"))
    extended = smoothed.unionByName(future)
    lagged = extended.withColumns(feat.lag_feature_columns(cols, s.rolling, s.predict, s.short_lag, keys))
    return history, models, lagged.where("__future")


def forecast_after_last_day(complete: DataFrame, keys: Sequence[str], settings: ForecastSettings,
                            horizon_days: int | None = None) -> DataFrame:
    """(keys, date, prediction) for the ``horizon_days`` days after each
    series' last complete day, from lagged regressors only."""
    keys = list(keys)
    _, models, future = _fit_and_future(complete, keys, settings, horizon_days)
    return predict(future, models, settings.lagged_features, keys).select(*keys, "date", "prediction")


def explained_forecast(complete: DataFrame, keys: Sequence[str], settings: ForecastSettings,
                       horizon_days: int | None = None) -> DataFrame:
    """The rows of :func:`forecast_after_last_day` with what makes them up:
    (keys, date, prediction, usual, from_covariate, from_target).

    ``usual`` is the forecast for the mean of all training rows. The other two
    are what the covariate's and the target's features add to it on that day.
    """
    keys, feats = list(keys), settings.lagged_features
    history, models, future = _fit_and_future(complete, keys, settings, horizon_days)
    means = complete_rows(history, feats, settings.target).groupBy(*keys).agg(
        F.array(*(F.avg(f) for f in feats)).alias("__mean"))
    rows = predict(future, models, feats, keys).join(
        models.select(*keys, "coef"), keys).join(means, keys)

    def total(places: Sequence[int], value) -> F.Column:
        terms = [F.col("coef")[i] * value(i) for i in places]
        return sum(terms[1:], terms[0])

    half = len(feats) // 2
    part = lambda i: F.col(feats[i]) - F.col("__mean")[i]
    return rows.select(*keys, "date", "prediction", total(range(len(feats)), lambda i: F.col("__mean")[i]).alias("usual"),
                       total(range(half), part).alias("from_covariate"), total(range(half, len(feats)), part).alias("from_target"))
