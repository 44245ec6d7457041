"""Fit, predict and score per series on a split dataset."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.operators.metrics import regression_scores
from seriesflow.operators.regression import complete_rows, fit_ols, gram_sums, predict, solve_gram
from seriesflow.plans.settings import PRODUCTION, ForecastSettings
from seriesflow.sources import store


def fit_models(train: DataFrame, keys: Sequence[str], features: Sequence[str], target: str,
               near: Sequence[str] | None = None) -> DataFrame:
    """(keys, n, rank, coef) fitted on the rows with all values present."""
    return fit_ols(train, features, target, keys, near=near)


def predictions(rows: DataFrame, models: DataFrame, keys: Sequence[str], features: Sequence[str],
                target: str, near: Sequence[str] | None = None) -> DataFrame:
    """(keys, date, actual, prediction) for rows with complete features."""
    return (predict(rows, models, features, keys, near=near)
            .select(*keys, "date", F.col(target).alias("actual"), "prediction"))


def evaluate(train: DataFrame, test: DataFrame, keys: Sequence[str],
             settings: ForecastSettings = PRODUCTION, features: Sequence[str] | None = None,
             models: DataFrame | None = None, near: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fit on ``train``, predict ``test`` and score it.

    Returns (models, predictions, metrics) where metrics has
    (keys, n_train, n_test, mae, mse, rmse, r2): one row per series with at
    least one usable train row and one usable test row. ``near`` names the keys
    by which the rows already lie together.
    """
    features = list(features or settings.features)
    if models is None:
        models = fit_models(train, keys, features, settings.target, near)
    preds = predictions(test, models, keys, features, settings.target, near)
    scores = regression_scores(preds, keys)
    metrics = (scores.join(models.select(*keys, F.col("n").alias("n_train")), list(keys))
                     .select(*keys, "n_train", F.col("n").alias("n_test"), "mae", "mse", "rmse", "r2"))
    return models, preds, metrics


def fit_on_others(train: DataFrame, keys: Sequence[str], group: str, features: Sequence[str], target: str) -> DataFrame:
    """(keys, donors, n, rank, coef): for each series, one model of all other
    series in its group, every row weighing the same.

    ``train`` has a row with null features for series without training rows.
    Each series is summed once; its own sums are then taken off its group's.
    """
    keys, p = list(keys), len(features)
    own = gram_sums(train, features, target, [group, *keys])
    sums = [c for c in own.columns if c not in (group, *keys)]
    whole = own.groupBy(group).agg(F.count(F.lit(1)).alias("__series"), *(F.sum(c).alias(f"__{c}") for c in sums))
    both = train.select(group, *keys).distinct().join(own, [group, *keys], "left").join(whole, group)
    others = both.select(*keys, (F.col("__series") - F.col("n").isNotNull().cast("int")).alias("donors"),
                         *((F.col(f"__{c}") - F.coalesce(c, F.lit(0))).alias(c) for c in sums)).where("donors > 0")
    return solve_gram(others, p, [*keys, "donors"]).drop("pinv")


def fitted_values(train: DataFrame, models: DataFrame, keys: Sequence[str], features: Sequence[str],
                  target: str) -> DataFrame:
    """(keys, date, actual, fitted, residual) on the rows used by the fit."""
    rows = complete_rows(train, features, target)
    return (predict(rows, models, features, keys, out="fitted")
            .select(*keys, "date", F.col(target).alias("actual"), "fitted",
                    (F.col(target) - F.col("fitted")).alias("residual")))


def shared_rate_holdout(prices: DataFrame, rates: DataFrame, target: DataFrame, keys: Sequence[str],
                        as_of, settings: ForecastSettings = PRODUCTION) -> DataFrame:
    """Holdout scores per series whose covariate price is converted by one
    rate series shared by all of them.

    ``prices`` has (keys, date, Oil_USD), ``rates`` (date, EUR_USD) and
    ``target`` (keys, date, <settings.target>), dates possibly repeated.
    The rate table has one row per trading day, so it is small whatever
    the number of series; Spark broadcasts it when its measured size is
    below the broadcast threshold and shuffles it otherwise. Returns
    (keys, n_train, n_test, mae, mse, r2).
    """
    from seriesflow.functions.numeric import round_half_even, safe_divide
    from seriesflow.plans import dataset as ds

    keys = list(keys)
    converted = (prices.join(rates, "date")
                 .withColumn("Oil", round_half_even(safe_divide("Oil_USD", "EUR_USD"), 2)))
    quotes = ds.quotes_daily(converted, keys)
    daily = ds.target_daily(target, settings.target, keys)
    bounds = ds.dataset_bounds(settings, settings.holdout(as_of)["test_end"])
    features = ds.series_features(daily, quotes, keys, settings, bounds=bounds)
    # Stored once: the fit, its refinement and the scores all read these rows.
    spark = prices.sparkSession
    path = store.workspace(spark, "holdouts", uuid.uuid4().hex)
    store.write_splits(ds.split_dataset(features, keys, as_of, settings), path)
    _, _, metrics = evaluate(store.read_splits(spark, path, "train"), store.read_splits(spark, path, "test"), keys, settings)
    return metrics.select(*keys, "n_train", "n_test", "mae", "mse", "r2")
