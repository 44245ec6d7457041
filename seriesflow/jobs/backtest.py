"""Backtest jobs: cross-validation, horizon sweep, weekly replays, overlay."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesflow.functions.dates import sundays
from seriesflow.jobs import forecast as fj
from seriesflow.jobs.context import JobContext
from seriesflow.operators.metrics import cv_summary as summarise
from seriesflow.operators.records import clean_pump_records
from seriesflow.operators.regression import coefficients_long, complete_rows
from seriesflow.plans import backtest as bt
from seriesflow.plans import dataset as ds
from seriesflow.plans import replay, training
from seriesflow.plans.champion import champions
from seriesflow.plans.settings import EXPLORATORY, PRODUCTION, ForecastSettings
from seriesflow.sources import store

KEYS = fj.KEYS
AS_OF = fj.AS_OF
FIRST_RUN = dt.date(2024, 1, 7)
LAST_RUN = dt.date(2024, 6, 30)


def _ctx(spark: SparkSession, data_dir: str) -> JobContext:
    return JobContext(spark, data_dir)


def stored_complete(ctx: JobContext, settings: ForecastSettings = PRODUCTION) -> DataFrame:
    """The complete daily table from the first training date on, with the days
    before it that its features need; written once so that several plans reuse it."""
    return ctx.stored(fj.complete(ctx, settings, ds.dataset_bounds(settings, AS_OF)), "complete_series", settings.target)


def _exploratory_train(ctx: JobContext, complete: DataFrame | None = None,
                    settings: ForecastSettings = EXPLORATORY, as_of: dt.date = AS_OF) -> DataFrame:
    if complete is None:
        return fj.build_dataset(ctx, as_of, settings).where(F.col("split") == "train")
    feats = ds.lag_features(complete, KEYS, settings)
    return ds.split_dataset(feats, KEYS, as_of, settings).where(F.col("split") == "train")


def _cv(ctx: JobContext, settings: ForecastSettings = EXPLORATORY, complete: DataFrame | None = None):
    train = _exploratory_train(ctx, complete, settings)
    return bt.cross_validate(train, KEYS, settings.features, settings.target)


def cross_validation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold expanding-window backtest per outlet; stores predictions and scores."""
    ctx = _ctx(spark, data_dir)
    preds, scores = _cv(ctx, EXPLORATORY, stored_complete(ctx))
    ctx.stored(preds, "backtest", "fold_predictions")
    return ctx.stored(scores, "backtest", "fold_scores")


def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each outlet's training days assigned to folds as train or validation."""
    from seriesflow.operators.splits import time_series_folds as folds
    ctx = _ctx(spark, data_dir)
    rows = complete_rows(_exploratory_train(ctx), EXPLORATORY.features, EXPLORATORY.target)
    return folds(rows, KEYS).select(*KEYS, F.col("fold").cast("int"), "date", "role")


def cv_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded out-of-fold predictions per outlet and validation day."""
    preds, _ = _cv(_ctx(spark, data_dir))
    return preds.select(*KEYS, F.col("fold").cast("int"), "date", "prediction", "true")


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fold RMSE and the rounded fold scores in order, per outlet."""
    _, scores = _cv(_ctx(spark, data_dir))
    return summarise(scores, KEYS)


def backtest_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest errors per region and brand of the outlet catalogue. Every
    fold of every outlet weighs the same; pairs without a score keep a row."""
    per_outlet = cross_validation_backtest(spark, data_dir).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("folds"), F.sum("rmse").alias("total"), F.max("rmse").alias("worst"))
    rmse = {"mean_rmse": F.sum("total") / F.sum("folds"), "worst_rmse": F.max("worst")}
    return (_ctx(spark, data_dir).outlets().select(*KEYS, "region", "brand").join(per_outlet, KEYS, "left")
            .groupBy("region", "brand")
            .agg(F.count(F.lit(1)).alias("outlets"), F.count("folds").alias("scored"),
                 *[F.when(value < fj.NOISE, F.lit(0.0)).otherwise(value).alias(name) for name, value in rmse.items()]))


def horizon_sweep_backtest(spark: SparkSession, data_dir: str, horizons: tuple[int, ...] = (7, 14)) -> DataFrame:
    """Cross-validated error per outlet at each forecast horizon."""
    ctx = _ctx(spark, data_dir)
    complete = stored_complete(ctx)
    parts = []
    for h in horizons:
        settings = EXPLORATORY.with_(predict=h)
        _, scores = _cv(ctx, settings, complete)
        parts.append(summarise(scores, KEYS).select(*KEYS, F.lit(h).alias("horizon"), "n_folds", "mean_rmse"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def exploratory_forecast(ctx: JobContext, complete: DataFrame | None = None) -> DataFrame:
    """(outlet_id, date, prediction) of the 7-day model on its test week."""
    complete = complete if complete is not None else fj.complete(ctx, EXPLORATORY)
    feats = ds.lag_features(complete, KEYS, EXPLORATORY)
    split = ds.split_dataset(feats, KEYS, AS_OF, EXPLORATORY)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    _, preds, _ = training.evaluate(train, test, KEYS, EXPLORATORY)
    return preds.select(*KEYS, "date", "prediction")


def forecast_overlay(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2022, 1, 1),
                     end: dt.date = dt.date(2024, 6, 23)) -> DataFrame:
    """The table behind the forecast chart: actuals, fold and test predictions, crude."""
    ctx = _ctx(spark, data_dir)
    complete = stored_complete(ctx)
    actual = ds.target_daily(clean_pump_records(ctx.pump()), "Eu95").select(*KEYS, "date", F.col("Eu95").alias("actual"))
    preds, _ = _cv(ctx, EXPLORATORY, complete)
    cv = preds.select(*KEYS, "date", F.col("prediction").alias("cv_prediction"))
    test = exploratory_forecast(ctx, complete).select(*KEYS, "date", F.col("prediction").alias("test_prediction"))
    # An outlet's crude series is that of its pair; it repeats the last quote as
    # long as the outlet still reports.
    pairs = ds.outlet_series_pairs(ctx.outlets())
    crude = ds.covariate_daily(ds.convert_quotes(ctx.crude(), ctx.rates(), ds.covariate_pairs(ctx.outlets())))
    quoted = crude.groupBy(*ds.PAIR).agg(F.max("date").alias("quoted"), F.max_by("Oil", "date").alias("oil"))
    ends = actual.groupBy(*KEYS).agg(F.max("date").alias("reported")).join(pairs, KEYS).join(quoted, ds.PAIR)
    carried = ends.where("reported > quoted").select(
        *KEYS, F.explode(F.sequence(F.date_add("quoted", 1), "reported")).alias("date"), "oil")
    oil = pairs.join(crude, ds.PAIR).select(*KEYS, "date", F.col("Oil").alias("oil")).union(carried)
    on = [*KEYS, "date"]
    in_range = F.col("date").between(F.lit(start), F.lit(end))
    joined = (actual.where(in_range).join(cv.where(in_range), on, "full")
              .join(test.where(in_range), on, "full").join(oil.where(in_range), on, "full"))
    values = ["actual", "cv_prediction", "test_prediction", "oil"]
    any_value = F.lit(False)
    for v in values:
        any_value = any_value | F.col(v).isNotNull()
    return joined.where(any_value).select(*on, *values)


def weekly_run_dates(first: dt.date = FIRST_RUN, last: dt.date = LAST_RUN) -> list[dt.date]:
    return sundays(first, last)


def weekly_backtest_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout scores of every weekly run of the first half of 2024, all data visible."""
    ctx = _ctx(spark, data_dir)
    feats = ds.lag_features(stored_complete(ctx), KEYS, PRODUCTION)
    out = bt.weekly_scores(feats, KEYS, PRODUCTION, weekly_run_dates(), spark)
    return ctx.stored(out, "backtest", "weekly_history")


def weekly_forecasts(ctx: JobContext) -> DataFrame:
    """(as_of, outlet_id, date, prediction): what every weekly run of the first
    half of 2024 forecasts for its test days."""
    runs = weekly_run_dates()
    feats = ds.lag_features(stored_complete(ctx), KEYS, PRODUCTION)
    made = bt.weekly_forecasts(feats, bt.rolling_origin_models(feats, KEYS, PRODUCTION, runs), KEYS, PRODUCTION, runs)
    return made.join(F.broadcast(bt.run_dates_table(ctx.spark, runs)), "run").select("as_of", *KEYS, "date", "prediction")


def model_coefficient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of every weekly refit and their change from the previous week."""
    ctx = _ctx(spark, data_dir)
    runs = weekly_run_dates()
    feats = ds.lag_features(stored_complete(ctx), KEYS, PRODUCTION)
    models = bt.rolling_origin_models(feats, KEYS, PRODUCTION, runs)
    coefs = coefficients_long(models, PRODUCTION.features, KEYS + ["run"])
    w = Window.partitionBy(*KEYS, "feature").orderBy("run")
    prev_run = F.lag("run").over(w)
    change = F.when(prev_run == F.col("run") - 1, F.col("coef") - F.lag("coef").over(w))
    return (coefs.withColumn("change", change)
            .join(bt.run_dates_table(spark, runs), "run")
            .select("as_of", *KEYS, "feature", "coef", "n", "change"))


def champion_model_history(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Refit every outlet each week, and put the new model into service only if
    it beats the current one on the newest test days.

    Every weekly model becomes a version of 'weekly-challenger'; the version in
    service after each week is stored per outlet.
    """
    ctx, runs = _ctx(spark, data_dir), weekly_run_dates()
    run_id = run_id or uuid.uuid4().hex
    feats = ctx.stored(ds.lag_features(stored_complete(ctx), KEYS, PRODUCTION), "backtest", "weekly_features")
    models = ctx.stored(bt.rolling_origin_models(feats, KEYS, PRODUCTION, runs), "backtest", "weekly_models")
    dates = bt.run_dates_table(spark, runs)
    coefs = coefficients_long(models, PRODUCTION.features, [*KEYS, "run"]).join(F.broadcast(dates), "run")
    label = F.concat(F.lit(f"{run_id}/"), F.col("as_of").cast("string"))
    versions = store.register_models(
        spark, coefs.select(*KEYS, "position", "feature", "coef", label.alias("model_run")), ctx.path("models"),
        "weekly-challenger", "model_run")
    fitted = F.broadcast(dates.select(F.col("run").alias("since"), F.col("as_of").alias("champion_since")))
    known = F.broadcast(spark.createDataFrame([(dt.date.fromisoformat(run[-10:]), v) for run, v in versions.items()],
                                              "champion_since date, version int"))
    decided = champions(feats, models, KEYS, PRODUCTION, runs).join(F.broadcast(dates), "run").join(fitted, "since").join(known, "champion_since")
    return ctx.stored(decided.select("as_of", *KEYS, "challenger_mse", "champion_mse", "promoted", "champion_since", "version"),
                      "models_in_service").drop("version")


def published_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price that ever counted for an outlet and day, with the time in
    which it did; stored for later replays."""
    ctx = _ctx(spark, data_dir)
    return ctx.stored(replay.price_history(clean_pump_records(ctx.pump())), "price_history")


def point_in_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly replays that see only the records already published on each run date."""
    ctx = _ctx(spark, data_dir)
    features = replay.replay_features(
        published_price_history(spark, data_dir), ctx.outlets(), ctx.crude(), ctx.rates(), PRODUCTION, weekly_run_dates())
    return bt.weekly_scores(ctx.stored(features, "backtest", "point_in_time"), KEYS, PRODUCTION, weekly_run_dates(), spark)
