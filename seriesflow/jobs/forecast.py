"""Jobs of the weekly forecast: dataset, fit, scores, registry and report.

Each job takes a Spark session and the folder of the raw inputs, runs one
lazy plan, stores what it must store, and returns its result as a
DataFrame (read back from storage where it stored one, so the caller does
not recompute the lineage).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.dates import holdout_bounds
from seriesflow.jobs.context import JobContext
from seriesflow.operators import resample
from seriesflow.operators.metrics import score_report as build_report
from seriesflow.operators.records import clean_pump_records, labelled_days, quarantine_bad_labels
from seriesflow.operators.regression import coefficients_long
from seriesflow.plans import dataset as ds
from seriesflow.plans import training
from seriesflow.plans.incremental import refresh_features
from seriesflow.plans.settings import EXPLORATORY, PRODUCTION, ForecastSettings
from seriesflow.sources import store

KEYS = ["outlet_id"]
AS_OF = dt.date(2024, 6, 30)
EXPERIMENT = "fuel-price-forecast"
MODEL_NAME = "fuel-price-ols"
RUN_TIME = dt.datetime(2024, 6, 30, 8, 5, 9)
DIESEL = PRODUCTION.with_(target="Diesel", target_column="Diesel_2")
#: Stored records that one task reads at least.
ROWS_PER_FILE = 2_000_000
#: Errors and bounds below this size are rounding, and are reported as 0.
NOISE = 1e-9


def _without_noise(column: str) -> Column:
    return F.when(F.abs(column) < NOISE, F.lit(0.0)).otherwise(F.col(column)).alias(column)


def _ctx(spark: SparkSession, data_dir: str) -> JobContext:
    return JobContext(spark, data_dir)


# --- building blocks shared by several jobs ------------------------------

def observations(ctx: JobContext, settings: ForecastSettings = PRODUCTION) -> DataFrame:
    """Cleaned target observations; the period label is stripped as it is parsed."""
    return clean_pump_records(ctx.pump(), settings.target_column, settings.target)


def stored_records(ctx: JobContext, settings: ForecastSettings = PRODUCTION, run_id: str | None = None,
                   numbered: bool = False) -> DataFrame:
    """The records with their days (see :func:`labelled_days`), stored once per job
    and target so that several plans need not parse the labels again. Those whose
    label cannot be read also go to the quarantine table."""
    def store_days() -> DataFrame:
        path = ctx.path("observations", settings.target, run_id or uuid.uuid4().hex)
        store.write_table(labelled_days(ctx.pump(), settings.target_column, settings.target, numbered), path, rows_per_file=ROWS_PER_FILE)
        return ctx.spark.read.parquet(path)

    days = ctx.once(f"observations of {settings.target_column}", store_days)
    ctx.once("quarantined labels", lambda: store.write_table(
        quarantine_bad_labels(days.where("date is null")), ctx.path("quarantine", "period_labels")))
    return days


def stored_observations(ctx: JobContext, settings: ForecastSettings = PRODUCTION, run_id: str | None = None) -> DataFrame:
    """(outlet_id, date, <target>): the observations among :func:`stored_records`."""
    return stored_records(ctx, settings, run_id).where("date is not null").select(*KEYS, "date", settings.target)


def complete(ctx: JobContext, settings: ForecastSettings = PRODUCTION, bounds=None,
             records: DataFrame | None = None) -> DataFrame:
    """The complete daily table, from ``records`` if these are already cleaned."""
    return ds.outlet_complete_series(observations(ctx, settings) if records is None else records, ctx.outlets(),
                                     ctx.crude(), ctx.rates(), settings.target, bounds)


def features_table(ctx: JobContext, settings: ForecastSettings = PRODUCTION, bounds=None,
                   records: DataFrame | None = None) -> DataFrame:
    return ds.outlet_features(observations(ctx, settings) if records is None else records, ctx.outlets(),
                              ctx.crude(), ctx.rates(), settings, bounds)


def build_dataset(ctx: JobContext, as_of: dt.date = AS_OF, settings: ForecastSettings = PRODUCTION,
                  records: DataFrame | None = None) -> DataFrame:
    """The split dataset of one run; only the days its rows depend on are built."""
    bounds = ds.dataset_bounds(settings, settings.holdout(as_of)["test_end"])
    return ds.split_dataset(features_table(ctx, settings, bounds, records), KEYS, as_of, settings)


def dataset_path(ctx: JobContext, settings: ForecastSettings, as_of: dt.date) -> str:
    return ctx.path("datasets", f"{settings.target}-h{settings.predict}-{as_of.isoformat()}")


def store_dataset(ctx: JobContext, as_of: dt.date = AS_OF,
                  settings: ForecastSettings = PRODUCTION, run_id: str | None = None) -> str:
    """Quarantine bad labels, once per job, build the split dataset and store it
    in the folder of its run. A rerun of the same run replaces it; without a ``run_id`` the
    folder is new, so that frames over earlier datasets stay readable."""
    path = f"{dataset_path(ctx, settings, as_of)}/{run_id or uuid.uuid4().hex}"
    records = stored_observations(ctx, settings, run_id)
    with store.small_reads(ctx.spark):
        store.write_splits(build_dataset(ctx, as_of, settings, records), path)
    return path


def _label(path: str) -> str:
    """Dataset label for reports: the dataset folder name, without the run folder."""
    return "datasets/" + path.rstrip("/").rsplit("/", 2)[-2]


def _dataset_columns(settings: ForecastSettings) -> list[str]:
    return [*KEYS, "date", "split", *settings.dataset_columns]


# --- jobs ----------------------------------------------------------------

def prepare_forecast_dataset(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Raw quotes, rates and records to the per-outlet split feature table."""
    ctx = _ctx(spark, data_dir)
    path = store_dataset(ctx, as_of, PRODUCTION)
    return store.read_splits(spark, path).select(*_dataset_columns(PRODUCTION))


def prepare_alternate_fuel_dataset(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The same split dataset with diesel as the target series."""
    ctx = _ctx(spark, data_dir)
    path = store_dataset(ctx, as_of, DIESEL)
    return store.read_splits(spark, path).select(*_dataset_columns(DIESEL))


def read_split_dataset(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Store the dataset, then read back only its test partition."""
    ctx = _ctx(spark, data_dir)
    path = store_dataset(ctx, as_of, PRODUCTION)
    return store.read_splits(spark, path, "test").select(*_dataset_columns(PRODUCTION))


def split_train_test(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2023, 9, 23)) -> DataFrame:
    """Feature rows labelled train or test for one run date, stored by split."""
    ctx = _ctx(spark, data_dir)
    return store.read_splits(spark, store_dataset(ctx, as_of)).select(*_dataset_columns(PRODUCTION))


def _train_test(ctx: JobContext, as_of: dt.date, settings: ForecastSettings, run_id: str | None = None):
    path = store_dataset(ctx, as_of, settings, run_id)
    spark = ctx.spark
    return store.read_splits(spark, path, "train"), store.read_splits(spark, path, "test"), path


def _scored(ctx: JobContext, train: DataFrame, test: DataFrame, settings: ForecastSettings = PRODUCTION,
            features: list[str] | None = None):
    """Evaluate with models that are fitted and stored once, since the
    predictions and the scores both read them."""
    features = features or settings.features
    models = ctx.stored(training.fit_models(train, KEYS, features, settings.target), "fits")
    return training.evaluate(train, test, KEYS, settings, features, models)


def fit_ols_per_outlet(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Coefficients of the seven production regressors per outlet."""
    ctx = _ctx(spark, data_dir)
    train, _, _ = _train_test(ctx, as_of, PRODUCTION)
    models = training.fit_models(train, KEYS, PRODUCTION.features, PRODUCTION.target)
    return coefficients_long(models, PRODUCTION.features, KEYS).select(*KEYS, "feature", "coef", "n")


def predict_holdout(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Predictions of each outlet's test days with its fitted coefficients."""
    ctx = _ctx(spark, data_dir)
    train, test, _ = _train_test(ctx, as_of, PRODUCTION)
    _, preds, _ = _scored(ctx, train, test)
    return preds


def holdout_metrics(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """MAE, MSE, RMSE and R2 of each outlet's holdout predictions."""
    ctx = _ctx(spark, data_dir)
    train, test, _ = _train_test(ctx, as_of, PRODUCTION)
    _, _, metrics = _scored(ctx, train, test)
    return metrics.select(*KEYS, F.col("n_test").alias("n"), "mae", "mse", "rmse", "r2")


def predict_train_rows(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """In-sample fitted values and residuals on each outlet's training rows."""
    ctx = _ctx(spark, data_dir)
    train, _, _ = _train_test(ctx, as_of, PRODUCTION)
    models = training.fit_models(train, KEYS, PRODUCTION.features, PRODUCTION.target)
    return training.fitted_values(train, models, KEYS, PRODUCTION.features, PRODUCTION.target)


def forecast_interval_coverage(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                               level: float = 0.9) -> DataFrame:
    """How many holdout days fall inside the interval that each outlet's
    training residuals give for ``level`` of them.

    The bounds are exact percentiles of the residuals; a series has one
    residual a day, so a group stays as small as the calendar.
    """
    ctx = _ctx(spark, data_dir)
    train, test, _ = _train_test(ctx, as_of, PRODUCTION)
    models = ctx.stored(training.fit_models(train, KEYS, PRODUCTION.features, PRODUCTION.target), "fits")
    tail = (1 - level) / 2
    bounds = (training.fitted_values(train, models, KEYS, PRODUCTION.features, PRODUCTION.target)
              .groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n_train"), F.percentile("residual", F.lit(tail)).alias("low"),
                                  F.percentile("residual", F.lit(1 - tail)).alias("high")))
    error = F.col("actual") - F.col("prediction")
    inside = error.between(F.col("low") - NOISE, F.col("high") + NOISE)
    return (training.predictions(test, models, KEYS, PRODUCTION.features, PRODUCTION.target)
            .join(bounds, KEYS).groupBy(*KEYS, "n_train", "low", "high")
            .agg(F.count(F.lit(1)).alias("n_test"), F.count_if(inside).alias("inside"))
            .select(*KEYS, "n_train", "n_test", "inside", (F.col("inside") / F.col("n_test")).alias("coverage"),
                    _without_noise("low"), _without_noise("high")))


def feature_set_comparison(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Holdout scores with and without the same-day crude regressor."""
    ctx = _ctx(spark, data_dir)
    train, test, _ = _train_test(ctx, as_of, PRODUCTION)
    sets = {"production": PRODUCTION.features, "lagged": PRODUCTION.lagged_features}
    parts = []
    for name, feats in sets.items():
        _, _, m = _scored(ctx, train, test, features=feats)
        parts.append(m.select(*KEYS, F.lit(name).alias("feature_set"), "n_test", "mae", "mse", "r2"))
    return parts[0].unionByName(parts[1])


def notebook_holdout_rmse(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Holdout RMSE of the 7-day, six-regressor model fitted on all train rows."""
    ctx = _ctx(spark, data_dir)
    train, test, _ = _train_test(ctx, as_of, EXPLORATORY)
    _, _, metrics = _scored(ctx, train, test, EXPLORATORY)
    return metrics.select(*KEYS, "n_test", "rmse")


def _description(settings: ForecastSettings) -> dict[str, str | int]:
    """What a stored model was fitted for, beside its features."""
    return {"target": settings.target, "horizon": settings.predict, "smoothing": settings.rolling, "short_lag": settings.short_lag}


def _described_coefficients(models: DataFrame, settings: ForecastSettings) -> DataFrame:
    """One row per series and feature, with the description of the model."""
    return coefficients_long(models, settings.features, KEYS).select(
        *KEYS, "position", "feature", "coef", *(F.lit(value).alias(name) for name, value in _description(settings).items()))


def _store_described(ctx: JobContext, path: str, name: str, settings: ForecastSettings, as_of: dt.date) -> None:
    """Fit the models of ``settings`` and store them with the description, the
    dates allowed for training and the rows used."""
    train, _, _ = _train_test(ctx, as_of, settings)
    models = ctx.stored(training.fit_models(train, KEYS, settings.features, settings.target), "fits")
    dates = {"train_start": settings.first_training_date, "train_end": settings.holdout(as_of)["train_end"]}
    rows = _described_coefficients(models, settings).join(models.select(*KEYS, F.col("n").alias("n_train")), KEYS)
    store.register_model(ctx.spark, rows.withColumns({c: F.lit(d) for c, d in dates.items()}), path, name, uuid.uuid4().hex)


def list_models(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored model name and version, with what it was trained for."""
    first = F.col("position") == 0
    described = ["target", "horizon", "short_lag", "train_start", "train_end"]
    versions = (spark.read.option("mergeSchema", True).parquet(path).groupBy(F.col("name").cast("string"), F.col("version").cast("int"))
                .agg(*(F.first(c).alias(c) for c in described), F.array_sort(F.collect_set(F.struct("position", "feature"))).alias("features"),
                     F.count_if(first).alias("outlets"), F.sum(F.when(first, F.col("n_train"))).alias("n_train")))
    return versions.select("name", "version", "target", "horizon", F.array(F.col("horizon"), F.col("horizon") + F.col("short_lag")).alias("lags"),
                           F.col("features.feature").alias("features"), "train_start", "train_end", "outlets", "n_train")


def model_version_catalogue(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Store the production, the exploratory and the diesel model in a new
    store, and list it."""
    ctx = _ctx(spark, data_dir)
    path = ctx.path("catalogues", uuid.uuid4().hex)
    for name, settings in (("production", PRODUCTION), ("notebook", EXPLORATORY), ("diesel", DIESEL)):
        _store_described(ctx, path, name, settings, as_of)
    return list_models(spark, path)


def _check_description(stored: DataFrame, settings: ForecastSettings) -> None:
    """Raise if a stored model does not fit features made with ``settings``.
    A version stored without a description is judged by its features alone."""
    wanted = {name: value for name, value in _description(settings).items() if name in stored.columns}
    rows = stored.select("feature", *wanted).distinct().collect()
    if not rows:  # a model of no series
        return
    features = {r["feature"] for r in rows}
    found = {name: rows[0][name] for name in wanted}
    if features != set(settings.features) or found != wanted:
        raise ValueError(f"the stored model was fitted for {found} with {sorted(features)}, "
                         f"not for {wanted} with {sorted(settings.features)}")


def _evaluate_and_record(ctx: JobContext, as_of: dt.date, run_id: str, experiment: str,
                         model_name: str, run_time: dt.datetime, data_label: str | None = None,
                         settings: ForecastSettings = PRODUCTION):
    """Fit, predict and score; register the model, log metrics, write the report."""
    spark = ctx.spark
    train, test, path = _train_test(ctx, as_of, settings, run_id)
    # The fit is stored once; the registry and the scores both read it.
    fitted = ctx.path("fits", run_id)
    store.write_table(training.fit_models(train, KEYS, settings.features, settings.target), fitted)
    models, _, metrics = training.evaluate(train, test, KEYS, settings, models=spark.read.parquet(fitted))
    coefs = _described_coefficients(models, settings)
    version = store.register_model(spark, coefs, ctx.path("models"), model_name, run_id)
    # The run's scores are stored once, then the metric log and the report
    # are derived from the stored copy instead of refitting.
    store.replace_partitions(metrics.withColumn("run_id", F.lit(run_id)), ctx.path("scores"), ["run_id"])
    scores = store.read_run(spark, ctx.path("scores"), run_id).drop("run_id")
    store.log_metrics(scores, ctx.path("metrics"), experiment, run_id, KEYS)
    report = build_report(scores, KEYS, experiment, model_name, data_label or _label(path), run_time)
    store.replace_partitions(report.withColumn("run_id", F.lit(run_id)), ctx.path("reports"), ["run_id"])
    return version, scores


def train_and_evaluate(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                       run_id: str | None = None, experiment: str = EXPERIMENT,
                       model_name: str = MODEL_NAME, run_time: dt.datetime = RUN_TIME) -> DataFrame:
    """Fit per outlet on train, score the test split; record model, metrics and report."""
    ctx = _ctx(spark, data_dir)
    run_id = run_id or f"train-{uuid.uuid4().hex[:12]}"
    _evaluate_and_record(ctx, as_of, run_id, experiment, model_name, run_time)
    return (store.read_run(spark, ctx.path("scores"), run_id)
            .select(*KEYS, "n_train", "n_test", "mae", "mse", "r2"))


def diesel_train_and_evaluate(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                              run_id: str | None = None, experiment: str = EXPERIMENT,
                              model_name: str = "diesel-price-ols", run_time: dt.datetime = RUN_TIME) -> DataFrame:
    """The fit, scores and records of :func:`train_and_evaluate` for diesel prices."""
    run_id = run_id or f"diesel-{uuid.uuid4().hex[:12]}"
    _, scores = _evaluate_and_record(_ctx(spark, data_dir), as_of, run_id, experiment, model_name, run_time,
                                     settings=DIESEL)
    return scores.select(*KEYS, "n_train", "n_test", _without_noise("mae"), _without_noise("mse"), "r2")


def log_run_metrics(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                    run_id: str | None = None, experiment: str = EXPERIMENT) -> DataFrame:
    """Holdout metrics of one run in long form, appended once per run_id."""
    ctx = _ctx(spark, data_dir)
    run_id = run_id or f"metrics-{uuid.uuid4().hex[:12]}"
    train, test, _ = _train_test(ctx, as_of, PRODUCTION)
    _, _, metrics = _scored(ctx, train, test)
    store.log_metrics(metrics, ctx.path("metrics"), experiment, run_id, KEYS)
    return store.read_run(spark, ctx.path("metrics"), run_id).select(
        "experiment", "run_id", *KEYS, "metric", "value")


def _register(ctx: JobContext, train: DataFrame, name: str) -> int:
    """Fit the production model and store it under ``name``; returns its version."""
    models = training.fit_models(train, KEYS, PRODUCTION.features, PRODUCTION.target)
    coefs = _described_coefficients(models, PRODUCTION)
    return store.register_model(ctx.spark, coefs, ctx.path("models"), name, f"register-{uuid.uuid4().hex}")


def register_model_version(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                           name: str = MODEL_NAME) -> DataFrame:
    """Store this fit's coefficients under ``name`` as a new version."""
    ctx = _ctx(spark, data_dir)
    train, _, _ = _train_test(ctx, as_of, PRODUCTION)
    version = _register(ctx, train, name)
    return (store.read_model(spark, ctx.path("models"), name, version)
            .select("name", "version", *KEYS, F.col("position").cast("int"), "feature", "coef"))


def score_with_registered_model(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                                name: str = MODEL_NAME, version: int | None = None) -> DataFrame:
    """Predict the test days with a stored model version instead of refitting.

    Without a stored version under ``name``, one is fitted and registered
    first on the training days of the dataset whose test days are predicted. A
    version fitted for another target, horizon, smoothing, lag or set of features
    raises an error.
    """
    ctx = _ctx(spark, data_dir)
    models_path, split = ctx.path("models"), None
    if version is None:
        versions = store.model_versions(spark, models_path, name)
        if not versions:
            split = _train_test(ctx, as_of, PRODUCTION)
            versions = [_register(ctx, split[0], name)]
        version = versions[-1]
    stored = store.read_model(spark, models_path, name, version)
    _check_description(stored, PRODUCTION)
    _, test, _ = split or _train_test(ctx, as_of, PRODUCTION)
    feats = PRODUCTION.features
    # Coefficients are matched to features by name, whatever their order.
    by_name = stored.groupBy(*KEYS).agg(
        F.map_from_entries(F.collect_list(F.struct("feature", "coef"))).alias("coef_by_name"))
    models = by_name.select(*KEYS, F.array(*[F.col("coef_by_name")[f] for f in feats]).alias("coef"))
    return training.predictions(test, models, KEYS, feats, PRODUCTION.target)


def score_report(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                 run_id: str | None = None, experiment: str = EXPERIMENT, model_name: str = MODEL_NAME,
                 run_time: dt.datetime = RUN_TIME, data_label: str | None = None) -> DataFrame:
    """Per outlet score summary of a run, rounded to 3 places, with its run time."""
    ctx = _ctx(spark, data_dir)
    run_id = run_id or f"report-{uuid.uuid4().hex[:12]}"
    train, test, path = _train_test(ctx, as_of, PRODUCTION)
    _, _, metrics = _scored(ctx, train, test)
    report = build_report(metrics, KEYS, experiment, model_name, data_label or _label(path), run_time)
    store.replace_partitions(report.withColumn("run_id", F.lit(run_id)), ctx.path("reports"), ["run_id"])
    return (store.read_run(spark, ctx.path("reports"), run_id)
            .select("experiment", "model", "data", *KEYS, "mae", "mse", "r2", "run_time_text"))


def weekly_forecast_refresh(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                            run_id: str | None = None, experiment: str = EXPERIMENT,
                            model_name: str = MODEL_NAME, run_time: dt.datetime = RUN_TIME,
                            data_label: str | None = None, cache: bool = True) -> DataFrame:
    """One weekly run, safe to rerun with the same run_id.

    Builds the split dataset from the statistics snapshot, which is reused
    with ``cache`` until the input files change, registers the model version
    (kept on rerun), replaces the run's dataset, fit, metrics and report, and
    returns the report rows.
    """
    from seriesflow.jobs.ingest import snapshot_records
    ctx = _ctx(spark, data_dir)
    run_id = run_id or f"weekly-{as_of.isoformat()}"
    ctx.records = snapshot_records(ctx, cache=cache)
    _evaluate_and_record(ctx, as_of, run_id, experiment, model_name, run_time, data_label)
    return (store.read_run(spark, ctx.path("reports"), run_id)
            .select("experiment", "model", "data", *KEYS, "mae", "mse", "r2", "run_time_text"))


# --- the intermediate tables of the dataset plan --------------------------

def daily_covariate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily crude covariate per grade and currency, filled and interpolated."""
    ctx = _ctx(spark, data_dir)
    conv = ds.convert_quotes(ctx.crude(), ctx.rates(), ds.covariate_pairs(ctx.outlets()))
    return ds.covariate_daily(conv).select("grade", "currency", "date", "Oil", "Oil_USD", "EUR_USD")


def align_target_and_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each outlet's observations and its converted covariate, full outer joined on date."""
    ctx = _ctx(spark, data_dir)
    outlets = ctx.outlets().select("outlet_id", "grade", "currency")
    conv = ds.convert_quotes(ctx.crude(), ctx.rates(), ds.covariate_pairs(ctx.outlets()))
    cov = ds.outlet_series_pairs(ctx.outlets()).join(conv, ds.PAIR).select(
        "outlet_id", "date", "Oil", "Oil_USD", "EUR_USD")
    target = observations(ctx).join(outlets.select("outlet_id"), "outlet_id").select("outlet_id", "date", "Eu95")
    return cov.join(target, ["outlet_id", "date"], "full").select(
        "outlet_id", "date", "Oil", "Oil_USD", "EUR_USD", "Eu95")


def daily_max_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each outlet's records collapsed to the day's maximum price."""
    ctx = _ctx(spark, data_dir)
    return ds.target_daily(observations(ctx), "Eu95", KEYS).select(*KEYS, "date", "Eu95")


def fill_daily_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily series with empty rows for unreported days and an observed flag."""
    ctx = _ctx(spark, data_dir)
    daily = ds.target_daily(observations(ctx), "Eu95", KEYS)
    return resample.fill_calendar(daily, KEYS, observed="observed").select(*KEYS, "date", "Eu95", "observed")


def interpolate_daily_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily series with missing days filled linearly in time."""
    ctx = _ctx(spark, data_dir)
    filled = resample.fill_calendar(ds.target_daily(observations(ctx), "Eu95", KEYS), KEYS)
    return resample.interpolate(filled, ["Eu95"], KEYS).select(*KEYS, "date", "Eu95")


def complete_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete daily table of price, covariate and rate per outlet."""
    return complete(_ctx(spark, data_dir)).select(*KEYS, "date", "Oil", "Oil_USD", "EUR_USD", "Eu95")


def rolling_mean_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing seven-day means of crude and pump prices per outlet."""
    return ds.smoothed(complete(_ctx(spark, data_dir)), KEYS, PRODUCTION)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lagged, smoothed regressors of every outlet for all days."""
    return features_table(_ctx(spark, data_dir), PRODUCTION)


def slice_date_range(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2023, 1, 1),
                     end: dt.date = dt.date(2023, 12, 31)) -> DataFrame:
    """Feature rows of a date range, inclusive at both ends.

    The date filter stays above the windows: interpolation and lags need
    the days outside the range.
    """
    feats = features_table(_ctx(spark, data_dir), PRODUCTION)
    return feats.where(F.col("date").between(F.lit(start), F.lit(end)))


def holdout_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train end and test window for every publication day of the records."""
    ctx = _ctx(spark, data_dir)
    days = ctx.pump().select(F.to_date("published_at").alias("as_of")).distinct()
    b = holdout_bounds(F.col("as_of"), PRODUCTION.predict, PRODUCTION.long_lag, PRODUCTION.rolling)
    return days.select("as_of", *[b[k].alias(k) for k in ("begin", "train_end", "test_start", "test_end")])


def forecast_beyond_data(spark: SparkSession, data_dir: str, horizon_days: int = 14,
                         run_date: dt.date = AS_OF) -> DataFrame:
    """Forecast the 14 days after each outlet's last complete day.

    The model uses only lagged regressors, fitted on all rows from the
    first training date. The regressors of a future day come from the
    smoothed values 14 and 21 days earlier, which all exist.
    """
    from seriesflow.plans.forecast import forecast_after_last_day
    ctx = _ctx(spark, data_dir)
    full = ctx.stored(complete(ctx), "complete_series", PRODUCTION.target)
    out = forecast_after_last_day(full, KEYS, PRODUCTION, horizon_days)
    return ctx.stored(out.withColumn("run_date", F.lit(run_date)), "forecasts").select(*KEYS, "date", "prediction")


def feature_builder(ctx: JobContext, settings: ForecastSettings = PRODUCTION):
    """A function from a frame of outlet_ids to those outlets' feature rows,
    computed from their own records and catalogue rows only."""
    def build(changed: DataFrame) -> DataFrame:
        records = ctx.pump().join(changed, "outlet_id", "left_semi")
        outlets = ctx.outlets().join(changed, "outlet_id", "left_semi")
        obs = clean_pump_records(records, settings.target_column, settings.target)
        return ds.outlet_features(obs, outlets, ctx.crude(), ctx.rates(), settings)
    return build


def refresh_feature_table(ctx: JobContext) -> DataFrame:
    """Bring the stored feature table up to date with the inputs of ``ctx``."""
    return refresh_features(ctx.spark, feature_builder(ctx), ctx.pump(), ctx.outlets(), ctx.crude_raw(),
                            ctx.fx_raw(), ctx.path("features"))


def incremental_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored feature table, rebuilding only outlets whose inputs changed."""
    return refresh_feature_table(_ctx(spark, data_dir))
