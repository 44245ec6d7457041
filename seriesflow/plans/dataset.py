"""From raw quotes, rates and records to the split per-series feature table.

The plan has three parts:

* the covariate: crude quotes joined with exchange rates on the trading day
  for every (grade, currency) pair in use, reduced to one row per pair and
  day and interpolated once per pair, not once per outlet;
* the target: records reduced to the daily maximum per series with a
  partial aggregate (a hot outlet is absorbed map-side);
* the join: each observed price is spread over the days up to the next one,
  which fills the calendar and interpolates in one pass over the observations
  of a series. The target's lags follow where its days lie; the covariate's
  lags are made once per pair and attached by an equi-join on (pair, date).

Everything is keyed, so one run handles any number of series; the windows
hold one series' days, which is bounded by the calendar, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.functions.numeric import round_half_even, safe_divide
from seriesflow.operators import features as feat
from seriesflow.operators import resample
from seriesflow.operators.splits import split_train_test
from seriesflow.plans.settings import COVARIATE_COLUMNS, PRODUCTION, ForecastSettings

PAIR = ["grade", "currency"]


def covariate_pairs(outlets: DataFrame) -> DataFrame:
    """Distinct (grade, currency) pairs of the catalogue, both non-null."""
    return (outlets.where(F.col("grade").isNotNull() & F.col("currency").isNotNull())
                   .select(*PAIR).distinct())


def convert_quotes(crude: DataFrame, rates: DataFrame, pairs: DataFrame) -> DataFrame:
    """(grade, currency, date, Oil, Oil_USD, EUR_USD) for every pair in use.

    ``crude`` is typed crude quotes (grade, date, price), ``rates`` typed
    exchange rates (currency, date, rate). Each matching pair of rows on a
    day gives one row, so repeated dates multiply. Oil is the dollar price
    divided by the rate, rounded to cents like Python's round; it is null
    when either side is null or the rate is 0.
    """
    quotes = crude.select("grade", "date", F.col("price").alias("Oil_USD")).join(pairs, "grade")
    fx = rates.select("currency", "date", F.col("rate").alias("EUR_USD"))
    joined = quotes.join(fx, ["currency", "date"])
    return joined.select(
        "grade", "currency", "date",
        round_half_even(safe_divide("Oil_USD", "EUR_USD"), 2).alias("Oil"),
        "Oil_USD", "EUR_USD",
    )


def covariate_daily(converted: DataFrame, keys: Sequence[str] = PAIR,
                    cols: Sequence[str] = COVARIATE_COLUMNS) -> DataFrame:
    """Daily maximum per covariate series, calendar-filled and interpolated."""
    return resample.filled_days(quotes_daily(converted, keys, cols), cols, keys)


def quotes_daily(converted: DataFrame, keys: Sequence[str] = PAIR, cols: Sequence[str] = COVARIATE_COLUMNS) -> DataFrame:
    """Daily maximum per covariate series; days without a quote get no row."""
    return resample.resample_max(converted, cols, keys)


def target_daily(observations: DataFrame, target: str, keys: Sequence[str] = ("outlet_id",)) -> DataFrame:
    """Daily maximum of the target per series; days without a record get no row."""
    return resample.resample_max(observations, [target], keys)


def _since(bounds) -> Column | None:
    """The first day that counts within ``bounds``, its lookback included."""
    return None if bounds is None else F.date_sub(F.lit(bounds[0]), bounds[2])


def _quoted_days(quotes: DataFrame, cov_keys: Sequence[str], cov_cols: Sequence[str], bounds=None, carried: int = 0) -> DataFrame:
    """The complete days of each covariate series that count within ``bounds``,
    filled, with its last values repeated for ``carried`` more days; the day is
    named ``_quote_date``."""
    filled = resample.filled_days(quotes, cov_cols, cov_keys, carried, since=_since(bounds))
    return resample.drop_incomplete(filled, cov_cols).withColumnRenamed("date", "_quote_date")


def _quote_spans(quotes: DataFrame, cov_keys: Sequence[str], cov_cols: Sequence[str]) -> DataFrame:
    """(cov_keys, _first_quote, _last_quote): the first complete day of each
    covariate series, once filled, and its last day."""
    firsts = [F.min(F.when(F.col(c).isNotNull(), F.col("date"))).alias(f"_first_{c}") for c in cov_cols]
    spans = quotes.groupBy(*cov_keys).agg(*firsts, F.max("date").alias("_last_quote"))
    known = resample.drop_incomplete(spans, [f"_first_{c}" for c in cov_cols])
    first = F.array_max(F.array(*(f"_first_{c}" for c in cov_cols)))
    return known.select(*cov_keys, first.alias("_first_quote"), "_last_quote")


def _target_days(target_daily_df: DataFrame, spans: DataFrame, target: str, keys: Sequence[str],
                 series_pairs: DataFrame | None, cov_keys: Sequence[str], bounds, carried: int = 0) -> DataFrame:
    """(keys, cov_keys, date, <target>, _quote_date): the filled target of each
    series on the days on which its covariate is known.

    ``spans`` comes from :func:`_quote_spans`. ``_quote_date`` is the day whose
    covariate counts, at most ``carried`` days after the last quote.
    """
    series = spans if series_pairs is None else series_pairs.select(*keys, *cov_keys).join(spans, list(cov_keys))
    first, last = F.col("_first_quote"), None
    if bounds is not None:
        first, last = F.greatest(first, _since(bounds)), F.lit(bounds[1])
    points = resample.observations_with_next(target_daily_df, target, keys).join(series, list(keys))
    days = resample.spread(points, target, first, F.col("_last_quote"), last)
    link = [*keys, *(k for k in cov_keys if k not in keys)]
    return days.select(*link, "date", target, F.least("date", F.date_add("_last_quote", carried)).alias("_quote_date"))


def complete_series(target_daily_df: DataFrame, quotes: DataFrame, target: str,
                    keys: Sequence[str], series_pairs: DataFrame | None = None,
                    cov_keys: Sequence[str] = PAIR,
                    cov_cols: Sequence[str] = COVARIATE_COLUMNS, bounds=None) -> DataFrame:
    """Complete daily table per series: (keys, date, cov_cols..., target).

    A series runs from the first day on which its target and all columns of
    its covariate are known to the last day on which either has a row. The
    target is interpolated by day, and so is the covariate, once per covariate
    series; it repeats its last value after its last quote. ``quotes`` comes
    from :func:`quotes_daily`.

    ``series_pairs`` maps each series (keys) to its covariate series
    (cov_keys); when it is None the covariate is keyed like the target.
    ``bounds`` is None or (first_day, last_day, lookback): then only the days
    from ``lookback`` days before ``first_day`` to ``last_day`` are returned.
    """
    cov_keys = list(keys if series_pairs is None else cov_keys)
    days = _target_days(target_daily_df, _quote_spans(quotes, cov_keys, cov_cols), target, keys, series_pairs, cov_keys, bounds)
    return (days.join(_quoted_days(quotes, cov_keys, cov_cols, bounds), [*cov_keys, "_quote_date"])
            .select(*keys, "date", *cov_cols, target))


def series_features(target_daily_df: DataFrame, quotes: DataFrame, keys: Sequence[str], settings: ForecastSettings,
                    series_pairs: DataFrame | None = None, cov_keys: Sequence[str] = PAIR,
                    cov_cols: Sequence[str] = COVARIATE_COLUMNS, bounds=None) -> DataFrame:
    """The rows of :func:`lag_features` over :func:`complete_series`, with the
    covariate's lags made once per covariate series.

    Past its last quote a covariate is constant, and so are its lags once the
    longest one has passed that day. With ``bounds``, days before ``first_day``
    lack lags that they would otherwise have.
    """
    s = settings
    cov_keys = list(keys if series_pairs is None else cov_keys)
    spans = _quote_spans(quotes, cov_keys, cov_cols)
    days = _target_days(target_daily_df, spans, s.target, keys, series_pairs, cov_keys, bounds, s.warm_up)
    lagged = feat.with_lag_features(days, [s.target], s.rolling, s.predict, s.short_lag, keys)
    quoted = _quoted_days(quotes, cov_keys, cov_cols, bounds, s.warm_up)
    covariate = feat.with_lag_features(quoted, [s.covariate], s.rolling, s.predict, s.short_lag, cov_keys, "_quote_date").select(
        *cov_keys, "_quote_date", s.covariate, *(f"{s.covariate}_{lag}" for lag in feat.LAGS))
    rows = lagged.join(covariate, [*cov_keys, "_quote_date"])
    # A series may begin after its covariate; its lags then begin later as well.
    own = {f"{s.covariate}_{lag}": F.when(F.col(f"{s.target}_{lag}").isNotNull(), F.col(f"{s.covariate}_{lag}")) for lag in feat.LAGS}
    return rows.withColumns(own).select(*keys, "date", *s.dataset_columns)


def lag_features(complete: DataFrame, keys: Sequence[str], settings: ForecastSettings = PRODUCTION) -> DataFrame:
    """(keys, date, covariate, its lags, target lags, target) for every day."""
    s = settings
    lagged = feat.with_lag_features(complete, [s.covariate, s.target], s.rolling, s.predict,
                                    s.short_lag, keys)
    return lagged.select(*keys, "date", *s.dataset_columns)


def smoothed(complete: DataFrame, keys: Sequence[str], settings: ForecastSettings = PRODUCTION) -> DataFrame:
    """(keys, date, <covariate>_smoothed, <target>_smoothed) for every day."""
    s = settings
    cols = [s.covariate, s.target]
    return (feat.with_smoothed(complete, cols, s.rolling, keys)
                .select(*keys, "date", *[c + "_smoothed" for c in cols]))


def dataset_bounds(settings: ForecastSettings, last_day):
    """Bounds for :func:`complete_series` that keep every train and test row
    of a split exact: from the first training date to ``last_day``."""
    return (settings.first_training_date, last_day, settings.warm_up)


def split_dataset(features: DataFrame, keys: Sequence[str], as_of, settings: ForecastSettings = PRODUCTION) -> DataFrame:
    """Label rows 'train' or 'test' for one run date and drop the others.

    ``as_of`` is a Python date. Train runs from the first training date to
    the day before the holdout begins; test from ``rolling`` days after
    that to the Sunday a week before ``as_of``.
    """
    b = settings.holdout(as_of)
    out = split_train_test(features, settings.first_training_date, b["train_end"],
                           b["test_start"], b["test_end"])
    return out.select(*keys, "date", "split", *settings.dataset_columns)


def outlet_series_pairs(outlets: DataFrame) -> DataFrame:
    """(outlet_id, grade, currency) of outlets with both grade and currency."""
    return (outlets.where(F.col("grade").isNotNull() & F.col("currency").isNotNull())
                   .select("outlet_id", *PAIR))


def _outlet_inputs(observations: DataFrame, outlets: DataFrame, crude: DataFrame, rates: DataFrame,
                   target: str, bounds) -> tuple[DataFrame, DataFrame]:
    quotes = quotes_daily(convert_quotes(crude, rates, covariate_pairs(outlets)))
    if bounds is None:
        return target_daily(observations, target, ["outlet_id"]), quotes
    return resample.recent_max(observations, target, ["outlet_id"], _since(bounds)), quotes


def outlet_complete_series(observations: DataFrame, outlets: DataFrame, crude: DataFrame,
                           rates: DataFrame, target: str, bounds=None) -> DataFrame:
    """Complete daily table per outlet from cleaned observations and typed quotes."""
    daily, quotes = _outlet_inputs(observations, outlets, crude, rates, target, bounds)
    return complete_series(daily, quotes, target, ["outlet_id"], outlet_series_pairs(outlets), bounds=bounds)


def outlet_features(observations: DataFrame, outlets: DataFrame, crude: DataFrame, rates: DataFrame,
                    settings: ForecastSettings = PRODUCTION, bounds=None) -> DataFrame:
    """Feature rows per outlet from cleaned observations and typed quotes."""
    daily, quotes = _outlet_inputs(observations, outlets, crude, rates, settings.target, bounds)
    return series_features(daily, quotes, ["outlet_id"], settings, outlet_series_pairs(outlets), bounds=bounds)
