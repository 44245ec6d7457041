"""Tables that join prices with crude quotes, and reports, worked out with pandas."""

import datetime as dt
import math
import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from test_pipeline_data import label_day, quote_day

from seriesflow.jobs import backtest, forecast
from seriesflow.jobs.context import JobContext


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def number(value):
    return None if value is None or math.isnan(value) else round(float(value), 9)


@pytest.fixture(scope="module")
def sides(folder):
    """Per outlet of the catalogue, its converted quotes and its dated prices."""
    read = lambda name: pd.read_parquet(f"{folder}/{name}.parquet")
    prices, crude, rates = read("pump_prices"), read("crude_quotes"), read("fx_rates")
    prices["date"], crude["date"], rates["date"] = prices.Perioden.map(label_day), crude.Date.map(quote_day), rates.Date.map(quote_day)
    out = {}
    for o in read("outlets").itertuples():
        quotes = crude[(crude.grade == o.grade) & crude.date.notna()].merge(rates[(rates.currency == o.currency)], on="date", suffixes=("", "_rate"))
        oil = [round(p / r, 2) if r and p == p and r == r else None for p, r in zip(quotes.Price, quotes.Price_rate)]
        own = prices[(prices.outlet_id == o.outlet_id) & prices.date.notna()]
        out[o.outlet_id] = (list(zip(quotes.date, oil, quotes.Price, quotes.Price_rate)), list(zip(own.date, own.BenzineEuro95_1)))
    return out


def test_both_sides_are_kept(spark, folder, sides):
    want = Counter()
    for outlet, (quotes, prices) in sides.items():
        by_day = {}
        for side, rows in enumerate((quotes, prices)):
            for day, *values in rows:
                by_day.setdefault(day, ([], []))[side].append([number(v) for v in values])
        for day, (left, right) in by_day.items():
            want.update((outlet, day, *a, *b) for a in left or [[None] * 3] for b in right or [[None]])
    got = Counter((r[0], r[1], *map(number, r[2:])) for r in forecast.align_target_and_covariates(spark, folder).collect())
    assert got == want


def test_slices_include_both_ends(spark, folder):
    whole = forecast.lag_features(spark, folder).toPandas()
    start, end = dt.date(2023, 2, 1), dt.date(2023, 2, 3)
    got = forecast.slice_date_range(spark, folder, start, end).toPandas()
    want = whole[(whole.date >= start) & (whole.date <= end)]
    order = ["outlet_id", "date"]
    pd.testing.assert_frame_equal(got.sort_values(order, ignore_index=True), want.sort_values(order, ignore_index=True))
    assert set(got.date) == {start, dt.date(2023, 2, 2), end}


def test_report_rounds_the_scores(spark, folder):
    scores = {r.outlet_id: r for r in forecast.holdout_metrics(spark, folder).collect()}
    report = forecast.score_report(spark, folder, experiment="e", model_name="m", data_label="d", run_time=dt.datetime(2024, 2, 1, 3, 4, 5)).collect()
    assert {r.outlet_id for r in report} == scores.keys() and len(report) == len(scores)
    for r in report:
        s = scores[r.outlet_id]
        assert tuple(r) == ("e", "m", "d", r.outlet_id, round(s.mae, 3), round(s.mse, 3), round(s.r2, 3), "01/02/2024 03:04:05")


def test_chart_table(spark, folder, sides):
    first, last = dt.date(2022, 1, 1), dt.date(2024, 6, 23)
    want = {}

    def put(outlet, day, place, value):
        if first <= day <= last and number(value) is not None:
            want.setdefault((outlet, day), [None] * 4)[place] = number(value)

    for r in forecast.daily_max_resample(spark, folder).collect():
        put(r.outlet_id, r.date, 0, r.Eu95)
    for r in backtest.cv_fold_predictions(spark, folder).collect():
        put(r.outlet_id, r.date, 1, r.prediction)
    ctx, features = JobContext(spark, folder), forecast.EXPLORATORY.features
    for outlet, part in forecast.build_dataset(ctx, settings=forecast.EXPLORATORY).toPandas().dropna(subset=features).groupby("outlet_id"):
        train, test = part[(part.split == "train") & part.Eu95.notna()], part[part.split == "test"]
        if len(train):
            model = np.linalg.lstsq(train[features].to_numpy(float), train.Eu95.to_numpy(float), rcond=1e-7)[0]
            for day, value in zip(test.date, test[features].to_numpy(float) @ model):
                put(outlet, day, 2, value)
    for outlet, (quotes, prices) in sides.items():
        if quotes:
            days = pd.DataFrame(quotes, columns=["date", "oil", "usd", "rate"]).astype({"oil": float}).groupby("date").oil.max()
            end = max([days.index.max(), *(day for day, _ in prices)])
            days.index = pd.to_datetime(days.index)
            for day, value in days.reindex(pd.date_range(days.index.min(), end)).interpolate().items():
                put(outlet, day.date(), 3, value)
    got = {(r.outlet_id, r.date): r for r in backtest.forecast_overlay(spark, folder).collect()}
    assert got.keys() == want.keys() and want
    for key, values in want.items():
        assert all(g == w or g == pytest.approx(w, abs=1e-7) for g, w in zip(got[key][2:], values)), key
