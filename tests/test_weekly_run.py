"""The weekly run after a new delivery and after a rerun, and fold scores."""

import glob
import os
import shutil

import numpy as np
import pandas as pd
import pytest

from seriesflow.jobs import backtest, forecast
from seriesflow.jobs.context import JobContext


@pytest.fixture()
def folder(data_root, scratch):
    """A copy of the smallest tables, with the prices as a folder of deliveries."""
    source, prices = os.path.join(data_root, "sf0.001"), scratch + "/data/pump_prices.parquet"
    os.makedirs(prices)
    for name in ("outlets", "crude_quotes", "fx_rates"):
        shutil.copyfile(f"{source}/{name}.parquet", f"{scratch}/data/{name}.parquet")
    rows = pd.read_parquet(source + "/pump_prices.parquet")
    rows[rows.published_at < "2024-06-01"].to_parquet(prices + "/may.parquet", coerce_timestamps="us")
    rows[rows.published_at >= "2024-06-01"].to_parquet(scratch + "/june.parquet", coerce_timestamps="us")
    return scratch + "/data"


def test_weekly_run_sees_deliveries_and_leaves_one_copy(spark, folder, scratch):
    def runs():
        return (sorted(map(tuple, job(spark, folder, data_label="weekly").collect())) for job in (forecast.weekly_forecast_refresh, forecast.score_report))

    weekly, report = runs()
    assert weekly == report and weekly
    shutil.copy(scratch + "/june.parquet", folder + "/pump_prices.parquet/june.parquet")
    later, report = runs()
    assert later == report and later != weekly
    out = JobContext(spark, folder).out_dir
    for stored in ("datasets/*/weekly-*", "observations/*/weekly-*", "fits/weekly-*", "reports/run_id=weekly-*", "metrics/run_id=weekly-*", "models/name=*/version=*"):
        assert len(glob.glob(f"{out}/{stored}".removeprefix("file:"))) == 1, stored


def test_fold_scores_equal_a_fit_per_fold(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    first = backtest.cross_validation_backtest(spark, folder)
    got = {(r.outlet_id, r.fold): r for r in first.collect()}
    ctx = JobContext(spark, folder)
    rows = backtest._exploratory_train(ctx).toPandas().sort_values(["outlet_id", "date"])
    features = forecast.EXPLORATORY.features
    want = {}
    for outlet, part in rows.dropna(subset=[*features, "Eu95"]).groupby("outlet_id"):
        x, y = part[features].to_numpy(float), part.Eu95.to_numpy(float)
        size = len(y) // 6
        for fold in range(5):
            start = len(y) - (5 - fold) * size
            model = np.linalg.lstsq(x[:start - 7], y[:start - 7], rcond=1e-7)[0]
            guess = np.array([round(v, 3) for v in (x[start:start + size] @ model).tolist()])
            want[outlet, fold] = (start - 7, size, np.sqrt(((y[start:start + size] - guess) ** 2).mean()))
    assert got.keys() == want.keys() and want
    assert all((got[k].n_train, got[k].n_valid, got[k].rmse) == pytest.approx(want[k], abs=1e-9) for k in want)
    backtest.cross_validation_backtest(spark, folder)
    assert first.count() == len(got)                   # an earlier result stays readable
