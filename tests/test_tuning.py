"""Tuning, crude pass-through and forecast monitoring against plain loops."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from seriesflow.jobs import backtest, forecast
from seriesflow.jobs.context import JobContext
from seriesflow.operators.records import clean_pump_records
from seriesflow.operators.regression import predict
from seriesflow.streaming import observations as obs


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


def fit(x, y):
    return np.linalg.lstsq(x, y, rcond=1e-7)[0]


def test_errors_grow_with_each_delivery(spark, folder, scratch):
    ctx = JobContext(spark, folder)
    forecasts = ctx.stored(backtest.weekly_forecasts(ctx), "test_forecasts")
    parts = ctx.pump().where(F.col("published_at") >= F.lit("2023-12-01").cast("timestamp_ntz")).repartition(3, "ID")
    out = scratch + "/out"
    for k in (0, 2, 0, 1):                                             # part 0 is delivered twice
        parts.where(F.spark_partition_id() == k).coalesce(1).write.mode("append").parquet(scratch + "/landed")
        obs.stream_forecast_errors(spark, scratch + "/landed", forecasts, out + "/table", out + "/aside", out + "/checkpoint")
    got = {(r.as_of, r.outlet_id): tuple(r)[2:] for r in obs.read_forecast_errors(spark, out + "/table").collect()}
    prices = clean_pump_records(ctx.pump().dropDuplicates(["ID"])).toPandas().dropna(subset=["Eu95"])
    both = forecasts.toPandas().merge(prices, on=["outlet_id", "date"])
    both["error"] = (both.Eu95 - both.prediction).abs()
    want = both.groupby(["as_of", "outlet_id"]).agg(n=("error", "size"), mae=("error", "mean"), worst=("error", "max"), last=("published_at", "max"))
    assert got.keys() == set(want.index) and got
    for key, row in want.iterrows():
        n, mae, worst, last = got[key]
        assert (n, last) == (row.n, row["last"].to_pydatetime()) and (mae, worst) == pytest.approx((row.mae, row.worst), abs=1e-8)


def test_rows_of_all_settings_stay_with_their_series(spark):
    rows = spark.createDataFrame([(1, 3, 2.0), (1, 7, 2.0), (2, 3, 2.0), (2, 14, 2.0)], "outlet_id long, width int, x double")
    models = spark.createDataFrame([(1, 3, [1.0]), (1, 7, [2.0]), (2, 3, [3.0])], "outlet_id long, width int, coef array<double>")
    made = predict(rows.repartition(3, "outlet_id"), models.hint("merge"), ["x"], ["outlet_id", "width"], near=["outlet_id"])
    assert {(r.outlet_id, r.width, r.prediction) for r in made.collect()} == {(1, 3, 2.0), (1, 7, 4.0), (2, 3, 6.0)}
