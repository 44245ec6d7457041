import datetime as dt

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seriesflow.operators import features as feat
from seriesflow.operators import resample
from seriesflow.plans import dataset as ds
from seriesflow.plans.settings import PRODUCTION


def jan(d):
    return dt.date(2023, 1, d)


def test_resample_fill_interpolate_fixture(spark):
    rows = [(jan(1), None, 5.0), (jan(2), 1.0, None), (jan(2), 3.0, 6.0), (jan(4), None, 7.0),
            (jan(5), 9.0, None), (jan(7), None, 8.0)]
    df = spark.createDataFrame(rows, "date date, a double, b double")
    daily = resample.resample_max(df, ["a", "b"])
    filled = resample.interpolate(resample.fill_calendar(daily), ["a", "b"])
    got = {r["date"]: (r["a"], r["b"]) for r in filled.collect()}
    assert got[jan(1)] == (None, 5.0)
    assert got[jan(2)] == (3.0, 6.0)
    assert got[jan(3)] == (5.0, 6.5)
    assert got[jan(4)] == (7.0, 7.0)
    assert got[jan(5)][0] == 9.0 and abs(got[jan(5)][1] - 22 / 3) < 1e-12
    assert got[jan(6)][0] == 9.0 and abs(got[jan(6)][1] - 23 / 3) < 1e-12
    assert got[jan(7)] == (9.0, 8.0)
    complete = resample.drop_incomplete(filled, ["a", "b"])
    assert complete.count() == 6


def test_fill_calendar_observed_flag(spark):
    df = spark.createDataFrame([(1, jan(1), 1.0), (1, jan(4), None), (2, jan(3), 2.0)],
                               "k int, date date, v double")
    out = resample.fill_calendar(df, ["k"], observed="observed").orderBy("k", "date").collect()
    assert [(r.k, r.date.day, r.observed) for r in out] == [
        (1, 1, True), (1, 2, False), (1, 3, False), (1, 4, True), (2, 3, True)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 40),
                          st.one_of(st.none(), st.floats(-100, 100, allow_nan=False))),
                min_size=1, max_size=60))
def test_interpolation_matches_pandas(spark, raw):
    df = spark.createDataFrame([(k, jan(1) + dt.timedelta(days=d), v) for k, d, v in raw],
                               "k int, date date, v double")
    got = resample.daily_filled(df, ["v"], ["k"]).toPandas()
    pdf = pd.DataFrame(raw, columns=["k", "d", "v"])
    for k, g in pdf.groupby("k"):
        daily = g.groupby("d")["v"].max().astype(float)
        full = daily.reindex(range(daily.index.min(), daily.index.max() + 1))
        expected = full.interpolate()
        mine = got[got.k == k].sort_values("date")["v"].to_numpy(dtype=float)
        np.testing.assert_allclose(mine, expected.to_numpy(dtype=float), rtol=1e-12, atol=1e-12)


def test_rolling_mean_needs_full_window(spark):
    vals = [1.0, 2.0, None, 4.0, 5.0, 6.0, 7.0]
    df = spark.createDataFrame([(jan(i + 1), v) for i, v in enumerate(vals)], "date date, v double")
    out = df.select("date", feat.rolling_mean("v", 3).alias("m")).orderBy("date").collect()
    assert [r.m for r in out] == [None, None, None, None, None, 5.0, 6.0]


def test_lag_features_on_a_ramp(spark):
    rows = [("s", jan(1) + dt.timedelta(days=i), float(i + 1), float(i + 1)) for i in range(40)]
    df = spark.createDataFrame(rows, "s string, date date, Oil double, Eu95 double")
    out = ds.lag_features(df, ["s"], PRODUCTION).orderBy("date").collect()
    complete = [r for r in out if r.Eu95_long_lag is not None]
    first = complete[0]
    assert (first.date - jan(1)).days + 1 == 28
    assert (first.Eu95_short_lag, first.Eu95_long_lag, first.Eu95_delta) == (11.0, 4.0, -7.0)
    last = out[-1]
    assert (last.Oil_short_lag, last.Oil_long_lag, last.Oil_delta) == (23.0, 16.0, -7.0)
    assert sum(1 for r in out if r.Eu95_long_lag is None) == PRODUCTION.warm_up


def test_keyed_equals_separate(spark):
    rows = [(k, jan(1) + dt.timedelta(days=d), float((d * 7 + k) % 11)) for k in range(3) for d in range(0, 50, 3)]
    df = spark.createDataFrame(rows, "k int, date date, v double")
    together = resample.daily_filled(df, ["v"], ["k"]).orderBy("k", "date").collect()
    apart = []
    for k in range(3):
        apart += resample.daily_filled(df.where(F.col("k") == k), ["v"], ["k"]).orderBy("date").collect()
    assert together == apart


def test_interpolation_plan_has_one_sort_and_no_python(spark):
    df = spark.createDataFrame([(1, jan(1), 1.0)], "k int, date date, v double")
    out = resample.interpolate(resample.fill_calendar(df, ["k"]), ["v"], ["k"])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan
    assert "unboundedfollowing" not in plan.lower()


def test_spreading_rows_equals_filling_a_calendar(spark):
    rows = [(1, jan(2), 1.0, None), (1, jan(5), None, 4.0), (1, jan(9), 8.0, 5.0), (1, jan(12), None, None), (2, jan(3), None, 2.0)]
    df = spark.createDataFrame(rows, "k int, date date, a double, b double")
    expected = resample.interpolate(resample.fill_calendar(df, ["k"]), ["a", "b"], ["k"]).orderBy("k", "date").collect()
    assert resample.filled_days(df, ["a", "b"], ["k"]).orderBy("k", "date").collect() == expected
    carried = resample.filled_days(df, ["a", "b"], ["k"], carried=2).where("k = 1").orderBy("date").collect()
    assert [(r.date, r.a, r.b) for r in carried[-3:]] == [(jan(d), 8.0, 5.0) for d in (12, 13, 14)]


def test_series_features_equal_lags_of_the_complete_table_with_one_calendar_wide_join(spark):
    days = lambda n, start=1: [jan(1) + dt.timedelta(days=i) for i in range(start - 1, start - 1 + n)]
    prices = [("a", d, float(i * i % 13)) for i, d in enumerate(days(80)) if i % 5] + [("b", d, float(i % 7)) for i, d in enumerate(days(50, 21))]
    target = spark.createDataFrame(prices, "s string, date date, Eu95 double")
    # The quotes begin after the first series and end long before both.
    quotes = spark.createDataFrame([("g", "c", d, float(i % 11), 1.0, 2.0) for i, d in enumerate(days(25, 6)) if i % 6 < 4],
                                   "grade string, currency string, date date, Oil double, Oil_USD double, EUR_USD double")
    pairs = spark.createDataFrame([("a", "g", "c"), ("b", "g", "c")], "s string, grade string, currency string")
    complete = ds.complete_series(target, quotes, "Eu95", ["s"], pairs)
    features = ds.series_features(target, quotes, ["s"], PRODUCTION, pairs)
    expected = ds.lag_features(complete, ["s"], PRODUCTION).orderBy("s", "date").collect()
    assert len(expected) == 75 + 50 and features.orderBy("s", "date").collect() == expected
    plan = features._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join Inner") == 3 and "Join LeftOuter" not in plan


def test_days_before_the_first_that_counts_shrink_to_the_last_price(spark):
    rows = [(1, jan(1), 9.0), (1, jan(2), 5.0), (1, jan(2), 6.0), (1, jan(3), None), (1, jan(6), 2.0), (1, jan(6), 1.0), (2, jan(1), 3.0)]
    daily = spark.createDataFrame(rows, "k int, date date, v double")
    got = resample.recent_max(daily, "v", ["k"], F.lit(jan(4)))
    assert sorted(map(tuple, got.collect())) == [(1, jan(2), 6.0), (1, jan(6), 2.0), (2, jan(1), 3.0)]
