"""Monitoring jobs against plain pandas computations on the same files."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from seriesflow.jobs import audit, forecast, ingest
from seriesflow.operators import profile
from seriesflow.operators.drift import distribution_drift
from seriesflow.operators.lead_time import lead_correlations
from seriesflow.operators.outliers import correct_shifted, exact_median


def same(got, want):
    return got == want or (got is None and want != want) or got == pytest.approx(want, abs=1e-9)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_shifted_prices(spark, folder):
    dates = ingest.parse_period_dates(spark, folder).distinct().toPandas().set_index("ID")["date"]
    rows = pd.read_parquet(folder + "/pump_prices.parquet").drop_duplicates("ID")
    rows["date"] = pd.to_datetime(rows.ID.map(dates))
    rows = rows[rows.date.notna() & rows.BenzineEuro95_1.notna()]
    level = rows.groupby(["outlet_id", rows.date.dt.to_period("M")]).BenzineEuro95_1.transform("median")
    ratio = rows.BenzineEuro95_1 / level
    want = {i: (v, m, v / 10 if r > 1 else v * 10) for i, v, m, r in zip(rows.ID, rows.BenzineEuro95_1, level, ratio)
            if 7 <= r <= 14 or 1 / 14 <= r <= 1 / 7}
    got = {r.ID: (r.Eu95, r.level, r.corrected) for r in audit.correct_shifted_prices(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(got[i] == pytest.approx(want[i]) for i in want)


def test_levels_of_odd_groups(spark):
    day = "date'2023-01-05'"
    rows = spark.sql(f"select * from values (1, {day}, 2d), (1, {day}, 20d), (2, {day}, 1.5d), (3, {day}, null), (4, {day}, 0d), "
                     f"(5, {day}, 1d), (5, {day}, 1d), (5, {day}, 10d) as t(outlet_id, date, Eu95)")
    got = {(r.outlet_id, r.Eu95): (r.level, r.corrected) for r in correct_shifted(rows, "Eu95").collect()}
    assert got == {(1, 2.0): (11.0, None), (1, 20.0): (11.0, None), (2, 1.5): (1.5, None), (3, None): (None, None),
                   (4, 0.0): (0.0, None), (5, 1.0): (1.0, None), (5, 10.0): (1.0, 1.0)}
    assert exact_median(rows.where("false"), "Eu95", ["outlet_id"]).count() == 0


def test_drift(spark, folder):
    table = forecast.prepare_forecast_dataset(spark, folder).toPandas()
    columns = [c for c in table.columns if c not in ("outlet_id", "date", "split")]
    want = {}
    for outlet, rows in table.groupby("outlet_id"):
        for c in columns:
            old, new = (rows.loc[rows.split == s, c].dropna().round(6).to_numpy() for s in ("train", "test"))
            if len(old) and len(new):
                gap = max(abs((old <= x).mean() - (new <= x).mean()) for x in np.concatenate([old, new]))
                want[outlet, c] = (len(old), len(new), gap, int(((new < old.min()) | (new > old.max())).sum()))
    got = {(r.outlet_id, r.column): (r.n_train, r.n_test, r.statistic, r.outside) for r in audit.feature_drift_report(spark, folder).collect()}
    assert got.keys() == want.keys() and want
    assert all(got[k] == pytest.approx(want[k], abs=1e-9) for k in want)


def test_drift_with_ties(spark):
    rows = spark.createDataFrame([(1, s, v) for s, vs in (("old", [1, 1, 2, None]), ("new", [1, 2, 2, 3]), ("new", [])) for v in vs], "k int, s string, v int")
    got = distribution_drift(rows, ["v"], F.col("s") == "new", ["k"]).collect()
    assert [tuple(r) for r in got] == [(1, "v", 3, 4, pytest.approx(2 / 3 - 1 / 4), 1)]


def test_lead_time(spark, folder):
    smooth = forecast.rolling_mean_7d(spark, folder).toPandas()
    got = {(r.outlet_id, r.lag): r for r in audit.crude_lead_time(spark, folder).collect()}
    assert len(got) == 29 * smooth.outlet_id.nunique()
    for outlet, rows in smooth.groupby("outlet_id"):
        change = rows.set_index(pd.to_datetime(rows.date)).asfreq("D")[["Oil_smoothed", "Eu95_smoothed"]].diff(7)
        found = []
        for lag in range(29):
            pair = pd.concat([change.Oil_smoothed.shift(lag), change.Eu95_smoothed], axis=1).dropna()
            moves = len(pair) > 1 and (pair.max() - pair.min()).min() > 1e-9
            found.append(pair.corr().iloc[0, 1] if moves else np.nan)
            assert got[outlet, lag].n == len(pair) and same(got[outlet, lag].correlation, found[-1])
        best = [lag for lag in range(29) if got[outlet, lag].best]
        assert best == ([] if np.isnan(found).all() else [int(np.nanargmax(found))])


def test_lead_time_of_a_flat_series(spark):
    rows = spark.sql("select 1 k, date_add(date'2023-01-01', int(id)) date, 1d a, cast(id as double) b from range(5)")
    got = lead_correlations(rows, "a", "b", ["k"], lags=2).collect()
    assert [tuple(r) for r in got] == [(1, lag, 0, None, False) for lag in range(3)]


def test_profile(spark, folder):
    rows = pd.read_parquet(folder + "/pump_prices.parquet")
    nans = spark.read.parquet(folder + "/pump_prices.parquet")
    got = {(r.month, r.column): r for r in audit.profile_statistics_records(spark, folder).collect()}
    month = rows.published_at.dt.to_period("M").dt.start_time.dt.date
    assert len(got) == 9 * month.nunique()
    for when, part in rows.groupby(month):
        for c in rows.columns:
            r, present = got[when, c], part[c].dropna()
            assert (r.rows, r.nulls + r.nans) == (len(part), part[c].isna().sum())
            assert abs(r.distinct_values - present.nunique()) <= max(1, 0.1 * present.nunique())
            if c in ("BenzineEuro95_1", "Diesel_2", "Lpg_3"):
                assert all(same(g, w) for g, w in ((r.low, present.min()), (r.high, present.max()), (r["mean"], present.mean())))
            else:
                assert (r.low, r.high, r["mean"]) == (None, None, None)
    assert sum(r.nans for r in got.values()) == sum(nans.where(F.isnan(c)).count() for c in ("BenzineEuro95_1", "Diesel_2", "Lpg_3"))


def test_profiles_of_deliveries_merge(spark):
    rows = spark.sql("select id % 3 g, cast(id % 500 as string) s, if(id % 7 = 0, double('NaN'), id / 2) v from range(5000) union all select 1, '', null")
    whole = profile.merge(profile.summarise(rows, ["g"], ["s", "v"], ["v"]), ["g"])
    parts = [profile.summarise(rows.where(w), ["g"], ["s", "v"], ["v"]) for w in ("s < '2'", "s >= '2'")]
    merged = profile.merge(parts[0].unionByName(parts[1]), ["g"])
    key = lambda r: (r.g, r.column)
    for a, b in zip(sorted(whole.collect(), key=key), sorted(merged.collect(), key=key)):
        assert (a.rows, a.nulls, a.nans, a.low, a.high) == (b.rows, b.nulls, b.nans, b.low, b.high)
        assert a.distinct_values == pytest.approx(b.distinct_values, rel=0.05) and same(a["mean"], b["mean"])


def test_drift_does_not_sort_single_values(spark):
    """All columns of a series move in its rows, not as a row per value."""
    rows = spark.createDataFrame([(None, "old", 1.0, None), (None, "new", 2.0, 5.0), (7, "old", 1.0, float("nan")), (7, "new", 1.0, 3.0)],
                                 "k long, s string, a double, b double")
    drift = distribution_drift(rows, ["a", "b"], F.col("s") == "new", ["k"])
    assert sorted(map(tuple, drift.collect()), key=str) == [
        (7, "a", 1, 1, 0.0, 0), (7, "b", 1, 1, 1.0, 1), (None, "a", 1, 1, 1.0, 1)]
    assert "stack(" not in drift._jdf.queryExecution().toString()
