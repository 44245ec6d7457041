"""Price history, replays of past runs and model changes against plain loops."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriesflow.jobs import backtest, forecast
from seriesflow.jobs.context import JobContext
from seriesflow.operators.records import clean_pump_records
from seriesflow.plans import dataset as ds
from seriesflow.plans import training
from seriesflow.plans.settings import PRODUCTION
from seriesflow.sources import store

KEYS = ["outlet_id"]


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("as_of", [dt.date(2016, 5, 3), dt.date(2024, 3, 3)])
def test_history_repeats_any_day(spark, folder, as_of):
    history = backtest.published_price_history(spark, folder)
    known = history.where((F.col("valid_from") <= F.lit(as_of)) & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.lit(as_of))))
    published = clean_pump_records(JobContext(spark, folder).pump()).where(F.to_date("published_at") <= F.lit(as_of))
    want = ds.target_daily(published, "Eu95")
    got = known.select(*want.columns)
    assert got.count() == want.count() > 0 and got.exceptAll(want).count() == 0


def test_each_run_sees_what_was_published(spark, folder):
    replayed = {(r.as_of, r.outlet_id): r for r in backtest.point_in_time_backtest(spark, folder).collect()}
    for as_of in (dt.date(2024, 1, 7), dt.date(2024, 6, 30)):
        ctx = JobContext(spark, folder)
        ctx.records = ctx.pump().where(F.to_date("published_at") <= F.lit(as_of))
        split = forecast.build_dataset(ctx, as_of)
        _, _, scores = training.evaluate(split.where("split = 'train'"), split.where("split = 'test'"), KEYS)
        want = {r.outlet_id: r for r in scores.collect()}
        assert want and want.keys() == {o for d, o in replayed if d == as_of}
        for outlet, r in want.items():
            got = replayed[as_of, outlet]
            assert (got.n_train, got.n_test) == (r.n_train, r.n_test)
            assert (got.mae, got.mse, got.r2) == pytest.approx((r.mae, r.mse, r.r2), rel=1e-8, abs=1e-9)


def test_champions_follow_a_plain_loop(spark, folder):
    got = backtest.champion_model_history(spark, folder, "june")
    table = forecast.lag_features(spark, folder).toPandas().sort_values(["outlet_id", "date"])
    want = []
    for outlet, rows in table.groupby("outlet_id"):
        champion = None
        for as_of in (dt.date(2024, 1, 7) + dt.timedelta(weeks=w) for w in range(26)):
            b = PRODUCTION.holdout(as_of)
            complete = rows.dropna(subset=[*PRODUCTION.features, "Eu95"])
            train = complete[(complete.date >= dt.date(2022, 1, 1)) & (complete.date <= b["train_end"])]
            test = complete[(complete.date >= b["test_start"]) & (complete.date <= b["test_end"])]
            if not len(train) or not len(test):
                continue
            x, y = test[PRODUCTION.features].to_numpy(float), test.Eu95.to_numpy(float)
            model = np.linalg.lstsq(train[PRODUCTION.features].to_numpy(float), train.Eu95.to_numpy(float), rcond=1e-7)[0]
            new = ((y - x @ model) ** 2).mean()
            old = None if champion is None else ((y - x @ champion) ** 2).mean()
            if old is None or new < old - 1e-9:
                champion, since = model, as_of
            want.append((as_of, outlet, new, old, since == as_of, since))
    rows = sorted(map(tuple, got.collect()), key=lambda r: (r[1], r[0]))
    assert len(rows) == len(want) > 0
    for r, w in zip(rows, want):
        assert (r[0], r[1], r[4], r[5]) == (w[0], w[1], w[4], w[5])
        assert r[2] == pytest.approx(w[2], abs=1e-9) and r[3] == (w[3] if w[3] is None else pytest.approx(w[3], abs=1e-9))
    models = JobContext(spark, folder).path("models")
    versions = store.model_versions(spark, models, "weekly-challenger")
    backtest.champion_model_history(spark, folder, "june")            # a rerun keeps its versions
    assert store.model_versions(spark, models, "weekly-challenger") == versions and len(versions) >= 26
    stored = store.read_model(spark, models, "weekly-challenger", versions[-1])
    assert stored.count() == 7 * stored.select("outlet_id").distinct().count() > 0
