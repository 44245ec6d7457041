"""Jobs that judge and explain forecasts against plain least-squares fits."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from seriesflow.jobs import audit, forecast, ingest
from seriesflow.plans.settings import PRODUCTION

FEATURES, LAGGED = PRODUCTION.features, PRODUCTION.lagged_features


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def features(spark, folder):
    return forecast.lag_features(spark, folder).toPandas().sort_values(["outlet_id", "date"])


def fit(rows, names, target="Eu95"):
    return np.linalg.lstsq(rows[names].to_numpy(float), rows[target].to_numpy(float), rcond=1e-7)[0]


def test_every_record_has_one_stage(spark, folder):
    got = audit.trace_statistics_records(spark, folder).toPandas().set_index("ID")
    records = pd.read_parquet(folder + "/pump_prices.parquet").drop_duplicates("ID").set_index("ID")
    assert got.index.is_unique and set(got.index) == set(records.index)
    records["date"] = ingest.parse_period_dates(spark, folder).distinct().toPandas().set_index("ID").date
    known = set(pd.read_parquet(folder + "/outlets.parquet").outlet_id)
    highest = records.groupby(["outlet_id", "date"]).BenzineEuro95_1.max().to_dict()
    days = forecast.complete_daily_series(spark, folder).toPandas()
    complete = set(zip(days.outlet_id, days.date))
    split = forecast.prepare_forecast_dataset(spark, folder).toPandas().set_index(["outlet_id", "date"]).split.to_dict()
    for r in records.itertuples():
        day = (r.outlet_id, r.date)
        want = ("bad label" if r.date is None or r.date != r.date else "unknown outlet" if r.outlet_id not in known else
                "no price" if r.BenzineEuro95_1 != r.BenzineEuro95_1 else "lower price" if r.BenzineEuro95_1 < highest[day] else
                "incomplete day" if day not in complete else split.get(day, "outside"))
        assert got.stage[r.Index] == want, r


def test_model_list(spark, folder):
    got = {r.name: tuple(r)[1:8] for r in forecast.model_version_catalogue(spark, folder).collect()}
    start, end = dt.date(2022, 1, 1), dt.date(2024, 6, 2)
    assert got == {
        "production": (1, "Eu95", 14, [14, 21], FEATURES, start, end),
        "notebook": (1, "Eu95", 7, [7, 14], LAGGED, start, dt.date(2024, 6, 9)),
        "diesel": (1, "Diesel", 14, [14, 21], [f.replace("Eu95", "Diesel") for f in FEATURES], start, end)}
