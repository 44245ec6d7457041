"""The dataset plan on a real data folder against a direct pandas version."""

import datetime as dt
import os
import re

import numpy as np
import pandas as pd
import pytest

from seriesflow.functions.text import DUTCH_MONTHS, DUTCH_WEEKDAYS, UNICODE_WHITESPACE
from seriesflow.jobs import forecast
from seriesflow.jobs.context import JobContext

LABEL = re.compile(r"^(\d{4}) (" + "|".join(DUTCH_WEEKDAYS) + r") (\d{1,2}) (" + "|".join(DUTCH_MONTHS) + ")$")
MONTHS = {m: i for i, m in enumerate(DUTCH_MONTHS, 1)}


def label_day(s):
    if s is None:
        return None
    m = LABEL.match(s.strip(UNICODE_WHITESPACE))
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), MONTHS[m.group(4)], int(m.group(3)))
    except ValueError:
        return None


def quote_day(s):
    if s is None:
        return None
    s = s.strip(UNICODE_WHITESPACE)
    for pat, fmt in ((r"^\d{2}/\d{2}/\d{4}$", "%m/%d/%Y"), (r"^\d{4}-\d{2}-\d{2}$", "%Y-%m-%d")):
        if re.match(pat, s):
            try:
                return dt.datetime.strptime(s, fmt).date()
            except ValueError:
                return None
    return None


def expected_features(folder):
    """Lag features per outlet, computed outlet by outlet with pandas."""
    pump = pd.read_parquet(os.path.join(folder, "pump_prices.parquet"))
    outlets = pd.read_parquet(os.path.join(folder, "outlets.parquet"))
    crude = pd.read_parquet(os.path.join(folder, "crude_quotes.parquet"))
    fx = pd.read_parquet(os.path.join(folder, "fx_rates.parquet"))
    pump["date"] = pump["Perioden"].map(label_day)
    pump = pump[pump["date"].notna()]
    crude["date"] = crude["Date"].map(quote_day)
    fx["date"] = fx["Date"].map(quote_day)
    crude, fx = crude[crude["date"].notna()], fx[fx["date"].notna()]
    out = {}
    for o in outlets.itertuples():
        if o.grade is None or o.currency is None:
            continue
        cov = crude[crude.grade == o.grade][["date", "Price"]].merge(
            fx[fx.currency == o.currency][["date", "Price"]], on="date", suffixes=("_USD", "_rate"))
        cov["Oil"] = [round(p / r, 2) if r not in (0.0,) and not (np.isnan(p) or np.isnan(r)) else np.nan
                      for p, r in zip(cov.Price_USD, cov.Price_rate)]
        tgt = pump[pump.outlet_id == o.outlet_id][["date", "BenzineEuro95_1"]]
        if cov.empty or tgt.empty:
            continue
        frame = pd.concat([cov[["date", "Oil"]], tgt.rename(columns={"BenzineEuro95_1": "Eu95"})])
        frame["date"] = pd.to_datetime(frame["date"])
        daily = frame.groupby("date")[["Oil", "Eu95"]].max().astype(float)
        daily = daily.reindex(pd.date_range(daily.index.min(), daily.index.max(), freq="D"))
        daily = daily.interpolate().dropna()
        s = daily.rolling(7).mean()
        feats = pd.DataFrame({"Oil": daily.Oil, "Eu95": daily.Eu95})
        for c in ("Oil", "Eu95"):
            feats[f"{c}_short_lag"] = s[c].shift(14)
            feats[f"{c}_long_lag"] = s[c].shift(21)
            feats[f"{c}_delta"] = feats[f"{c}_long_lag"] - feats[f"{c}_short_lag"]
        out[o.outlet_id] = feats
    return out


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_lag_features_match_pandas(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = forecast.features_table(JobContext(spark, folder)).toPandas()
    want = expected_features(folder)
    assert set(got.outlet_id) == set(want)
    cols = ["Oil", "Oil_short_lag", "Oil_long_lag", "Oil_delta", "Eu95_short_lag", "Eu95_long_lag",
            "Eu95_delta", "Eu95"]
    for oid, w in want.items():
        g = got[got.outlet_id == oid].sort_values("date")
        assert len(g) == len(w), oid
        np.testing.assert_allclose(g[cols].to_numpy(dtype=float), w[cols].to_numpy(dtype=float),
                                   rtol=1e-9, atol=1e-9)


def test_bounded_dataset_equals_full_dataset(spark, data_root):
    from seriesflow.plans import dataset as ds
    from seriesflow.plans.settings import PRODUCTION
    ctx = JobContext(spark, os.path.join(data_root, "sf0.01"))
    for as_of in (dt.date(2024, 6, 30), dt.date(2023, 9, 23)):
        full = ds.split_dataset(forecast.features_table(ctx), ["outlet_id"], as_of, PRODUCTION)
        bounded = forecast.build_dataset(ctx, as_of)
        assert full.count() == bounded.count()
        assert full.exceptAll(bounded).count() == 0
