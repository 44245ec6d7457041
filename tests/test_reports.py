"""Score reports against plain computations over the rows they summarise."""

import os
import uuid

import numpy as np
import pandas as pd
import pytest

from seriesflow.jobs import backtest, forecast


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_diesel_scores_match_a_direct_fit(spark, folder):
    rows = forecast.prepare_alternate_fuel_dataset(spark, folder).toPandas().dropna()
    names = ["Oil", "Oil_short_lag", "Oil_long_lag", "Oil_delta", "Diesel_short_lag", "Diesel_long_lag", "Diesel_delta"]
    want = {}
    for outlet, part in rows.groupby("outlet_id"):
        train, test = part[part["split"] == "train"], part[part["split"] == "test"]
        if len(train) and len(test):
            coef = np.linalg.lstsq(train[names].to_numpy(), train["Diesel"].to_numpy(), rcond=1e-7)[0]
            error = test["Diesel"].to_numpy() - test[names].to_numpy() @ coef
            want[outlet] = (len(train), len(test), np.abs(error).mean(), (error ** 2).mean())
    got = {r.outlet_id: (r.n_train, r.n_test, r.mae, r.mse) for r in forecast.diesel_train_and_evaluate(spark, folder).collect()}
    assert got.keys() == want.keys() and want
    for outlet, values in want.items():
        assert got[outlet] == pytest.approx(values, rel=1e-6, abs=1e-8)


def test_interval_coverage_counts_days_between_residual_quantiles(spark, folder):
    train = forecast.predict_train_rows(spark, folder).toPandas().groupby("outlet_id")["residual"]
    test = forecast.predict_holdout(spark, folder).toPandas()
    got = {r.outlet_id: r for r in forecast.forecast_interval_coverage(spark, folder).collect()}
    assert got.keys() == set(test["outlet_id"]) and got
    for outlet, days in test.groupby("outlet_id"):
        residuals, row = train.get_group(outlet), got[outlet]
        low, high = np.quantile(residuals, [0.05, 0.95])
        error = days["actual"] - days["prediction"]
        inside = int(((error >= low - 1e-9) & (error <= high + 1e-9)).sum())
        assert (row.n_train, row.n_test, row.inside) == (len(residuals), len(days), inside)
        assert (row.coverage, row.low, row.high) == pytest.approx((inside / len(days), low, high), abs=1e-8)


def test_region_errors_weigh_every_fold_alike(spark, folder):
    folds = backtest.cross_validation_backtest(spark, folder).toPandas()
    outlets = pd.read_parquet(f"{folder}/outlets.parquet")
    got = backtest.backtest_by_region(spark, folder).toPandas()
    assert got["outlets"].sum() == len(outlets)
    assert not got.duplicated(["region", "brand"]).any()
    for row in got.itertuples():
        brand = outlets["brand"].isna() if row.brand is None or row.brand != row.brand else outlets["brand"] == row.brand
        members = outlets[(outlets["region"] == row.region) & brand]["outlet_id"]
        errors = folds[folds["outlet_id"].isin(members)]
        assert (row.outlets, row.scored) == (len(members), errors["outlet_id"].nunique())
        if len(errors):
            assert (row.mean_rmse, row.worst_rmse) == pytest.approx((errors["rmse"].mean(), errors["rmse"].max()), abs=1e-9)
        else:
            assert np.isnan(row.mean_rmse) and np.isnan(row.worst_rmse)


def test_stored_models_score_only_what_they_were_fitted_for(spark, folder):
    name = f"model-{uuid.uuid4().hex}"
    got = {(r.outlet_id, r.date): r.prediction for r in forecast.score_with_registered_model(spark, folder, name=name).collect()}
    want = {(r.outlet_id, r.date): r.prediction for r in forecast.predict_holdout(spark, folder).collect()}
    assert got.keys() == want.keys() and want
    assert all(got[k] == pytest.approx(want[k], abs=1e-8) for k in want)
    forecast.diesel_train_and_evaluate(spark, folder, model_name=f"{name}-diesel")
    with pytest.raises(ValueError, match="Diesel"):
        forecast.score_with_registered_model(spark, folder, name=f"{name}-diesel")


def test_bad_labels_are_quarantined_once_for_all_models_of_a_catalogue(spark, folder, monkeypatch):
    written, write = [], forecast.store.write_table
    monkeypatch.setattr(forecast.store, "write_table", lambda df, path, *rest, **named: (written.append(path), write(df, path, *rest, **named)))
    assert forecast.model_version_catalogue(spark, folder).count() == 3
    assert sum("quarantine" in path for path in written) == 1
