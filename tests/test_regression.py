import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seriesflow.operators.metrics import cv_summary, regression_scores
from seriesflow.operators.regression import fit_ols, predict


def test_min_norm_fixture(spark):
    rows = [("a", 1.0, 2.0, 1.0, 9.0), ("a", 2.0, 1.0, -1.0, 6.0), ("a", 3.0, 5.0, 2.0, 23.0),
            ("a", 4.0, 4.0, 0.0, 20.0)]
    df = spark.createDataFrame(rows, "k string, s double, l double, d double, y double")
    m = fit_ols(df, ["s", "l", "d"], "y", ["k"]).collect()[0]
    assert m.n == 4
    np.testing.assert_allclose(m.coef, [2.0, 3.0, 1.0], atol=1e-9)


@settings(max_examples=10, deadline=None)
@given(st.integers(3, 40), st.integers(0, 10_000))
def test_matches_pseudo_inverse(spark, n, seed):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3)) * [100, 2, 1]
    x = np.column_stack([x, x[:, 2] - x[:, 1]])      # a dependent column, as the deltas are
    y = x @ [0.01, 0.5, -0.3, 0.2] + rng.normal(scale=0.01, size=n)
    rows = [("s", *map(float, r), float(t)) for r, t in zip(x, y)]
    rows.append(("s", None, 1.0, 1.0, 1.0, 1.0))      # an incomplete row is skipped
    df = spark.createDataFrame(rows, "k string, a double, b double, c double, d double, y double")
    m = fit_ols(df, ["a", "b", "c", "d"], "y", ["k"]).collect()[0]
    u, s, vt = np.linalg.svd(x, full_matrices=False)
    keep = s > 1e-7 * s.max()
    b = vt[keep].T @ ((u[:, keep].T @ y) / s[keep])
    assert m.n == n
    np.testing.assert_allclose(x @ np.array(m.coef), x @ b, rtol=1e-9, atol=1e-9)
    np.testing.assert_allclose(m.coef, b, rtol=1e-6, atol=1e-8)


def test_predict_skips_incomplete_rows(spark):
    models = spark.createDataFrame([("a", [2.0, 1.0])], "k string, coef array<double>")
    rows = spark.createDataFrame([("a", 1.0, 1.0), ("a", None, 1.0), ("b", 1.0, 1.0)],
                                 "k string, x double, z double")
    out = predict(rows, models, ["x", "z"], ["k"]).collect()
    assert [(r.k, r.prediction) for r in out] == [("a", 3.0)]


def test_score_fixtures(spark):
    rows = [("a", 1.0, 2.0), ("a", 2.0, 3.0), ("a", 3.0, 4.0),
            ("b", 1.0, 1.0), ("b", 1.0, 1.0),
            ("c", 1.0, 2.0), ("c", 1.0, 1.0),
            ("d", 5.0, 4.0)]
    df = spark.createDataFrame(rows, "k string, actual double, prediction double")
    got = {r.k: r for r in regression_scores(df, ["k"]).collect()}
    assert (got["a"].mae, got["a"].mse, got["a"].rmse, got["a"].r2) == (1.0, 1.0, 1.0, -0.5)
    assert got["b"].r2 == 1.0
    assert got["c"].r2 == 0.0
    assert got["d"].r2 is None and got["d"].n == 1


def test_cv_summary_orders_and_rounds(spark):
    df = spark.createDataFrame([("a", 2, 0.2225), ("a", 0, 0.1), ("a", 1, 0.2675)],
                               "k string, fold int, rmse double")
    r = cv_summary(df, ["k"]).collect()[0]
    assert r.n_folds == 3
    assert r.scores == [0.1, round(0.2675, 3), round(0.2225, 3)]
    assert abs(r.mean_rmse - (0.1 + 0.2675 + 0.2225) / 3) < 1e-15


def test_refinement_does_not_sort_the_rows(spark):
    rows = spark.createDataFrame([("a", 1.0, 2.0)], "k string, x double, y double")
    assert "SortAggregate" not in fit_ols(rows, ["x"], "y", ["k"])._jdf.queryExecution().sparkPlan().toString()


def test_models_are_looked_up_without_sorting_the_rows(spark):
    rows = spark.range(6).selectExpr("id % 2 k", "double(id) x")
    models = rows.groupBy("k").agg(F.array(F.max("x")).alias("coef"))
    found = predict(rows, models, ["x"], ["k"])
    assert "ShuffledHashJoin" in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.prediction for r in found.collect()) == [0, 5, 8, 15, 16, 25]
