import datetime as dt


from seriesflow.operators.splits import split_train_test, time_series_folds


def reference_folds(n, k=5, gap=7):
    """Expanding-window folds by position, written out directly."""
    t = n // (k + 1)
    if n < k + 1 or n - gap - k * t <= 0:
        return {}
    out = {}
    for i in range(k):
        s = n - (k - i) * t
        out[i] = (list(range(0, s - gap)), list(range(s, s + t)))
    return out


def folds_of(spark, n):
    base = dt.date(2022, 1, 1)
    df = spark.createDataFrame([("x", base + dt.timedelta(days=i)) for i in range(n)], "k string, date date")
    rows = time_series_folds(df, ["k"]).collect()
    out = {}
    for r in rows:
        tr, va = out.setdefault(r.fold, ([], []))
        (tr if r.role == "train" else va).append(r.position)
    return {f: (sorted(tr), sorted(va)) for f, (tr, va) in out.items()}


def test_fold_fixture_62(spark):
    got = folds_of(spark, 62)
    assert [v[1][0] for v in got.values()] == [12, 22, 32, 42, 52]
    assert [len(v[0]) for v in got.values()] == [5, 15, 25, 35, 45]
    assert all(len(v[1]) == 10 for v in got.values())


def test_too_short_series_has_no_folds(spark):
    assert folds_of(spark, 42) == {}
    assert folds_of(spark, 5) == {}


def test_folds_match_reference(spark):
    for n in (6, 13, 47, 48, 49, 100, 137):
        assert folds_of(spark, n) == reference_folds(n), n


def test_split_is_inclusive(spark):
    days = [dt.date(2023, 8, 19) + dt.timedelta(days=i) for i in range(25)]
    df = spark.createDataFrame([(d,) for d in days], "date date")
    out = split_train_test(df, dt.date(2022, 1, 1), dt.date(2023, 8, 20), dt.date(2023, 8, 28),
                           dt.date(2023, 9, 10)).collect()
    train = [r.date for r in out if r.split == "train"]
    test = [r.date for r in out if r.split == "test"]
    assert train == [dt.date(2023, 8, 19), dt.date(2023, 8, 20)]
    assert test[0] == dt.date(2023, 8, 28) and test[-1] == dt.date(2023, 9, 10) and len(test) == 14
