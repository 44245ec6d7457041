"""Train/test labelling and expanding-window folds, per series."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.functions.dates import holdout_bounds


def _lit_date(d: dt.date):
    return F.lit(d)


def split_train_test(df: DataFrame, train_start: dt.date, train_end, test_start, test_end,
                     date: str = "date") -> DataFrame:
    """Add ``split``: 'train' in [train_start, train_end], 'test' in
    [test_start, test_end], both ends included; other rows are dropped.

    Bounds may be Python dates or date Columns (e.g. per run date).
    """
    def c(v):
        return _lit_date(v) if isinstance(v, dt.date) else v

    d = F.col(date)
    split = (F.when(d.between(c(train_start), c(train_end)), F.lit("train"))
              .when(d.between(c(test_start), c(test_end)), F.lit("test")))
    return df.withColumn("split", split).where(F.col("split").isNotNull())


def holdout_table(run_dates: DataFrame, as_of: str = "as_of", predict: int = 14,
                  long_lag: int = 14, rolling: int = 7) -> DataFrame:
    """(as_of, begin, train_end, test_start, test_end) per run date."""
    b = holdout_bounds(F.col(as_of), predict, long_lag, rolling)
    return run_dates.select(F.col(as_of).alias("as_of"), *[v.alias(k) for k, v in b.items()])


def with_fold_places(df: DataFrame, keys: Sequence[str], n_splits: int = 5, gap: int = 7,
                     date: str = "date") -> DataFrame:
    """Add each row's place in expanding-window folds, by its position in its series.

    With n rows at positions 0..n-1 and t = n // (n_splits + 1), fold i
    validates positions [s, s + t) for s = n - (n_splits - i) * t and
    trains on positions [0, s - gap). So a row is trained on by
    ``train_from``, the first fold that reaches it, and all later ones (none if
    it is ``n_splits``), and validated in at most one fold, ``validated_in``.
    Series with n < n_splits + 1 or no training row in fold 0 are dropped.
    """
    part = Window.partitionBy(*keys) if keys else Window.partitionBy()
    w = part.orderBy(date)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    k = n_splits
    staged = (df.withColumn("position", F.row_number().over(w) - 1)
                .withColumn("__n", F.count(F.lit(1)).over(whole)))
    n = F.col("__n")
    t = F.floor(n / F.lit(k + 1))
    first_valid = n - F.lit(k) * t
    pos = F.col("position")
    valid = (n >= k + 1) & (n - F.lit(gap) - F.lit(k) * t > 0)
    return staged.where(valid).withColumns({
        "validated_in": F.when(pos >= first_valid, F.floor((pos - first_valid) / t)).cast("int"),
        # Folds i with pos <= first_valid + i*t - gap - 1.
        "train_from": F.greatest(F.lit(0), F.least(F.lit(k), F.ceil((pos + F.lit(gap + 1) - first_valid) / t))).cast("int"),
    }).drop("__n")


def time_series_folds(df: DataFrame, keys: Sequence[str], n_splits: int = 5, gap: int = 7,
                      date: str = "date") -> DataFrame:
    """The folds of :func:`with_fold_places` as rows: the input columns plus
    ``fold``, ``role`` ('train' or 'validation') and ``position``; each row
    appears once per fold it takes part in (at most n_splits + 1 times).
    """
    placed = with_fold_places(df, keys, n_splits, gap, date)
    train = F.filter(F.sequence(F.lit(0), F.lit(n_splits - 1)), lambda i: i >= F.col("train_from"))
    entries = F.concat(
        F.transform(train, lambda i: F.struct(i.alias("fold"), F.lit("train").alias("role"))),
        F.filter(F.array(F.struct(F.col("validated_in").alias("fold"), F.lit("validation").alias("role"))), lambda e: e["fold"].isNotNull()))
    return placed.select("*", F.inline(entries)).drop("train_from", "validated_in")
