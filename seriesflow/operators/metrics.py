"""Forecast scores per series: MAE, MSE, RMSE, R2, fold summaries, report.

All scores of a group come out of one aggregate with map-side partial
sums, so any number of series (and folds) is scored in a single stage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.functions.numeric import round_half_even

# A constant target counts as perfectly fitted below this squared error.
EXACT_FIT_SSE = 1e-20


def r2_from(n: Column, sse: Column, sst: Column, low: Column, high: Column) -> Column:
    """1 - SSE/SST with SST about the mean of the actual values.

    When all actual values are equal R2 is 1 if SSE < 1e-20 and 0
    otherwise, whatever rounding makes of SST; below two rows it is
    null. It can be negative.
    """
    return (F.when(n < 2, F.lit(None).cast("double"))
             .when(low == high, F.when(sse < EXACT_FIT_SSE, F.lit(1.0)).otherwise(F.lit(0.0)))
             .otherwise(F.lit(1.0) - sse / sst))


def regression_scores(df: DataFrame, keys: Sequence[str], actual: str = "actual",
                      prediction: str = "prediction") -> DataFrame:
    """(keys, n, mae, mse, rmse, r2) per series."""
    err = F.col(actual) - F.col(prediction)
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
        F.sum(err * err).alias("__sse"),
        (F.var_pop(actual) * F.count(actual)).alias("__sst"),
        F.min(actual).alias("__low"),
        F.max(actual).alias("__high"),
    )
    return agg.select(
        *keys, "n", "mae", "mse",
        F.sqrt("mse").alias("rmse"),
        r2_from(F.col("n"), F.col("__sse"), F.col("__sst"), F.col("__low"), F.col("__high")).alias("r2"),
    )


def rmse(df: DataFrame, keys: Sequence[str], actual: str = "actual",
         prediction: str = "prediction") -> DataFrame:
    """(keys, n, rmse) per group."""
    err = F.col(actual) - F.col(prediction)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"))


def cv_summary(fold_scores: DataFrame, keys: Sequence[str], fold: str = "fold",
               score: str = "rmse", digits: int = 3) -> DataFrame:
    """(keys, n_folds, mean_rmse, scores) per series.

    ``mean_rmse`` is the unweighted mean of the fold scores, unrounded;
    ``scores`` lists them in fold order, each rounded like Python's round.
    """
    ordered = F.array_sort(F.collect_list(F.struct(F.col(fold).alias("f"), F.col(score).alias("s"))))
    return (fold_scores.groupBy(*keys)
            .agg(F.count(F.lit(1)).cast("int").alias("n_folds"),
                 F.avg(score).alias("mean_rmse"),
                 ordered.alias("__ordered"))
            .select(*keys, "n_folds", "mean_rmse",
                    F.transform("__ordered", lambda e: round_half_even(e["s"], digits)).alias("scores")))


def score_report(metrics: DataFrame, keys: Sequence[str], experiment: str, model: str, data: str,
                 run_time: dt.datetime, digits: int = 3) -> DataFrame:
    """One report row per series: run labels, rounded scores and run time.

    ``run_time_text`` is formatted dd/MM/yyyy HH:mm:ss.
    """
    return metrics.select(
        F.lit(experiment).alias("experiment"),
        F.lit(model).alias("model"),
        F.lit(data).alias("data"),
        *keys,
        round_half_even("mae", digits).alias("mae"),
        round_half_even("mse", digits).alias("mse"),
        round_half_even("r2", digits).alias("r2"),
        F.lit(run_time.strftime("%d/%m/%Y %H:%M:%S")).alias("run_time_text"),
    )
