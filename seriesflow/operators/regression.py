"""No-intercept least squares per series, fitted for all series at once.

The fit never gathers a series' rows in one place. Spark aggregates, per
series key, the row count, the upper triangle of X'X and X'y (p(p+3)/2
sums) with map-side partial aggregation; this scales with rows and with
series, and a hot series only adds partial sums. Each series then has one
small row, and a vectorised pandas function solves the p x p system for a
batch of series at a time.

The regressors are linearly dependent by construction (each delta is its
long lag minus its short lag), so the solution is the minimum-norm one:
the pseudo-inverse with singular values of X below ``rcond`` times the
largest treated as zero. X'X has the squared singular values of X, so the
cut-off on its eigenvalues is ``rcond**2``. One step of iterative
refinement with residuals computed from X itself (a second aggregate)
recovers the accuracy that forming X'X loses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

DEFAULT_RCOND = 1e-7


def _pairs(p: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(p) for j in range(i, p)]


def complete_rows(df: DataFrame, features: Sequence[str], label: str | None = None) -> DataFrame:
    """Rows whose features (and label, when given) are all non-null."""
    cols = list(features) + ([label] if label else [])
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def gram_sums(df: DataFrame, features: Sequence[str], label: str, keys: Sequence[str]) -> DataFrame:
    """(keys, n, g_i_j for i <= j, c_i): sufficient statistics per series."""
    p = len(features)
    x = [F.col(f) for f in features]
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(x[i] * x[j]).alias(f"g_{i}_{j}") for i, j in _pairs(p)]
    aggs += [F.sum(x[i] * F.col(label)).alias(f"c_{i}") for i in range(p)]
    return complete_rows(df, features, label).groupBy(*keys).agg(*aggs)


def _solver(p: int, rcond: float, key_names: list[str]):
    """The per-batch solve, self-contained so executors need only NumPy and
    pandas, not this package."""
    pairs = _pairs(p)
    cutoff = rcond * rcond

    def solve(batches):
        import numpy as np

        def pinv_and_rank(g):
            # Pseudo-inverse of a symmetric positive semi-definite matrix.
            w, v = np.linalg.eigh(g)
            top = w.max() if w.size else 0.0
            keep = w > cutoff * top if top > 0 else np.zeros_like(w, dtype=bool)
            vk = v[:, keep]
            return (vk / w[keep]) @ vk.T, int(keep.sum())

        for pdf in batches:
            m = len(pdf)
            gram = np.zeros((m, p, p))
            for i, j in pairs:
                v = pdf[f"g_{i}_{j}"].to_numpy(dtype=float)
                gram[:, i, j] = v
                gram[:, j, i] = v
            rhs = np.stack([pdf[f"c_{i}"].to_numpy(dtype=float) for i in range(p)], axis=1)
            coefs, ranks, pinvs = [], [], []
            for g, c in zip(gram, rhs):
                pinv, rank = pinv_and_rank(g)
                coefs.append(pinv @ c)
                ranks.append(rank)
                # Kept for the refinement step, which must stay in the
                # same subspace.
                pinvs.append(pinv.ravel())
            out = pdf[key_names + ["n"]].copy()
            out["rank"] = np.asarray(ranks, dtype=np.int32)
            out["coef"] = coefs
            out["pinv"] = pinvs
            yield out

    return solve


def solve_gram(sums: DataFrame, p: int, keys: Sequence[str], rcond: float = DEFAULT_RCOND) -> DataFrame:
    """(keys, n, rank, coef, pinv) from :func:`gram_sums`, one row per series."""
    key_fields = [sums.schema[k] for k in keys]
    schema = StructType(key_fields + [
        StructField("n", LongType()),
        StructField("rank", IntegerType()),
        StructField("coef", ArrayType(DoubleType())),
        StructField("pinv", ArrayType(DoubleType())),
    ])
    return sums.mapInPandas(_solver(p, rcond, list(keys)), schema)


def dot(features: Sequence[str], coef: Column | str = "coef") -> Column:
    """Sum of feature value times coefficient, in feature order."""
    c = F.col(coef) if isinstance(coef, str) else coef
    terms = [F.col(f) * c[i] for i, f in enumerate(features)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def with_model(rows: DataFrame, models: DataFrame, keys: Sequence[str], near: Sequence[str] | None = None) -> DataFrame:
    """Rows with the coefficients of their series as ``__coef``; rows without a
    model are dropped.

    The rows are not sorted for it: a series has many rows but one model, so the
    models of a task are looked up in a hash table.

    ``near`` names the keys by which the rows already lie together, for example
    after a window. The models are then gathered per value of these keys, so
    that only they are shuffled and the rows stay where they are.
    """
    found = models.select(*keys, F.col("coef").alias("__coef"))
    if near is None:
        return rows.join(found.hint("shuffle_hash"), list(keys))
    which = F.struct(*[k for k in keys if k not in near])
    gathered = found.groupBy(*near).agg(F.map_from_entries(F.collect_list(F.struct(which, "__coef"))).alias("__models"))
    return (rows.join(gathered, list(near)).withColumn("__coef", F.col("__models")[which])
            .drop("__models").where("__coef is not null"))


def fit_ols(df: DataFrame, features: Sequence[str], label: str, keys: Sequence[str],
            rcond: float = DEFAULT_RCOND, refine: bool = True, near: Sequence[str] | None = None) -> DataFrame:
    """Minimum-norm no-intercept least squares per series.

    Returns (keys, n, rank, coef) with ``coef`` an array in feature order;
    rows with a null feature or label are skipped and ``n`` counts the rows
    used. Series without a usable row are absent. For ``near`` see
    :func:`with_model`.
    """
    p = len(features)
    rows = complete_rows(df, features, label)
    first = solve_gram(gram_sums(rows, features, label, keys), p, keys, rcond)
    if not refine:
        return first.drop("pinv")
    # Iterative refinement: b1 = b0 + pinv(X'X) X'(y - X b0). The residual
    # is formed row by row from X, which avoids the squared conditioning.
    # Only sums of numbers are taken over the rows, so they are combined
    # without sorting; the small first solution is joined to them afterwards.
    resid = F.col(label) - dot(features, "__coef")
    sums = with_model(rows, first, keys, near).groupBy(*keys).agg(
        *[F.sum(F.col(f) * resid).alias(f"r_{i}") for i, f in enumerate(features)])
    corr = first.join(sums, list(keys))
    step = F.array(*[
        _row_dot(F.col("pinv"), i, p, [F.col(f"r_{j}") for j in range(p)]) for i in range(p)])
    return corr.select(*keys, "n", "rank", F.zip_with("coef", step, lambda a, b: a + b).alias("coef"))


def _row_dot(flat: Column, i: int, p: int, vec: list[Column]) -> Column:
    out = flat[i * p] * vec[0]
    for j in range(1, p):
        out = out + flat[i * p + j] * vec[j]
    return out


def predict(df: DataFrame, models: DataFrame, features: Sequence[str], keys: Sequence[str],
            out: str = "prediction", near: Sequence[str] | None = None) -> DataFrame:
    """Join each row to its series' coefficients and add the prediction.

    Rows with a null feature, and series without a model, are dropped. For
    ``near`` see :func:`with_model`.
    """
    return (with_model(complete_rows(df, features), models, keys, near)
            .withColumn(out, dot(features, "__coef"))
            .drop("__coef"))


def coefficients_long(models: DataFrame, features: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """(keys, position, feature, coef, n): one row per series and feature."""
    entries = F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(f).alias("feature"), F.col("coef")[i].alias("coef"))
        for i, f in enumerate(features)])
    return models.select(*keys, "n", F.inline(entries))
