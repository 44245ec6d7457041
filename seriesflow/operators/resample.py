"""Daily resampling, calendar fill and linear interpolation per series.

A series is identified by ``keys`` (any number of columns, possibly none)
and ordered by a date column. Raw records are first reduced to one row per
series and day with a partial-plus-final aggregate, so a hot series with
many records a day costs a map-side combine rather than a skewed task.
After that a series has at most one row per calendar day, so the window
functions below hold a bounded number of rows per series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.functions.numeric import nan_to_null


def resample_max(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = (),
                 date: str = "date") -> DataFrame:
    """Largest non-null value of each column per series and calendar day.

    ``date`` may hold timestamps; it is truncated to the day. NaN counts as
    missing. A day whose values are all missing keeps a row with nulls.
    """
    day = F.to_date(F.col(date)).alias("date")
    return (df.groupBy(*keys, day)
              .agg(*[F.max(nan_to_null(c)).alias(c) for c in cols]))


def recent_max(df: DataFrame, col: str, keys: Sequence[str], since: Column, date: str = "date") -> DataFrame:
    """The rows of :func:`resample_max` from the day ``since`` on. Of the days
    before it, each series keeps the last one with a value, from which the gap
    up to its next value is interpolated."""
    day, value = F.to_date(F.col(date)), nan_to_null(col)
    before = (df.where((day < since) & value.isNotNull()).groupBy(*keys)
              .agg(F.max(F.struct(day.alias("date"), value.alias(col))).alias("__last"))
              .select(*keys, "__last.date", F.col("__last")[col].alias(col)))
    return resample_max(df.where(day >= since), [col], keys, date).unionByName(before)


def series_spans(df: DataFrame, keys: Sequence[str] = (), date: str = "date") -> DataFrame:
    """(keys, start, end): first and last date of each series."""
    return df.groupBy(*keys).agg(F.min(date).alias("start"), F.max(date).alias("end"))


def calendar(spans: DataFrame, keys: Sequence[str] = (), date: str = "date") -> DataFrame:
    """One row per series and day from ``start`` to ``end``, both included."""
    return spans.select(*keys, F.explode(F.sequence("start", "end")).alias(date))


def fill_calendar(daily: DataFrame, keys: Sequence[str] = (), date: str = "date",
                  observed: str | None = None) -> DataFrame:
    """Add an empty row for every absent day between a series' first and last.

    ``daily`` must be unique on (keys, date), as :func:`resample_max`
    produces. With ``observed`` set, that boolean column tells present days
    (true, even with null values) from added ones (false).
    """
    days = calendar(series_spans(daily, keys, date), keys, date)
    right = daily
    if observed:
        right = daily.withColumn(observed, F.lit(True))
    out = days.join(right, [*keys, date], "left")
    if observed:
        out = out.withColumn(observed, F.coalesce(F.col(observed), F.lit(False)))
    return out


def _ordered(keys: Sequence[str], date: str):
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return w.orderBy(date)


def interpolated(col: str, keys: Sequence[str] = (), date: str = "date") -> Column:
    """Linear interpolation of ``col`` by day distance, as a Column.

    With the nearest earlier observation (t0, v0) and the nearest later
    one (t1, v1), a missing day t gets v0 + (v1 - v0) / (t1 - t0) * (t - t0).
    Leading gaps stay null; trailing gaps repeat the last value. Both
    neighbours come from one ascending sort: a running ``last`` that skips
    nulls, and ``lead`` with IGNORE NULLS; no unbounded-following frame.
    Expects a calendar-complete series (see :func:`fill_calendar`).
    """
    w = _ordered(keys, date)
    point = F.when(F.col(col).isNotNull(), F.struct(F.col(date).alias("t"), F.col(col).alias("v")))
    prev = F.last(point, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    nxt = F.expr(
        f"lead(CASE WHEN `{col}` IS NOT NULL THEN named_struct('t', `{date}`, 'v', `{col}`) END, 1)"
        " IGNORE NULLS").over(w)
    return F.coalesce(F.col(col), _between(prev, nxt, F.col(date)))


def _between(prev: Column, nxt: Column, t: Column) -> Column:
    span = F.datediff(nxt["t"], prev["t"]).cast("double")
    slope = (nxt["v"] - prev["v"]) / span
    return (F.when(prev.isNull(), F.lit(None).cast("double"))
             .when(nxt.isNull(), prev["v"])
             .otherwise(slope * F.datediff(t, prev["t"]).cast("double") + prev["v"]))


def interpolate(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = (),
                date: str = "date") -> DataFrame:
    """Fill every column in ``cols`` by linear interpolation, in one window pass."""
    filled = {c: interpolated(c, keys, date) for c in cols}
    return df.withColumns(filled)


def _points(col: str, date: str) -> str:
    return f"CASE WHEN `{col}` IS NOT NULL THEN named_struct('t', `{date}`, 'v', `{col}`) END"


def filled_days(daily: DataFrame, cols: Sequence[str], keys: Sequence[str] = (), carried: int = 0,
                date: str = "date", since: Column | None = None) -> DataFrame:
    """(keys, date, cols): :func:`interpolate` over :func:`fill_calendar`, without
    joining a calendar: each row is spread over the days up to the next one.
    The last row is repeated for ``carried`` more days. Days before ``since`` are
    left out, but for those of the last row."""
    w = _ordered(keys, date)
    upto = F.date_sub(F.lead(date).over(w), 1)
    around = {"_upto": F.coalesce(upto, F.date_add(date, carried)),
              "_from": F.col(date) if since is None else F.when(upto.isNull(), F.col(date)).otherwise(F.greatest(date, since))}
    for c in cols:
        around[f"_before_{c}"] = F.last(F.expr(_points(c, date)), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
        around[f"_after_{c}"] = F.expr(f"lead({_points(c, date)}, 1) IGNORE NULLS").over(w)
    days = daily.withColumns(around).where("_from <= _upto").select("*", F.explode(F.sequence("_from", "_upto")).alias("_day"))
    own = F.col("_day") == F.col(date)
    return days.select(*keys, F.col("_day").alias(date), *(
        F.when(own & F.col(c).isNotNull(), F.col(c)).otherwise(_between(F.col(f"_before_{c}"), F.col(f"_after_{c}"), F.col("_day"))).alias(c)
        for c in cols))


def observations_with_next(daily: DataFrame, col: str, keys: Sequence[str] = (), date: str = "date") -> DataFrame:
    """(keys, date, col, _next, _end): the days with a value, each with the next
    such day of its series and its value (fields t and v; null on the last one),
    and with the last day of the series, which may lack a value."""
    w = _ordered(keys, date)
    return daily.select(
        *keys, date, col, F.expr(f"lead({_points(col, date)}, 1) IGNORE NULLS").over(w).alias("_next"),
        F.max(date).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_end")).where(F.col(col).isNotNull())


def spread(points: DataFrame, col: str, first: Column, end: Column, last: Column | None = None, date: str = "date") -> DataFrame:
    """Spread the rows of :func:`observations_with_next` over the days up to the
    next one, interpolated like :func:`interpolated`.

    The last value is repeated up to the end of its series or to ``end``, if that
    is later. Days before ``first`` or after ``last`` are left out.
    """
    begin = F.greatest(date, first)
    stop = F.coalesce(F.date_sub("_next.t", 1), F.greatest("_end", end))
    stop = stop if last is None else F.least(stop, last)
    days = points.withColumns({"_begin": begin, "_stop": stop}).where("_begin <= _stop").select(
        "*", F.explode(F.sequence("_begin", "_stop")).alias("_day"))
    known = F.struct(F.col(date).alias("t"), F.col(col).alias("v"))
    value = F.when(F.col("_day") == F.col(date), F.col(col)).otherwise(_between(known, F.col("_next"), F.col("_day")))
    return days.withColumns({col: value, date: F.col("_day")}).drop("_begin", "_stop", "_day", "_next", "_end")


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove rows with a missing value in any of ``cols``."""
    return df.dropna(how="any", subset=list(cols))


def daily_filled(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = (),
                 time: str = "date") -> DataFrame:
    """Daily maximum per series, calendar-filled and linearly interpolated.

    One row per series and day from its first to its last day with data.
    """
    daily = resample_max(df, cols, keys, time)
    filled = fill_calendar(daily, keys)
    return interpolate(filled, cols, keys).select(*keys, "date", *cols)
