"""Jobs that keep the per-outlet, per-day observation tables current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.jobs import backtest
from seriesflow.jobs.context import JobContext
from seriesflow.sources import store
from seriesflow.streaming import observations as obs


def _ctx(spark: SparkSession, data_dir: str) -> JobContext:
    return JobContext(spark, data_dir)


def stream_daily_max_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the records into the daily-maximum table, resuming from its checkpoint."""
    ctx = _ctx(spark, data_dir)
    base = ctx.path("streams", "daily_max")
    table = f"{base}/batches"
    obs.stream_daily_max(spark, ctx.raw.pump_prices, table, f"{base}/aside", f"{base}/checkpoint")
    return obs.read_daily_max(spark, table)


def stream_latest_revision_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the records into the latest-revision table, resuming from its checkpoint."""
    ctx = _ctx(spark, data_dir)
    base = ctx.path("streams", "latest_revision")
    table = f"{base}/batches"
    obs.stream_latest_revision(spark, ctx.raw.pump_prices, table, f"{base}/aside",
                               f"{base}/checkpoint")
    return obs.read_latest(spark, table)


def upsert_daily_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed records into the stored observations table."""
    ctx = _ctx(spark, data_dir)
    base = ctx.path("observations")
    # A batch is named by the state of the input, which is merged only once.
    delivery = store.fingerprint(spark, ctx.raw.pump_prices)
    if store.is_complete(spark, f"{base}/batches/batch={delivery}"):
        return obs.read_latest(spark, f"{base}/batches")
    return obs.upsert_records(spark, ctx.pump(), f"{base}/batches", f"{base}/aside", delivery)


def stream_forecast_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the records against the weekly forecasts, and return the errors of
    each run and outlet so far. The forecasts are made once and then kept."""
    ctx = _ctx(spark, data_dir)
    base = ctx.path("streams", "forecast_errors")
    forecasts = store.cached_table(spark, f"{base}/forecasts", lambda: backtest.weekly_forecasts(ctx))
    obs.stream_forecast_errors(spark, ctx.raw.pump_prices, F.broadcast(forecasts) if forecasts.count() <= 1_000_000 else forecasts,
                               f"{base}/batches", f"{base}/aside", f"{base}/checkpoint")
    return obs.read_forecast_errors(spark, f"{base}/batches")
