"""Ingest jobs: typed quote exports, cleaned records, snapshots, metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.text import strip_string_columns as strip_columns
from seriesflow.jobs.context import JobContext
from seriesflow.operators import records as rec
from seriesflow.plans import dataset as ds
from seriesflow.sources import pages, schemas, store
from seriesflow.sources.raw import REQUIRED, read_table, type_crude_quotes, type_exchange_rates, unreadable_quote_rows


def _ctx(spark: SparkSession, data_dir: str) -> JobContext:
    return JobContext(spark, data_dir)


def read_crude_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed crude quotes; rows with an unreadable date go to quarantine."""
    ctx = _ctx(spark, data_dir)
    store.write_table(unreadable_quote_rows(ctx.crude_raw()), ctx.path("quarantine", "crude_quotes"))
    return ctx.crude()


def read_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed exchange rates; rows with an unreadable date go to quarantine."""
    ctx = _ctx(spark, data_dir)
    store.write_table(unreadable_quote_rows(ctx.fx_raw()), ctx.path("quarantine", "fx_rates"))
    return ctx.rates()


def import_quote_exports(spark: SparkSession, crude: str, rates: str, quarantine: str) -> DataFrame:
    """(source, series, date, price) of landed quote exports, read by column name.

    ``crude`` and ``rates`` are headed comma-separated files or folders of
    them. Rows whose date cannot be read go to tables under ``quarantine``.
    """
    raw = {name: read_table(spark, path, schemas.RAW_SCHEMAS[name], "csv", REQUIRED[name])
           for name, path in (("crude_quotes", crude), ("fx_rates", rates))}
    for name, rows in raw.items():
        store.write_table(unreadable_quote_rows(rows), f"{quarantine}/{name}")
    quotes = type_crude_quotes(raw["crude_quotes"]).select(
        F.lit("crude_quotes").alias("source"), F.col("grade").alias("series"), "date", "price")
    return quotes.union(type_exchange_rates(raw["fx_rates"]).select(F.lit("fx_rates"), "currency", "date", "rate"))


def import_statistics_pages(spark: SparkSession, landed: str, out_dir: str) -> DataFrame:
    """All statistics records that landed as pages under ``landed`` so far. Only
    pages that no earlier run with the same ``out_dir`` took in are read."""
    table = f"{out_dir.rstrip('/')}/records"
    pages.import_pages(spark, landed, schemas.PUMP_PRICES, table, f"{out_dir.rstrip('/')}/checkpoint")
    return pages.imported_records(spark, table, schemas.PUMP_PRICES)


def clean_pump_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated Euro 95 observations per outlet; bad labels go to quarantine."""
    ctx = _ctx(spark, data_dir)
    store.write_table(rec.quarantine_bad_labels(ctx.pump()), ctx.path("quarantine", "period_labels"))
    return rec.clean_pump_records(ctx.pump())


def quarantine_bad_period_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose period label is missing or unreadable, for repair."""
    return rec.quarantine_bad_labels(_ctx(spark, data_dir).pump())


def strip_string_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outlet catalogue with surrounding white space removed from strings."""
    return strip_columns(_ctx(spark, data_dir).outlets())


def translate_period_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period labels with Dutch weekday and month names in English."""
    return rec.translate_labels(_ctx(spark, data_dir).pump())


def parse_period_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day named by every record's period label, null when invalid."""
    return rec.parse_label_dates(_ctx(spark, data_dir).pump())


def convert_crude_to_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crude quotes converted into each outlet currency on common trading days."""
    ctx = _ctx(spark, data_dir)
    return ds.convert_quotes(ctx.crude(), ctx.rates(), ds.covariate_pairs(ctx.outlets()))


def dedupe_redelivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records without the copies of redelivered pages, stored and read back."""
    ctx = _ctx(spark, data_dir)
    return ctx.stored(rec.distinct_records(ctx.pump()), "records_deduplicated")


def orphan_pump_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlets that have records but no catalogue entry, with counts and times."""
    ctx = _ctx(spark, data_dir)
    known = ctx.outlets().select("outlet_id")
    return (ctx.pump().select("outlet_id", "published_at")
            .join(known, "outlet_id", "left_anti")
            .groupBy("outlet_id")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.min("published_at").alias("first_published"),
                 F.max("published_at").alias("last_published")))


def snapshot_records(ctx: JobContext, cache: bool = True) -> DataFrame:
    """The stripped statistics records, landed once per state of the input files
    and reused until these change. Without ``cache`` they are landed anew."""
    state = store.fingerprint(ctx.spark, ctx.raw.pump_prices)
    return store.cached_table(ctx.spark, ctx.path("snapshots", "pump_prices", state), ctx.stripped_pump, cache)


def statistics_snapshot(spark: SparkSession, data_dir: str, cache: bool = True) -> DataFrame:
    """Land the stripped records once; later runs reuse the snapshot."""
    return snapshot_records(_ctx(spark, data_dir), cache)


def load_column_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column metadata with stripped strings, stored beside the snapshot."""
    ctx = _ctx(spark, data_dir)
    return ctx.stored(strip_columns(ctx.properties()), "snapshots", "data_properties")
