"""Data-quality and monitoring reports over the raw inputs.

All of them are single aggregates (map-side combine, then one shuffle on
the report key), so a hot outlet or a heavily repeated record costs
partial sums rather than a skewed task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesflow.functions.dates import is_iso_date, is_us_date, quote_date
from seriesflow.functions.text import strip_whitespace
from seriesflow.jobs import forecast as fj
from seriesflow.jobs.context import JobContext
from seriesflow.operators import profile
from seriesflow.operators.drift import distribution_drift
from seriesflow.operators.lead_time import lead_correlations
from seriesflow.operators.outliers import correct_shifted
from seriesflow.operators.records import clean_pump_records, dated_records
from seriesflow.plans import dataset as ds
from seriesflow.plans.settings import PRODUCTION
from seriesflow.sources import store


def _ctx(spark: SparkSession, data_dir: str) -> JobContext:
    return JobContext(spark, data_dir)


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def series_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span, observed days and longest gap of each outlet's reported prices."""
    ctx = _ctx(spark, data_dir)
    daily = ds.target_daily(clean_pump_records(ctx.pump()), "Eu95").where(F.col("Eu95").isNotNull())
    w = Window.partitionBy("outlet_id").orderBy("date")
    gaps = daily.select("outlet_id", "date",
                        (F.datediff(F.lead("date").over(w), F.col("date")) - 1).alias("gap"))
    return (gaps.groupBy("outlet_id")
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 F.count(F.lit(1)).cast("int").alias("observed_days"),
                 F.coalesce(F.max("gap"), F.lit(0)).cast("int").alias("longest_gap"))
            .select("outlet_id", "first_date", "last_date",
                    (F.datediff("last_date", "first_date") + 1).cast("int").alias("calendar_days"),
                    "observed_days", "longest_gap"))


def late_publication_report(spark: SparkSession, data_dir: str, usual_delay_days: int = 7) -> DataFrame:
    """Per outlet and month: records, late records (over a week) and the longest delay."""
    obs = clean_pump_records(_ctx(spark, data_dir).pump())
    delay = F.datediff(F.to_date("published_at"), F.col("date"))
    return (obs.select("outlet_id", F.trunc("date", "month").alias("month"), delay.alias("delay"))
            .groupBy("outlet_id", "month")
            .agg(F.count(F.lit(1)).alias("records"),
                 _count_if(F.col("delay") > usual_delay_days).alias("late"),
                 F.max("delay").cast("int").alias("max_delay")))


def duplicate_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record numbers that occur more than once, with their number of copies."""
    return (_ctx(spark, data_dir).pump().groupBy("ID").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlet days published with differing prices: range and latest value."""
    obs = clean_pump_records(_ctx(spark, data_dir).pump())
    present = F.col("Eu95").isNotNull()
    latest_key = F.when(present, F.struct("published_at", "Eu95"))
    return (obs.groupBy("outlet_id", "date")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.countDistinct("Eu95").alias("values"),
                 F.min("Eu95").alias("low"), F.max("Eu95").alias("high"),
                 F.max_by("Eu95", latest_key).alias("latest"))
            .where(F.col("values") >= 2))


def outlets_without_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlets for which no converted covariate exists, with the first reason."""
    ctx = _ctx(spark, data_dir)
    outlets = ctx.outlets().select("outlet_id", "grade", "currency")
    crude, rates = ctx.crude(), ctx.rates()
    grades = crude.select("grade").distinct().withColumn("has_quotes", F.lit(True))
    currencies = rates.select("currency").distinct().withColumn("has_rates", F.lit(True))
    converted = (ds.convert_quotes(crude, rates, ds.covariate_pairs(ctx.outlets()))
                 .select(*ds.PAIR).distinct().withColumn("has_pair", F.lit(True)))
    flagged = (outlets.join(grades, "grade", "left").join(currencies, "currency", "left")
                      .join(converted, ds.PAIR, "left"))
    reason = (F.when(F.col("grade").isNull(), F.lit("no grade"))
               .when(F.col("has_quotes").isNull(), F.lit("no quotes"))
               .when(F.col("has_rates").isNull(), F.lit("no rates"))
               .otherwise(F.lit("no common dates")))
    return flagged.where(F.col("has_pair").isNull()).select("outlet_id", reason.alias("reason"))


def _sources(ctx: JobContext) -> list[tuple[str, str, DataFrame]]:
    return [("crude_quotes", "grade", ctx.crude_raw()), ("fx_rates", "currency", ctx.fx_raw())]


def _tagged(ctx: JobContext) -> DataFrame:
    parts = [raw.select(F.lit(source).alias("source"), F.col(key).alias("series"), "Date", "Price")
             for source, key, raw in _sources(ctx)]
    return parts[0].unionByName(parts[1])


def quote_date_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the dates of the quote exports are written, per grade and currency."""
    rows = _tagged(_ctx(spark, data_dir))
    d = F.col("Date")
    us = F.coalesce(is_us_date(d), F.lit(False))
    iso = F.coalesce(is_iso_date(d), F.lit(False))
    stripped = strip_whitespace(d)
    padded = ~us & ~iso & F.coalesce(is_us_date(stripped) | is_iso_date(stripped), F.lit(False))
    return (rows.groupBy("source", "series")
            .agg(F.count(F.lit(1)).alias("rows"), _count_if(us).alias("us_dates"),
                 _count_if(iso).alias("iso_dates"), _count_if(padded).alias("padded"),
                 _count_if(~us & ~iso & ~padded).alias("unreadable")))


def quote_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, NaN and zero prices, repeated rows and repeated dates per series."""
    ctx = _ctx(spark, data_dir)
    rows = _tagged(ctx)
    keys = ["source", "series"]
    p = F.col("Price")
    values = rows.groupBy(*keys).agg(
        _count_if(p.isNull()).alias("null_prices"),
        _count_if(F.isnan(p)).alias("nan_prices"),
        _count_if(p == 0).alias("zero_prices"))
    # Grouping on every column treats null as equal to null and NaN as
    # equal to NaN, as a whole-row comparison should.
    copies = None
    for source, key, raw in _sources(ctx):
        part = (raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("k"))
                   .groupBy(F.lit(source).alias("source"), F.col(key).alias("series"))
                   .agg(F.sum(F.col("k") - 1).alias("extra_copies")))
        copies = part if copies is None else copies.unionByName(part)
    dated = rows.select(*keys, quote_date("Date").alias("date")).where(F.col("date").isNotNull())
    repeated = (dated.groupBy(*keys, "date").agg(F.count(F.lit(1)).alias("k"))
                .groupBy(*keys).agg(_count_if(F.col("k") > 1).alias("repeated_dates")))
    return (values.join(copies, keys).join(repeated, keys, "left")
            .select(*keys, "null_prices", "nan_prices", "zero_prices",
                    F.col("extra_copies").cast("bigint"),
                    F.coalesce("repeated_dates", F.lit(0)).cast("bigint").alias("repeated_dates")))


def approx_reporting_outlets_per_day(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct reporting outlets per day (HyperLogLog++)."""
    obs = clean_pump_records(_ctx(spark, data_dir).pump())
    return obs.groupBy("date").agg(F.approx_count_distinct("outlet_id", rsd).alias("outlets"))


def approx_daily_price_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of outlet prices per day."""
    daily = ds.target_daily(clean_pump_records(_ctx(spark, data_dir).pump()), "Eu95")
    q = F.percentile_approx("Eu95", [0.1, 0.5, 0.9], accuracy)
    return (daily.where(F.col("Eu95").isNotNull()).groupBy("date")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("date", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90")))


def correct_shifted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose price has a shifted decimal point, with the usual level and
    the corrected price. All dated observations are stored with it in place."""
    ctx = _ctx(spark, data_dir)
    checked = ctx.stored(correct_shifted(dated_records(ctx.pump()), "Eu95"), "checked_prices")
    in_place = checked.withColumn("Eu95", F.coalesce("corrected", "Eu95")).drop("level", "corrected")
    ctx.stored(in_place, "corrected_observations")
    return checked.where("corrected is not null").select("ID", "outlet_id", "date", "Eu95", "level", "corrected")


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance between the test days' inputs and target and those of the
    training days, per outlet and column."""
    ctx = _ctx(spark, data_dir)
    split = store.read_splits(spark, fj.store_dataset(ctx))
    return distribution_drift(split, PRODUCTION.dataset_columns, F.col("split") == "test", fj.KEYS)


def crude_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each outlet's price changes with earlier crude changes, at
    lags of 0 to 28 days."""
    smooth = fj.rolling_mean_7d(spark, data_dir)
    return lead_correlations(smooth, "Oil_smoothed", "Eu95_smoothed", fj.KEYS, lags=28, step=7)


def profile_statistics_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness, level and distinct values of the records, per publication
    month and column, merged from stored summaries."""
    ctx = _ctx(spark, data_dir)
    records = ctx.pump()
    month = F.trunc(F.col("published_at").cast("date"), "month")
    summaries = profile.summarise(records.withColumn("month", month), ["month"], records.columns,
                                  ["BenzineEuro95_1", "Diesel_2", "Lpg_3"])
    return profile.merge(ctx.stored(summaries, "record_profiles"), ["month"])


def trace_statistics_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each record ends in a weekly run: the stage at which it drops out,
    or whether the model is trained or tested on its day."""
    ctx, day = _ctx(spark, data_dir), ["outlet_id", "date"]
    records = fj.stored_records(ctx, numbered=True).select("ID", *day, F.col(PRODUCTION.target).alias("price")).distinct()
    known = ctx.outlets().select("outlet_id", F.lit(True).alias("known"))
    records = records.withColumn("highest", F.max("price").over(Window.partitionBy(*day)))
    complete = fj.complete(ctx, records=fj.stored_observations(ctx)).select(*day, F.lit(True).alias("complete"))
    split = store.read_splits(spark, fj.store_dataset(ctx)).select(*day, "split")
    stage = (F.when(F.col("date").isNull(), "bad label").when(F.col("known").isNull(), "unknown outlet")
             .when(F.col("price").isNull(), "no price").when(F.col("price") < F.col("highest"), "lower price")
             .when(F.col("complete").isNull(), "incomplete day").otherwise(F.coalesce("split", F.lit("outside"))))
    return (records.join(known, "outlet_id", "left").join(complete, day, "left").join(split, day, "left")
            .select("ID", *day, stage.alias("stage")))
