"""The Spark jobs against the reference SQL, run in DuckDB on the same files."""

import math
import os

import duckdb
import pytest

from seriesflow.jobs import audit, backtest, forecast, ingest, reference_sql

JOBS = {
    "read_exchange_rates": ingest.read_exchange_rates,
    "read_crude_quotes": ingest.read_crude_quotes,
    "duplicate_record_report": audit.duplicate_record_report,
    "orphan_pump_records": ingest.orphan_pump_records,
    "holdout_dates": forecast.holdout_dates,
    "parse_period_dates": ingest.parse_period_dates,
    "quarantine_bad_period_labels": ingest.quarantine_bad_period_labels,
    "daily_max_resample": forecast.daily_max_resample,
    "late_publication_report": audit.late_publication_report,
    "revision_report": audit.revision_report,
    "quote_date_format_audit": audit.quote_date_format_audit,
    "quote_value_audit": audit.quote_value_audit,
    "outlets_without_covariates": audit.outlets_without_covariates,
    "series_coverage_report": audit.series_coverage_report,
    "dedupe_redelivered_records": ingest.dedupe_redelivered_records,
    "published_price_history": backtest.published_price_history,
    "correct_shifted_prices": audit.correct_shifted_prices,
}


def normal(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def rows_of(records):
    return sorted((tuple(normal(v) for v in r) for r in records), key=repr)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_job_matches_sql(spark, data_root, name, scale):
    folder = os.path.join(data_root, scale)
    con = duckdb.connect()
    for table in ("pump_prices", "outlets", "crude_quotes", "fx_rates"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    want = con.execute(getattr(reference_sql, name.upper())).fetchall()
    got = JOBS[name](spark, folder).collect()
    assert rows_of(got) == rows_of(want)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_estimates_stay_near_the_exact_values(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    prices = forecast.daily_max_resample(spark, folder).toPandas()
    exact = prices.groupby("date").outlet_id.nunique()
    got = {r.date: r.outlets for r in audit.approx_reporting_outlets_per_day(spark, folder).collect()}
    assert got.keys() == set(exact.index) and all(abs(got[d] - n) <= 0.05 * n for d, n in exact.items())
    known = prices.dropna().groupby("date").Eu95.apply(lambda v: sorted(v))
    for r in audit.approx_daily_price_quantiles(spark, folder).collect():
        values = known.pop(r.date)
        assert r.n == len(values)
        for q, value in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            ranks = [k for k, v in enumerate(values, 1) if v == value]
            assert min(abs(k - math.ceil(q * r.n)) for k in ranks) <= 0.01 * r.n + 1
    assert known.empty
