import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seriesflow.functions import (
    holdout_bounds,
    holdout_bounds_py,
    period_label_date,
    quote_date,
    round_half_even,
    strip_whitespace,
    translate_period_label,
)
from seriesflow.functions.dates import with_label_date
from seriesflow.jobs import forecast
from seriesflow.jobs.context import JobContext
from seriesflow.operators.records import clean_pump_records


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_strip_unicode_whitespace(spark):
    values = [" a\t", None, "  b c　", "  \t ", "x"]
    assert one_col(spark, values, strip_whitespace) == ["a", None, "b c", "", "x"]


def test_period_labels(spark):
    values = [
        "2023 zondag 1 januari",
        "2023 maandag 1 januari",      # weekday contradicts the date: still valid
        "  2024 dinsdag 29 februari ",
        "\t2022 vrijdag 30 december",
        "2023 dinsdag 31 februari",    # no such day
        "2023 Zondag 1 januari",       # upper case
        "2023  zondag 1 januari",      # two spaces
        "2021 week 14", "n.v.t.", "", None,
    ]
    assert one_col(spark, values, period_label_date) == [
        dt.date(2023, 1, 1), dt.date(2023, 1, 1), dt.date(2024, 2, 29), dt.date(2022, 12, 30),
        None, None, None, None, None, None, None,
    ]


def test_translate_labels(spark):
    values = ["  2023 zondag 1 januari ", "2024 maandag 5 mei", None]
    assert one_col(spark, values, translate_period_label) == [
        "2023 Sunday 1 January", "2024 Monday 5 May", None]


def test_quote_dates(spark):
    values = ["06/28/2024", " 05/25/2015 ", "2014-01-21", "02/30/2023", "6/1/2024", None, "-"]
    assert one_col(spark, values, quote_date) == [
        dt.date(2024, 6, 28), dt.date(2015, 5, 25), dt.date(2014, 1, 21), None, None, None, None]


def test_rounding_fixtures(spark):
    values = [2.675, 0.125, 0.375, 1.005, 2.665, 0.285, 88 / 1.1, 90 / 1.08, 91.5 / 1.07, None,
              float("nan")]
    got = one_col(spark, values, lambda c: round_half_even(c, 2), "double")
    assert got[:9] == [2.67, 0.12, 0.38, 1.0, 2.67, 0.28, 80.0, 83.33, 85.51]
    assert got[9] is None and math.isnan(got[10])


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False),
    st.integers(min_value=-10**7, max_value=10**7).map(lambda i: i / 1000 + 0.0005),
    st.integers(min_value=-10**6, max_value=10**6).map(lambda i: i / 200)), min_size=1, max_size=40))
def test_rounding_matches_python(spark, xs):
    for digits in (2, 3):
        got = one_col(spark, xs, lambda c: round_half_even(c, digits), "double")
        assert got == [round(x, digits) for x in xs]


def test_holdout_fixtures(spark):
    cases = {
        dt.date(2023, 9, 17): (dt.date(2023, 8, 21), dt.date(2023, 8, 20), dt.date(2023, 8, 28), dt.date(2023, 9, 10)),
        dt.date(2023, 9, 23): (dt.date(2023, 8, 21), dt.date(2023, 8, 20), dt.date(2023, 8, 28), dt.date(2023, 9, 10)),
        dt.date(2023, 9, 24): (dt.date(2023, 8, 28), dt.date(2023, 8, 27), dt.date(2023, 9, 4), dt.date(2023, 9, 17)),
    }
    df = spark.createDataFrame([(d,) for d in cases], "as_of date")
    b = holdout_bounds(F.col("as_of"))
    rows = df.select("as_of", *[b[k] for k in ("begin", "train_end", "test_start", "test_end")]).collect()
    for r in rows:
        assert tuple(r[1:]) == cases[r[0]]
        py = holdout_bounds_py(r[0])
        assert (py["begin"], py["train_end"], py["test_start"], py["test_end"]) == cases[r[0]]


def test_a_label_is_parsed_once(spark):
    records = spark.createDataFrame([(1, "2023 zondag 1 januari", 1.5, "x", None)],
                                    "outlet_id long, Perioden string, BenzineEuro95_1 double, status string, published_at timestamp_ntz")
    plan = clean_pump_records(records)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("RLIKE") == 1


def test_a_job_reads_its_labels_once(spark, scratch):
    records = spark.createDataFrame([(1, 7, "2023 zondag 1 januari", 1.5), (2, 7, "2023 zondag 31 februari", 1.6), (3, 7, None, 1.7)],
                                    "ID long, outlet_id long, Perioden string, BenzineEuro95_1 double")
    ctx = JobContext(spark, scratch, scratch + "/out", records=records)
    first = forecast.stored_observations(ctx)
    assert [tuple(r) for r in first.collect()] == [(7, dt.date(2023, 1, 1), 1.5)]
    assert forecast.stored_observations(ctx).inputFiles() == first.inputFiles()
    aside = spark.read.parquet(scratch + "/out/quarantine/period_labels").collect()
    assert sorted((r.ID, r.reason) for r in aside) == [(2, "unparseable"), (3, "null")]


def test_padded_and_plain_labels_name_the_same_day(spark):
    labels = ["2023 zondag 1 januari", "  2023 zondag 1 januari\n", "2023 zondag 1 januari\n", "2023 zondag 31 februari", " ", None]
    days = [r.date for r in with_label_date(spark.createDataFrame([(x,) for x in labels], "Perioden string").coalesce(1)).collect()]
    assert days == [dt.date(2023, 1, 1)] * 3 + [None] * 3
