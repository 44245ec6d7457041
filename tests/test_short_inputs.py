"""Jobs over inputs that end early, land in parts or come as CSV exports."""

import glob
import os
import shutil

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from seriesflow.jobs import forecast, streams
from seriesflow.jobs.context import JobContext
from seriesflow.plans import dataset as ds
from seriesflow.plans.settings import PRODUCTION
from seriesflow.sources import schemas, store
from seriesflow.sources.raw import read_table


def _copy(data_root, scratch, *without):
    source, folder = os.path.join(data_root, "sf0.001"), os.path.join(scratch, "data")
    os.makedirs(folder)
    for name in ("pump_prices", "outlets", "crude_quotes", "fx_rates", "data_properties"):
        if name not in without:
            shutil.copy(f"{source}/{name}.parquet", folder)
    return source, folder


def test_outlets_stay_when_their_quotes_ended_early(spark, data_root, scratch):
    source, folder = _copy(data_root, scratch, "crude_quotes", "fx_rates")
    for name in ("crude_quotes", "fx_rates"):
        rows = spark.read.parquet(f"{source}/{name}.parquet")
        rows.where(~F.col("Date").rlike("20(19|2[0-9])")).write.parquet(f"{folder}/{name}.parquet")
    ctx = JobContext(spark, folder, scratch + "/out")
    bounded = forecast.build_dataset(ctx)
    whole = ds.split_dataset(forecast.features_table(ctx), forecast.KEYS, forecast.AS_OF, PRODUCTION)
    key = ["outlet_id", "date", "split"]
    assert bounded.count() == whole.count() > 0
    assert bounded.select(key).exceptAll(whole.select(key)).count() == 0


def test_stream_reads_a_table_of_part_files(spark, data_root, scratch):
    source, folder = _copy(data_root, scratch, "pump_prices")
    table = pq.read_table(f"{source}/pump_prices.parquet")
    os.makedirs(f"{folder}/pump_prices.parquet")
    for part in range(2):
        pq.write_table(table.slice(part * len(table) // 2, len(table) // 2 + 1), f"{folder}/pump_prices.parquet/part-{part}.parquet")
    parts = streams.stream_daily_max_ingest(spark, folder)
    _, single = _copy(data_root, scratch + "/single")
    whole = streams.stream_daily_max_ingest(spark, single)
    assert parts.count() == whole.count() > 0
    assert parts.exceptAll(whole).count() == 0


def test_stored_model_scores_on_an_empty_store_and_frames_stay_readable(spark, data_root, scratch):
    _, folder = _copy(data_root, scratch)
    earlier = forecast.prepare_forecast_dataset(spark, folder)
    rows = earlier.count()
    scored = forecast.score_with_registered_model(spark, folder)
    assert scored.count() > 0
    assert earlier.count() == rows


def test_run_id_of_digits_stays_text(spark, scratch):
    metrics = spark.createDataFrame([(1, 0.5, 0.3, 0.9)], "outlet_id long, mae double, mse double, r2 double")
    store.log_metrics(metrics, scratch + "/metrics", "weekly", "00240630", ["outlet_id"])
    assert {r.run_id for r in store.read_run(spark, scratch + "/metrics", "00240630").collect()} == {"00240630"}


def test_csv_columns_go_by_name(spark, scratch):
    with open(scratch + "/crude.csv", "w") as file:  # made up for the test
        file.write("Date,Price,grade\n01/02/2023,81.5,CR00-001\n01/03/2023,-,CR00-001\n")
    rows = read_table(spark, scratch + "/crude.csv", schemas.CRUDE_QUOTES, "csv").collect()
    assert [(r.grade, r.Date, r.Price, r.High) for r in rows] == [
        ("CR00-001", "01/02/2023", 81.5, None), ("CR00-001", "01/03/2023", None, None)]
    assert not glob.glob(scratch + "/*.parquet")
