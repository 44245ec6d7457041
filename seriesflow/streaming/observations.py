"""Continuous ingest of pump-price records with Structured Streaming.

Records are read as a file stream with a declared schema. Every micro-batch is
reduced to one row per outlet and day and written as a partition of its own;
records whose period label is null or invalid go to a quarantine table in the
same way. The current rows are the largest price, or the latest publication, of
all batches, and are taken when the table is read.

So a batch costs what its own records cost, a record is never dropped for
arriving late, and there is no state to keep. A batch that is repeated after a
stop replaces its partition, and progress resumes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.dates import with_label_date
from seriesflow.functions.numeric import nan_to_null
from seriesflow.operators.records import quarantine_bad_labels
from seriesflow.sources import schemas, store

KEY = ["outlet_id", "date"]
DAILY_MAX = "outlet_id long, date date, Eu95 double"
LATEST = "outlet_id long, date date, Eu95 double, status string, published_at timestamp_ntz, ID long"
ERRORS = "as_of date, outlet_id long, ID long, error double, published_at timestamp_ntz"


def read_record_stream(spark: SparkSession, folder: str, pattern: str = "*",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Record files landing in ``folder`` (names matching ``pattern``) as a
    stream, with the declared schema. ``folder`` may also be a single file."""
    if not store.is_folder(spark, folder):  # file streams watch folders only
        folder, _, pattern = folder.rpartition("/")
    reader = spark.readStream.schema(schemas.PUMP_PRICES).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def labelled(records: DataFrame) -> DataFrame:
    """Records with their label day (null when the label is null or invalid)."""
    return with_label_date(records)


# --- what counts per outlet and day -----------------------------------------

def daily_max(rows: DataFrame) -> DataFrame:
    """Per key, the largest price."""
    return rows.groupBy(*KEY).agg(F.max("Eu95").alias("Eu95"))


def latest_per_key(rows: DataFrame) -> DataFrame:
    """Per key, the record with the greatest (published_at, ID)."""
    best = F.max(F.struct("published_at", "ID", "Eu95", "status")).alias("best")
    return (rows.groupBy(*KEY).agg(best)
            .select(*KEY, "best.Eu95", "best.status", "best.published_at", "best.ID"))


def read_daily_max(spark: SparkSession, table: str) -> DataFrame:
    """Each outlet's largest price per day, over all batches so far."""
    return daily_max(store.read_batches(spark, table, DAILY_MAX))


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    """The latest published record per outlet and day, over all batches so far."""
    return latest_per_key(store.read_batches(spark, table, LATEST))


def _add(records: DataFrame, reduce: Callable[[DataFrame], DataFrame], table: str, quarantine: str, batch: str | int) -> None:
    dated = labelled(records).where(F.col("date").isNotNull()).withColumn("Eu95", nan_to_null("BenzineEuro95_1"))
    store.write_batch(quarantine_bad_labels(records), quarantine, batch)
    store.write_batch(reduce(dated), table, batch)


# --- jobs -------------------------------------------------------------------

def _stream(spark: SparkSession, source: str, reduce: Callable[[DataFrame], DataFrame], table: str, quarantine: str,
            checkpoint: str, until_done: bool, pattern: str):
    def add(batch: DataFrame, batch_id: int) -> None:
        _add(batch, reduce, table, quarantine, batch_id)

    query = (read_record_stream(spark, source, pattern).writeStream.foreachBatch(add)
             .option("checkpointLocation", checkpoint).start())
    if not until_done:
        return query
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def stream_daily_max(spark: SparkSession, source: str, table: str, quarantine: str,
                     checkpoint: str, until_done: bool = True, pattern: str = "*"):
    """Keep each outlet's daily maximum price current from a record stream.

    Returns the started query, or runs it until the available input is
    processed and stops it when ``until_done`` is set.
    """
    return _stream(spark, source, daily_max, table, quarantine, checkpoint, until_done, pattern)


def stream_latest_revision(spark: SparkSession, source: str, table: str, quarantine: str,
                           checkpoint: str, until_done: bool = True, pattern: str = "*"):
    """Keep the latest published record per outlet and day from a record stream."""
    return _stream(spark, source, latest_per_key, table, quarantine, checkpoint, until_done, pattern)


def stream_forecast_errors(spark: SparkSession, source: str, forecasts: DataFrame, table: str, quarantine: str,
                           checkpoint: str, until_done: bool = True, pattern: str = "*"):
    """Compare each price of a record stream with its ``forecasts`` (as_of,
    outlet_id, date, prediction)."""
    def compare(dated: DataFrame) -> DataFrame:
        priced = dated.where("Eu95 is not null").dropDuplicates(["ID"])
        return priced.join(forecasts, KEY).select(
            "as_of", "outlet_id", "ID", F.abs(F.col("Eu95") - F.col("prediction")).alias("error"), "published_at")

    return _stream(spark, source, compare, table, quarantine, checkpoint, until_done, pattern)


def read_forecast_errors(spark: SparkSession, table: str, noise: float = 1e-9) -> DataFrame:
    """(as_of, outlet_id, n, mae, worst, last_published) over all batches so far.
    A record that came in several batches counts once."""
    rows = store.read_batches(spark, table, ERRORS).dropDuplicates(["as_of", "outlet_id", "ID"])
    found = rows.groupBy("as_of", "outlet_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("error").alias("mae"), F.max("error").alias("worst"), F.max("published_at").alias("last_published"))
    return found.withColumns({c: F.when(F.col(c) < noise, 0.0).otherwise(F.col(c)) for c in ("mae", "worst")})


def upsert_records(spark: SparkSession, records: DataFrame, table: str, quarantine: str, batch: str) -> DataFrame:
    """Merge landed records into the observations table as batch ``batch``.

    Same rules as :func:`stream_latest_revision`. A batch merged again replaces
    itself, and records that came before in another batch change nothing.
    """
    _add(records, latest_per_key, table, quarantine, batch)
    return read_latest(spark, table)
