"""Operators on the statistics records (pump prices per outlet)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.functions.dates import with_label_date
from seriesflow.functions.numeric import nan_to_null
from seriesflow.functions.text import translate_period_label


def clean_pump_records(records: DataFrame, target_column: str = "BenzineEuro95_1",
                       target_name: str = "Eu95") -> DataFrame:
    """Dated target observations: (outlet_id, date, <target>, status, published_at).

    The Dutch period label is parsed to a day (weekday ignored); records
    whose label is null or invalid are left out (see
    :func:`quarantine_bad_labels`). NaN becomes null. Repeated rows and
    several records per outlet and day are all kept. No shuffle.
    """
    return (with_label_date(records.select("outlet_id", "Perioden", target_column, "status",
                                           "published_at"))
            .where(F.col("date").isNotNull())
            .select("outlet_id", "date", nan_to_null(target_column).alias(target_name),
                    "status", "published_at"))


def labelled_days(records: DataFrame, target_column: str, target_name: str, numbered: bool = False) -> DataFrame:
    """(outlet_id, date, <target>, ID, Perioden) of all records, each label read
    once. The label is kept only where it is missing or unreadable, which leaves
    ``date`` null, and so is the record number unless ``numbered``."""
    unread = F.col("date").isNull()
    return with_label_date(records.select("ID", "outlet_id", "Perioden", target_column)).select(
        "outlet_id", "date", nan_to_null(target_column).alias(target_name),
        F.when(unread | F.lit(numbered), F.col("ID")).alias("ID"), F.when(unread, F.col("Perioden")).alias("Perioden"))


def dated_records(records: DataFrame, target_column: str = "BenzineEuro95_1", target_name: str = "Eu95") -> DataFrame:
    """The observations of :func:`clean_pump_records` with their record number,
    each redelivered record once."""
    columns = ["ID", "outlet_id", "Perioden", target_column, "status", "published_at"]
    return (with_label_date(distinct_records(records.select(*columns))).where(F.col("date").isNotNull())
            .select("ID", "outlet_id", "date", nan_to_null(target_column).alias(target_name), "status", "published_at"))


def quarantine_bad_labels(records: DataFrame) -> DataFrame:
    """Records whose period label is missing or unreadable, with a reason."""
    return (with_label_date(records.select("ID", "outlet_id", "Perioden"), out="__date")
            .where(F.col("__date").isNull())
            .select("ID", "outlet_id", "Perioden",
                    F.when(F.col("Perioden").isNull(), F.lit("null"))
                     .otherwise(F.lit("unparseable")).alias("reason")))


def translate_labels(records: DataFrame) -> DataFrame:
    """(ID, outlet_id, label_en): the stripped label in English."""
    return records.select("ID", "outlet_id", translate_period_label("Perioden").alias("label_en"))


def parse_label_dates(records: DataFrame) -> DataFrame:
    """(ID, outlet_id, date): the labelled day, null when the label is invalid."""
    return with_label_date(records.select("ID", "outlet_id", "Perioden")).select("ID", "outlet_id", "date")


def distinct_records(records: DataFrame) -> DataFrame:
    """Drop rows delivered twice: identical in every column, null = null, NaN = NaN.

    Spark's distinct groups nulls together and normalises NaN, so this is
    one hash aggregate with map-side combine; hot keys are absorbed by the
    partial aggregation.
    """
    return records.distinct()
