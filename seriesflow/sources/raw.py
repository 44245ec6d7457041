"""Readers of the raw inputs with declared schemas.

Each reader takes a path and a format (Parquet by default, headed CSV, JSON
records or pages of records as they landed) and never infers a schema.
Quote exports are typed here: rows whose date cannot be read are split
off into a quarantine frame instead of failing the run.
"""

from __future__ import annotations

import os
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seriesflow.functions.dates import quote_date
from seriesflow.functions.numeric import nan_to_null
from seriesflow.sources import schemas
from seriesflow.sources.exports import read_exports
from seriesflow.sources.pages import read_pages


#: Columns without which an export cannot be used.
REQUIRED = {"crude_quotes": ("grade", "Date", "Price"), "fx_rates": ("currency", "Date", "Price")}


def read_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
               required: Collection[str] = ()) -> DataFrame:
    """Read ``path`` with ``schema``; ``fmt`` is parquet, csv (headed exports),
    json (a record per line) or pages (a list of records per file)."""
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        return read_exports(spark, path, schema, required)
    if fmt == "json":
        return reader.json(path)
    if fmt == "pages":
        return read_pages(spark, path, schema)
    raise ValueError(f"unsupported format {fmt!r}")


@dataclass(frozen=True)
class RawTables:
    """Locations of the raw inputs of one forecasting workload."""

    pump_prices: str
    outlets: str
    crude_quotes: str
    fx_rates: str
    data_properties: str
    fmt: str = "parquet"

    @classmethod
    def in_folder(cls, folder: str, fmt: str = "parquet") -> "RawTables":
        """The five inputs as ``<name>.<fmt>`` files or folders in one folder."""
        p = {name: os.path.join(folder, f"{name}.{fmt}") for name in schemas.RAW_SCHEMAS}
        return cls(fmt=fmt, **p)

    def pump(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.pump_prices, schemas.PUMP_PRICES, self.fmt)

    def outlet_catalogue(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.outlets, schemas.OUTLETS, self.fmt)

    def crude(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.crude_quotes, schemas.CRUDE_QUOTES, self.fmt, REQUIRED["crude_quotes"])

    def fx(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.fx_rates, schemas.FX_RATES, self.fmt, REQUIRED["fx_rates"])

    def properties(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.data_properties, schemas.DATA_PROPERTIES, self.fmt)


def type_crude_quotes(raw: DataFrame) -> DataFrame:
    """Typed crude quotes: (grade, date, price, open, high, low).

    Rows with a null or unreadable Date are left out; repeated rows and
    repeated (grade, date) pairs are kept. NaN prices become null.
    """
    return (raw.select(
        "grade",
        quote_date("Date").alias("date"),
        nan_to_null("Price").alias("price"),
        F.col("Open").alias("open"),
        F.col("High").alias("high"),
        F.col("Low").alias("low"),
    ).where(F.col("date").isNotNull()))


def type_exchange_rates(raw: DataFrame) -> DataFrame:
    """Typed exchange rates: (currency, date, rate), US dollars per unit.

    Rows with a null or unreadable Date are left out; a rate of exactly 0
    is kept as 0 here and only turns into a null quotient on conversion.
    """
    return (raw.select(
        "currency",
        quote_date("Date").alias("date"),
        nan_to_null("Price").alias("rate"),
    ).where(F.col("date").isNotNull()))


def unreadable_quote_rows(raw: DataFrame) -> DataFrame:
    """The quarantined export rows: those whose Date is null or unreadable."""
    return raw.where(quote_date("Date").isNull())
