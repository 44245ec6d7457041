"""Declared schemas of the raw inputs; nothing is inferred on read."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PUMP_PRICES = _schema(
    ("ID", LongType()),
    ("outlet_id", LongType()),
    ("Perioden", StringType()),
    ("BenzineEuro95_1", DoubleType()),
    ("Diesel_2", DoubleType()),
    ("Lpg_3", DoubleType()),
    ("status", StringType()),
    ("published_at", TimestampNTZType()),
    ("remarks", StringType()),
)

OUTLETS = _schema(
    ("outlet_id", LongType()),
    ("outlet_code", StringType()),
    ("name", StringType()),
    ("brand", StringType()),
    ("region", StringType()),
    ("grade", StringType()),
    ("currency", StringType()),
    ("opened_on", DateType()),
    ("closed_on", DateType()),
)

CRUDE_QUOTES = _schema(
    ("grade", StringType()),
    ("Date", StringType()),
    ("Price", DoubleType()),
    ("Open", DoubleType()),
    ("High", DoubleType()),
    ("Low", DoubleType()),
    ("Vol", StringType()),
    ("Change", StringType()),
)

FX_RATES = _schema(
    ("currency", StringType()),
    ("Date", StringType()),
    ("Price", DoubleType()),
    ("Open", DoubleType()),
    ("High", DoubleType()),
    ("Low", DoubleType()),
    ("Change", StringType()),
)

DATA_PROPERTIES = _schema(
    ("ID", LongType()),
    ("Position", StringType()),
    ("ParentID", LongType()),
    ("Type", StringType()),
    ("Key", StringType()),
    ("Title", StringType()),
    ("Description", StringType()),
    ("Datatype", StringType()),
    ("Unit", StringType()),
    ("Decimals", IntegerType()),
    ("PresentationType", StringType()),
)

RAW_SCHEMAS: dict[str, StructType] = {
    "pump_prices": PUMP_PRICES,
    "outlets": OUTLETS,
    "crude_quotes": CRUDE_QUOTES,
    "fx_rates": FX_RATES,
    "data_properties": DATA_PROPERTIES,
}
