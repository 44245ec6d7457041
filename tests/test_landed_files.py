"""Exports and record pages as they land; all files are made up for the tests."""

import datetime as dt
import json
import os

import pytest

from seriesflow.jobs import ingest
from seriesflow.sources import pages, schemas
from seriesflow.sources.raw import RawTables


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as file:
        file.write(text)


def quotes(spark, scratch):
    rows = ingest.import_quote_exports(spark, scratch + "/crude", scratch + "/rates", scratch + "/aside")
    return sorted((tuple(r) for r in rows.collect()), key=repr)


def test_each_file_has_its_own_columns(spark, scratch):
    write(scratch + "/crude", "new 100%.csv", 'Date,Vol,grade,Price\n01/02/2023,1K," A,""x"" ",80.5\nbad,1K,A,1\n')
    write(scratch + "/crude", "old.csv", '﻿Price,grade,Date\r\n81.5,B,2023-01-03\r\nNaN,"",01/04/2023\r\n')
    write(scratch + "/crude", "late.csv", 'Price,grade,Date\n82.5,"B\nb",01/05/2023\n')
    write(scratch + "/rates", "rates.csv", "Date,currency,Price\n01/02/2023,EUR,0\n,EUR,1.1\n")
    assert quotes(spark, scratch) == sorted([
        ("crude_quotes", ' A,"x" ', dt.date(2023, 1, 2), 80.5), ("crude_quotes", "B", dt.date(2023, 1, 3), 81.5),
        ("crude_quotes", "", dt.date(2023, 1, 4), None), ("crude_quotes", "B\nb", dt.date(2023, 1, 5), 82.5),
        ("fx_rates", "EUR", dt.date(2023, 1, 2), 0.0)], key=repr)
    aside = spark.read.parquet(scratch + "/aside/crude_quotes"), spark.read.parquet(scratch + "/aside/fx_rates")
    assert [[r.Date for r in a.collect()] for a in aside] == [["bad"], [None]]


def test_a_missing_column_is_named(spark, scratch):
    write(scratch + "/crude", "a.csv", "Date,grade,Price\n01/02/2023,A,1\n")
    write(scratch + "/crude", "b.csv", "Date,grade,Close\n01/02/2023,A,1\n")
    write(scratch + "/rates", "rates.csv", "Date,currency,Price\n")
    with pytest.raises(ValueError, match="no column Price in the header of .*b.csv"):
        quotes(spark, scratch)


RECORD = {"ID": 2**53 + 1, "outlet_id": 7, "Perioden": " 2023 zondag 1 januari\n", "BenzineEuro95_1": 1.999,
          "published_at": "2023-01-02T03:04:05.000006", "status": "", "unknown": [1]}
ROW = (2**53 + 1, 7, " 2023 zondag 1 januari\n", 1.999, None, None, "", dt.datetime(2023, 1, 2, 3, 4, 5, 6), None)


def test_later_deliveries_add_to_the_import(spark, scratch):
    landed, out = scratch + "/landed", scratch + "/out"
    write(landed + "/may", "1.json", json.dumps({"source": "office", "value": [RECORD, {"ID": 1}]}, indent=2))
    write(landed + "/may", "cut.json", json.dumps({"value": [RECORD, RECORD]})[:-30])
    write(landed + "/may", "error.json", '{"message": "try later"}')
    write(landed + "/may", "none.json", '{"value": []}')
    first = ingest.import_statistics_pages(spark, landed, out).collect()
    assert sorted(map(tuple, first), key=repr) == sorted([ROW, (1, *[None] * 8)], key=repr)
    aside = {os.path.basename(r.page): r.reason for r in pages.pages_set_aside(spark, out + "/records", schemas.PUMP_PRICES).collect()}
    assert aside == {"cut.json": "unreadable", "error.json": "no records"}
    os.remove(landed + "/may/1.json")                                      # imported pages are not needed again
    write(landed + "/june", "1.json", json.dumps({"value": [RECORD]}))
    for _ in range(2):
        assert ingest.import_statistics_pages(spark, landed, out).count() == 3


def test_a_folder_of_pages_is_a_raw_table(spark, scratch):
    write(scratch + "/pump_prices.pages", "1.json", json.dumps({"value": [RECORD] * 3}))
    rows = RawTables.in_folder(scratch, "pages").pump(spark)
    assert rows.schema == schemas.PUMP_PRICES and [tuple(r) for r in rows.collect()] == [ROW] * 3
