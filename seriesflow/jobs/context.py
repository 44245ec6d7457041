"""Shared set-up of the jobs: where inputs are read and outputs written."""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from seriesflow.functions.text import strip_string_columns
from seriesflow.operators.records import clean_pump_records
from seriesflow.sources.raw import RawTables, type_crude_quotes, type_exchange_rates
from seriesflow.sources.store import workspace

T = TypeVar("T")


@dataclass
class JobContext:
    """Inputs of one workload folder and the output folder of its jobs.

    ``data_dir`` holds pump_prices, outlets, crude_quotes, fx_rates and
    data_properties. Outputs go under ``out_dir``; by default a folder of
    the shared checkpoint directory named after ``data_dir``.
    """

    spark: SparkSession
    data_dir: str
    out_dir: str | None = None
    fmt: str = "parquet"
    records: DataFrame | None = None  # read instead of the raw pump prices
    _cache: dict = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if self.out_dir is None:
            digest = hashlib.sha1(os.path.abspath(self.data_dir).encode()).hexdigest()[:10]
            name = os.path.basename(os.path.normpath(self.data_dir)) or "data"
            self.out_dir = workspace(self.spark, "runs", f"{name}-{digest}")

    @cached_property
    def raw(self) -> RawTables:
        return RawTables.in_folder(self.data_dir, self.fmt)

    def path(self, *parts: str) -> str:
        return "/".join([self.out_dir.rstrip("/"), *parts])

    def once(self, step: str, run: Callable[[], T]) -> T:
        """The result of a step, which runs only the first time in this job."""
        if step not in self._cache:
            self._cache[step] = run()
        return self._cache[step]

    def stored(self, df: DataFrame, *name: str) -> DataFrame:
        """Write ``df`` to a new folder under ``name`` and read it back, so that
        later steps start from the stored rows. Frames over the results of
        earlier runs stay readable; their folders are the user's to expire."""
        path = self.path(*name, uuid.uuid4().hex)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    # Raw inputs, read with declared schemas.
    def pump(self) -> DataFrame:
        return self.records if self.records is not None else self.raw.pump(self.spark)

    def outlets(self) -> DataFrame:
        return self.raw.outlet_catalogue(self.spark)

    def crude_raw(self) -> DataFrame:
        return self.raw.crude(self.spark)

    def fx_raw(self) -> DataFrame:
        return self.raw.fx(self.spark)

    def properties(self) -> DataFrame:
        return self.raw.properties(self.spark)

    # Typed inputs.
    def crude(self) -> DataFrame:
        return type_crude_quotes(self.crude_raw())

    def rates(self) -> DataFrame:
        return type_exchange_rates(self.fx_raw())

    def stripped_pump(self) -> DataFrame:
        return strip_string_columns(self.pump())

    def observations(self, target_column: str = "BenzineEuro95_1", target: str = "Eu95") -> DataFrame:
        return clean_pump_records(self.pump(), target_column, target)
