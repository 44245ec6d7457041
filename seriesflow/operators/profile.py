"""Profiles of deliveries: counts, ranges and distinct values per column.

Each delivery is read once and leaves a few numbers and a sketch of its distinct
values per group and column. Profiles of any set of deliveries are merged from
these, without reading the rows again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def summarise(rows: DataFrame, group: Sequence[str], columns: Sequence[str], measured: Sequence[str] = ()) -> DataFrame:
    """One row per group and column: counts, and a sketch of distinct values.

    NaN is not a present value. ``low``, ``high`` and ``total`` are kept for the
    ``measured`` columns, and null for others.
    """
    parts = []
    aggregates: list[Column] = [F.count(F.lit(1)).alias("rows")]
    for name in columns:
        is_nan = F.isnan(name) if rows.schema[name].dataType.typeName() in ("double", "float") else F.lit(False)
        present = F.col(name).isNotNull() & ~is_nan
        value = F.when(present, F.col(name)) if name in measured else F.lit(None).cast("double")
        fields = {
            "nulls": F.count_if(F.col(name).isNull()), "nans": F.count_if(F.coalesce(is_nan, F.lit(False))),
            # Hashes, because the sketch takes no doubles and skips empty strings.
            "distinct": F.hll_sketch_agg(F.when(present, F.xxhash64(name))),
            "low": F.min(value).cast("double"), "high": F.max(value).cast("double"), "total": F.sum(value).cast("double")}
        aggregates += [expr.alias(f"{name}.{field}") for field, expr in fields.items()]
        parts.append(F.struct(F.lit(name).alias("column"), *(F.col(f"`{name}.{field}`").alias(field) for field in fields)))
    return rows.groupBy(*group).agg(*aggregates).select(*group, "rows", F.inline(F.array(*parts)))


def merge(summaries: DataFrame, group: Sequence[str]) -> DataFrame:
    """The profile of all summarised deliveries together: (group, column, rows,
    nulls, nans, distinct_values, low, high, mean). The distinct values are an
    estimate, with a standard error below 2 percent."""
    merged = summaries.groupBy(*group, "column").agg(
        *(F.sum(c).alias(c) for c in ("rows", "nulls", "nans")),
        F.hll_sketch_estimate(F.hll_union_agg("distinct")).alias("distinct_values"),
        F.min("low").alias("low"), F.max("high").alias("high"), F.sum("total").alias("_total"))
    mean = F.try_divide("_total", F.col("rows") - F.col("nulls") - F.col("nans"))
    return merged.withColumn("mean", mean).drop("_total")
