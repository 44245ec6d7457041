"""Prices with a shifted decimal point."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A price this many times its usual level, or that fraction of it, is off by
#: a factor of ten.
SHIFT = (7.0, 14.0)


def exact_median(df: DataFrame, value: str, keys: Sequence[str], out: str = "median") -> DataFrame:
    """(keys, out): the median of the non-null values per group; with an even
    number of values, the mean of the middle two.

    Only distinct values and their counts are shuffled and sorted. Prices have
    few decimals, so even a group with most of the rows stays small.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*keys)
    upto = F.sum("_n").over(group.orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    ranked = counts.withColumns({"_upto": upto, "_all": F.sum("_n").over(group)})

    def at(place: Column) -> Column:
        return F.min(F.when(F.col("_upto") >= place, F.col(value)))

    middle = (at(F.ceil(F.col("_all") / 2)) + at(F.floor(F.col("_all") / 2) + 1)) / 2
    return ranked.groupBy(*keys).agg(middle.alias(out))


def correct_shifted(observations: DataFrame, value: str, keys: Sequence[str] = ("outlet_id",)) -> DataFrame:
    """Add ``level``, the median of the series' calendar month, and
    ``corrected``, the price with its decimal point moved back, null where the
    price is left as it is. ``observations`` has a ``date``."""
    monthly = observations.withColumn("_month", F.trunc("date", "month"))
    levels = exact_median(monthly, value, [*keys, "_month"], "level")
    ratio = F.when(F.col("level") > 0, F.col(value) / F.col("level"))
    low, high = SHIFT
    corrected = (F.when(ratio.between(low, high), F.col(value) / 10)
                 .when(ratio.between(1 / high, 1 / low), F.col(value) * 10))
    return monthly.join(levels, [*keys, "_month"], "left").drop("_month").withColumn("corrected", corrected)
