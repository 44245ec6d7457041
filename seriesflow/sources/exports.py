"""Headed comma-separated exports, read by column name.

Every file of a folder may list its columns in an order of its own, leave out
columns that are not needed, or add others. Spark reads the columns of a headed
file by their position, so files are read once per layout of the header.
"""

from __future__ import annotations

import csv
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Values are quoted with ", doubled inside, and may hold line breaks. Only an
#: absent value is null; with Spark's own setting a quoted empty one would be too.
OPTIONS = {"escape": '"', "multiLine": True, "nullValue": "\0"}


def layouts(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The column names of each kind of header, with the files that have it."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value",
        F.monotonically_increasing_id().alias("line")).where("start = 0 and value <> ''")
    headers = (lines.groupBy("file").agg(F.min_by("value", "line").alias("header"))
               .groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")))
    found: dict[tuple[str, ...], list[str]] = {}
    for header, files in sorted(headers.collect()):
        names = tuple(name.strip() for name in next(csv.reader([header.removeprefix("\ufeff")])))
        found.setdefault(names, []).extend(files)
    return found


def read_exports(spark: SparkSession, path: str, schema: StructType, required: Collection[str] = ()) -> DataFrame:
    """The rows of the export at ``path``, a file or a folder, with ``schema``.

    A column that a file lacks is null in its rows, unless it is ``required``:
    then an error names the column and the file. Columns outside the schema are
    left out, and a value that does not fit its type becomes null. White space
    and quoted empty strings are kept. Headers stand in one line.
    """
    found = layouts(spark, path)
    for names, files in found.items():
        missing = [name for name in required if name not in names]
        if missing:
            raise ValueError(f"no column {', '.join(missing)} in the header of {files[0]}")
    rows = spark.createDataFrame([], schema)
    for names, files in found.items():
        columns = StructType([StructField(str(at), StringType()) for at in range(len(names))])
        part = spark.read.schema(columns).options(header=True, **OPTIONS).csv(path)
        if len(found) > 1:
            part = part.where(F.col("_metadata.file_path").isin(files))
        rows = rows.unionByName(part.select(*(
            (F.col(str(names.index(f.name))).try_cast(f.dataType) if f.name in names else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema)))
    return rows
