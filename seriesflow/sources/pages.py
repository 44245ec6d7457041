"""Pages of records as a statistics office delivers them.

A page file holds one JSON object, whose field ``value`` lists the records of
the page. A page that cannot be read, or has no such list, gives no rows; it is
set aside with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType, TimestampNTZType

from seriesflow.sources.store import unsorted_partitions

RECORDS = "value"
_UNREAD = "_corrupt_record"
_OPTIONS = {"multiLine": True, "recursiveFileLookup": True, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": _UNREAD}


def _page_schema(schema: StructType) -> StructType:
    """Times are read as text and cast, which keeps their microseconds."""
    record = StructType([StructField(f.name, StringType() if isinstance(f.dataType, TimestampNTZType) else f.dataType) for f in schema])
    return StructType([StructField(RECORDS, ArrayType(record)), StructField(_UNREAD, StringType())])


def _rows(pages: DataFrame, schema: StructType) -> DataFrame:
    """(page, reason, record fields): a row per record, with a null reason, and
    one for each page that is set aside."""
    reason = F.when(F.col(_UNREAD).isNotNull(), "unreadable").when(F.col(RECORDS).isNull(), "no records")
    nothing = F.array(F.lit(None).cast(pages.schema[RECORDS].dataType.elementType))
    records = F.when(reason.isNull(), F.filter(RECORDS, lambda r: r.isNotNull())).otherwise(nothing)
    rows = pages.select(F.col("_metadata.file_path").alias("page"), reason.alias("reason"), records.alias("records"))
    return rows.select("page", "reason", F.inline("records")).select(
        "page", "reason", *(F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema))


def read_pages(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The records of all readable pages in a folder and the folders below it.
    Fields that a record lacks are null."""
    pages = spark.read.schema(_page_schema(schema)).options(**_OPTIONS).json(path)
    return _rows(pages, schema).where("reason is null").select(*schema.names)


def import_pages(spark: SparkSession, path: str, schema: StructType, table: str, checkpoint: str) -> None:
    """Add the records of pages that landed under ``path`` since the last run to
    the table at ``table``.

    A file stream remembers in ``checkpoint`` which pages it has read. Each of
    its batches has a partition of its own, which a repeated batch replaces, so
    a run that stops half-way loses and repeats nothing. A page that was set
    aside is read again only if it is delivered under a new name.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        with unsorted_partitions(batch.sparkSession, 2):
            (batch.withColumn("aside", F.col("reason").isNotNull())
             .write.mode("overwrite").partitionBy("aside").parquet(f"{table}/batch={batch_id}"))

    pages = spark.readStream.schema(_page_schema(schema)).options(**_OPTIONS).json(path)
    (_rows(pages, schema).writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def _imported(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    stored = StructType([StructField("page", StringType()), StructField("reason", StringType()), *schema])
    return spark.read.schema(stored.add("batch", "long").add("aside", "boolean")).parquet(table)


def imported_records(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """All records that :func:`import_pages` has stored."""
    return _imported(spark, table, schema).where("not aside").select(*schema.names)


def pages_set_aside(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """(page, reason) of the pages that gave no records."""
    return _imported(spark, table, schema).where("aside").select("page", "reason")
