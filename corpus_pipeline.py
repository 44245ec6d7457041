"""From raw documents to packed training sequences.

Five stages, each over all that the one before kept: toxic documents go, one
document of each group of near duplicates stays, long repeated strings are cut,
documents that hold benchmark items go, and the rest is packed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.llm import decontamination, packing, repeats, simhash, toxicity

#: Documents whose likelihood of being toxic reaches this are rejected.
TOXIC = 0.5


#: Benchmark items of fewer words stand in many documents by chance.
LEAK_WORDS = 3
#: Number of a row within a stage.
ROW = "_stage_row"


def _new_folder(spark: SparkSession, name: str) -> str:
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not shared:
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    return f"{shared}/{name}-{uuid.uuid4().hex}"


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a number for each row. Ids may be null or repeated,
    so rows are rejected by this number; it is stored, as a lost task that runs
    again could number its rows otherwise."""
    folder = _new_folder(spark, "rows")
    docs.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(folder)
    return spark.read.parquet(folder)


def _without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """The numbered rows that are not among the rejected ones."""
    return rows.join(rejected.select(ROW).distinct(), ROW, "left_anti").drop(ROW)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that are likely toxic, judged by all labelled ones."""
    model = toxicity.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), "toxic")
    rows = _numbered(spark, docs)
    return _without(rows, toxicity.score(rows, model, id_col=ROW).where(F.col("score") >= TOXIC))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    rows = _numbered(spark, docs)
    found = simhash.near_duplicates(rows, shingle=3, distance=3, id_col=ROW)
    return _without(rows, found.where(F.col(ROW) != F.col("component_id")))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings of 100 bytes that occur earlier. A document of which nothing
    is left stays as an empty one."""
    cut = repeats.remove_repeats(docs, length=100)
    lengths = {"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    columns = {c: F.col("text") if c == "text" else lengths.get(c, F.col("row")[c]) for c in docs.columns}
    return cut.select(*(column.alias(name) for name, column in columns.items()))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that hold a benchmark item, whole or edited."""
    rows = _numbered(spark, docs)
    leaks = decontamination.find_leaks(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col=ROW)
    return _without(rows, leaks.where(F.col("item_words") >= LEAK_WORDS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 1024."""
    return packing.pack_documents(docs, capacity=1024, end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated strings", cut_repeats),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder. What a stage returns is
    stored under spark.checkpoint.dir and read again by the next."""
    folder = _new_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
