"""Corpus queries over a data folder: each applies one operator to its table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesflow.llm import (
    decontamination,
    html_text,
    mixing,
    packing,
    paragraphs,
    quality_model,
    quality_rules,
    repeats,
    sharding,
    simhash,
    toxicity,
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest doc_id that it
    reaches over fingerprints at most 3 bits apart."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"), shingle=3, distance=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether it
    passes the base rules and the bounds of its language and source."""
    return quality_rules.quality_filter(read(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return html_text.extract_text(read(spark, data_dir, "pages"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once 100-byte strings that occur earlier
    are removed: counts, and a digest of the remaining bytes."""
    found = repeats.remove_repeats(read(spark, data_dir, "documents"), length=100)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_paragraph_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paragraphs that repeat across documents, with their cluster and the
    copy that stays."""
    return paragraphs.repeated_paragraphs(read(spark, data_dir, "documents"))


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document, learned from two thirds of the labels."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    model = quality_model.fit(docs, labels.where(~held_out(3, 1)), "quality")
    return quality_model.score(docs, model).select(
        "doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document and the labelled examples nearest to
    it, learned from three quarters of the labels."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    model = toxicity.fit(docs, labels.where(~held_out(4, 2)), "toxic")
    return toxicity.score(docs, model).select(
        "doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens."""
    return packing.pack_documents(read(spark, data_dir, "documents"), capacity=1024, end_id=2)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or edited."""
    return decontamination.find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A place for each document in 24 shards of nearly equal bytes."""
    dealt = sharding.shard_by_bytes(read(spark, data_dir, "documents"), shards=24)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def source_mixture(spark: SparkSession, data_dir: str, weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """How many words of each document a mix as large as the corpus takes.

    The sources get the weights in turn, in the order of their names and null
    last; none repeats more than three times."""
    docs = read(spark, data_dir, "documents")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    dealt = docs.select("source").distinct().select(
        "source", F.element_at(F.array(*map(F.lit, weights)), place % len(weights) + 1).alias("weight"))
    return mixing.mix_sources(docs, dealt, budget=1.0, max_epochs=3).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "epochs")
