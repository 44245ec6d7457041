"""Removal of paragraphs that repeat, exactly or nearly, across documents.

Paragraphs are reduced to MinHash bands. Those that share a band are compared
by the exact Jaccard similarity of their word shingles, and similar ones form
a cluster of which one paragraph stays. Long paragraphs that stay are then cut
at points that depend on the words around them, so that a passage copied into
different paragraphs gives the same pieces in each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.llm.common import connected_components, text_or_empty


def choose_bands(similarity: float, rows: int = 2, recall: float = 0.999) -> int:
    """The fewest bands of ``rows`` hashes in which a pair of the given
    similarity collides with probability ``recall``."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - similarity ** rows)))


def _word_hashes(words: list[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _line_hash(words: list[str]) -> int:
    return xxhash.xxh3_64_intdigest(" ".join(words)) - (1 << 63)


def shingles(words: list[str], size: int) -> np.ndarray:
    """Distinct hashes of the word sequences of a paragraph; one of fewer
    words is a single sequence."""
    hashes = _word_hashes(words)
    count = max(1, len(hashes) - size + 1)
    value = np.zeros(count, np.uint64)
    for k in range(min(size, len(hashes))):
        value = (value ^ hashes[k:k + count]) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(31)
    return np.unique(value)


def _bands(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """One number per set and band, made of ``rows`` minima."""
    draw = np.random.default_rng(1)
    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    values, out = np.concatenate(sets), np.zeros((len(sets), bands), np.uint64)
    for band in range(bands):
        for _ in range(rows):
            factor, shift = draw.integers(1 << 62, size=2, dtype=np.uint64)
            mixed = (values ^ shift) * (factor * np.uint64(2) + np.uint64(1))
            least = np.minimum.reduceat(mixed ^ (mixed >> np.uint64(32)), starts)
            out[:, band] = (out[:, band] ^ least) * np.uint64(0xD6E8FEB86659FD93)
    return out.view(np.int64)


def _paragraphs(docs: DataFrame, min_words: int, shingle: int, bands: int, rows: int) -> DataFrame:
    """(id, paragraph, hash, bands) of each paragraph of enough words."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                keys, sets = [], []
                for doc, text in zip(batch.column(0)[at:at + 500].to_pylist(), batch.column(1)[at:at + 500]):
                    for k, line in enumerate(text.as_py().split("\n")):
                        words = line.split()
                        if len(words) >= min_words:
                            keys.append((doc, k, _line_hash(words)))
                            sets.append(shingles(words, shingle))
                if keys:
                    ids, numbers, hashes = zip(*keys)
                    flat = pa.array(_bands(sets, bands, rows).ravel())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids, pa.int64()), pa.array(numbers, pa.int32()), pa.array(hashes, pa.int64()),
                         pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * bands, flat)],
                        ["id", "paragraph", "hash", "bands"])

    return docs.mapInArrow(split, "id long, paragraph int, hash long, bands array<long>")


def cut_points(hashes: np.ndarray, reach: int) -> list[int]:
    """Where a sequence of word hashes is cut: at its ends, and before each
    word whose hash is the least of those up to ``reach`` words away."""
    padded = np.pad(hashes, reach, constant_values=np.iinfo(np.uint64).max)
    least = np.lib.stride_tricks.sliding_window_view(padded, 2 * reach + 1).min(axis=1)
    inner = np.flatnonzero(hashes == least)
    return [0, *inner[inner > 0].tolist(), len(hashes)]


def _lines(docs: DataFrame, min_words: int) -> DataFrame:
    """(id, paragraph, n_words, hash) of each paragraph of enough words."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc, k, len(words), _line_hash(words))
                    for doc, text in zip(batch.column(0).to_pylist(), batch.column(1))
                    for k, line in enumerate(text.as_py().split("\n")) if len(words := line.split()) >= min_words]
            yield _batch(rows, id=pa.int64(), paragraph=pa.int32(), n_words=pa.int32(), hash=pa.int64())

    return docs.mapInArrow(split, "id long, paragraph int, n_words int, hash long")


def _pieces(docs: DataFrame, min_words: int, reach: int) -> DataFrame:
    """(id, paragraph, piece, first_word, n_words, hash) of the pieces of long
    paragraphs: those in which a passage of several pieces has room."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for k, line in enumerate(text.as_py().split("\n")):
                    words = line.split()
                    if len(words) < 4 * reach:
                        continue
                    hashes = _word_hashes(words)
                    cuts, data = cut_points(hashes, reach), hashes.tobytes()
                    rows += [(doc, k, n, a, b - a, xxhash.xxh3_64_intdigest(data[8 * a:8 * b]) - (1 << 63))
                             for n, (a, b) in enumerate(zip(cuts, cuts[1:])) if b - a >= min_words]
            yield _batch(rows, id=pa.int64(), paragraph=pa.int32(), piece=pa.int32(), first_word=pa.int32(),
                         n_words=pa.int32(), hash=pa.int64())

    return docs.mapInArrow(split, "id long, paragraph int, piece int, first_word int, n_words int, hash long")


def _batch(rows: list[tuple], **kinds: pa.DataType) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds.values())], list(kinds))


def _shingle_sets(docs: DataFrame, wanted: DataFrame, shingle: int) -> DataFrame:
    """(hash, words): the shingles of one copy of each wanted paragraph."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, places in zip(batch["text"], batch["places"]):
                lines = text.split("\n")
                for place in places:
                    words = lines[place["paragraph"]].split() if place["paragraph"] < len(lines) else []
                    if words and _line_hash(words) == place["hash"]:  # another text may have the same id
                        rows.append((place["hash"], shingles(words, shingle).view(np.int64)))
            yield pd.DataFrame(rows, columns=["hash", "words"])

    places = wanted.groupBy("id").agg(F.collect_list(F.struct("paragraph", "hash")).alias("places"))
    return docs.join(places, "id").select("text", "places").mapInPandas(
        read, "hash long, words array<long>").dropDuplicates(["hash"])


def _size_class(size: Column) -> Column:
    """Sizes about 2 % apart share a class."""
    return F.floor(F.log(size) * 50).cast("int")


def _possible_pairs(apart: DataFrame, others: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """(a, b): pairs of a band that may be similar, by their sizes and by the
    shingles that no other paragraph has.

    Two sets of n and m shingles are similar if they share s / (1 + s) * (n + m).
    With u shingles of its own, the first can share n - u, which bounds m. An
    edited copy that is too far from its original is as far from the other
    copies, so it meets none of them here, however many there are.
    """
    involved = sets.join(others.select(F.col("b").alias("hash")).distinct(), "hash")
    own = (involved.select("hash", F.explode("words").alias("word")).groupBy("word")
           .agg(F.count(F.lit(1)).alias("n"), F.min("hash").alias("hash")).where("n = 1")
           .groupBy("hash").agg(F.count(F.lit(1)).alias("own")))
    size = F.size("words")
    most = (size - F.coalesce("own", F.lit(0))) * ((1 + similarity) / similarity) - size + 1e-6
    sized = involved.join(own, "hash", "left").select(
        "hash", size.alias("size"), F.least(most, size / similarity + 1e-6).alias("most")).where(
        F.col("most") >= similarity * F.col("size") - 1e-6).checkpoint()
    left = apart.join(sized.toDF("a", "a_size", "a_most"), "a").withColumn(
        "class", F.explode(F.sequence(_size_class(similarity * F.col("a_size") - 1e-6), _size_class(F.col("a_most")))))
    right = others.join(sized.toDF("b", "b_size", "b_most"), "b").withColumn("class", _size_class(F.col("b_size")))
    return left.join(right, ["value", "class"]).where(
        "a_group <> b_group and b <> hub and b_size <= a_most and a_size <= b_most").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _clusters(texts: DataFrame, similarity: float, shingle: int, min_words: int, rows: int) -> DataFrame:
    """(hash, cluster_id, keeper) of each paragraph that repeats; keeper is the
    place of the copy that stays."""
    found = _paragraphs(texts, min_words, shingle, choose_bands(similarity, rows), rows)
    distinct = found.groupBy("hash").agg(
        F.min(F.struct("id", "paragraph")).alias("first"), F.count(F.lit(1)).alias("n"), F.first("bands").alias("bands")).checkpoint()
    members = distinct.select(F.explode("bands").alias("value"), "hash", "n")
    hubs = members.groupBy("value").agg(
        F.count(F.lit(1)).alias("size"), F.max(F.struct("n", "hash")).alias("top")).where("size > 1")
    shared = members.drop("n").join(hubs, "value").select("value", "hash", F.col("top.hash").alias("hub")).checkpoint()
    wanted = distinct.join(shared.select("hash").distinct(), "hash").select(
        "hash", F.col("first.id").alias("id"), F.col("first.paragraph").alias("paragraph"))
    sets = _shingle_sets(texts, wanted, shingle).checkpoint()

    def similar(pairs: DataFrame) -> DataFrame:
        one = sets.select(F.col("hash").alias("a"), F.col("words").alias("a_words"))
        two = sets.select(F.col("hash").alias("b"), F.col("words").alias("b_words"))
        both = F.size(F.array_intersect("a_words", "b_words"))
        return (pairs.join(one, "a").join(two, "b")
                .where(both >= similarity * (F.size("a_words") + F.size("b_words") - both)).select("a", "b"))

    links = similar(shared.where("hash <> hub").select(F.col("hash").alias("a"), F.col("hub").alias("b")).distinct()).checkpoint()
    groups = connected_components(links, "a", "b")
    placed = shared.join(groups, F.col("hash") == F.col("node"), "left").select(
        "value", "hash", "hub", F.coalesce("component", "hash").alias("group"))
    hub_groups = groups.select(F.col("node").alias("hub"), F.col("component").alias("hub_group"))
    apart = placed.join(hub_groups, "hub", "left").where(F.col("group") != F.coalesce("hub_group", "hub")).select(
        "value", F.col("hash").alias("a"), F.col("group").alias("a_group")).checkpoint()
    others = placed.join(apart.select("value").distinct(), "value").select(
        "value", F.col("hash").alias("b"), F.col("group").alias("b_group"), "hub").checkpoint()
    clusters = connected_components(links.union(similar(_possible_pairs(apart, others, sets, similarity))), "a", "b")

    labelled = distinct.join(clusters, F.col("hash") == F.col("node"), "left").select(
        "hash", "n", "first", F.coalesce("component", "hash").alias("cluster_id"))
    kept = labelled.groupBy("cluster_id").agg(F.sum("n").alias("copies"), F.min("first").alias("keeper")).where("copies > 1")
    return labelled.join(kept, "cluster_id").select("hash", "cluster_id", "keeper")


def _passages(texts: DataFrame, removed: DataFrame, min_words: int, min_passage: int, reach: int) -> DataFrame:
    """Runs of pieces that stand earlier in another paragraph which stays."""
    pieces = _pieces(texts, min_words, reach)
    again = pieces.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash").checkpoint()
    copies = pieces.join(again, "hash", "left_semi").join(
        removed.select("id", "paragraph"), ["id", "paragraph"], "left_anti").checkpoint()
    keepers = copies.groupBy("hash").agg(F.min(F.struct("id", "paragraph", "piece")).alias("keeper"))
    extra = copies.join(keepers, "hash").where(F.struct("id", "paragraph", "piece") != F.col("keeper"))
    run = F.col("piece") - F.row_number().over(Window.partitionBy("id", "paragraph").orderBy("piece"))
    return extra.withColumn("run", run).groupBy("id", "paragraph", "run").agg(
        F.min("first_word").alias("first_word"), F.sum("n_words").cast("int").alias("n_words"),
        F.min_by("hash", "piece").alias("cluster_id"), F.min_by("keeper.id", "piece").alias("kept_id")).where(
        F.col("n_words") >= min_passage).drop("run")


def repeated_paragraphs(docs: DataFrame, similarity: float = 0.8, shingle: int = 5, min_words: int = 5, rows: int = 2,
                        min_passage: int = 12, reach: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, paragraph, first_word, n_words, cluster_id, kept id) of every
    stretch to remove, because a copy of it stays elsewhere.

    Paragraphs are lines of at least ``min_words`` words. By default only those
    too short for one shingle are left out. Similar ones form a cluster, of
    which the copy with the smallest (id, paragraph) stays. Exact copies are
    compared once. In a band, all are first compared with the most frequent
    paragraph; those that differ from it are then compared with each paragraph
    of the band that is not yet in their cluster and that can be similar, so no
    similar pair in a band is missed.

    From paragraphs that stay, passages of at least ``min_passage`` words go
    that are found in an earlier one. Their ends are cut points, about
    2 * ``reach`` words apart, so up to that much of a passage's ends may stay.

    Null texts have no paragraphs. Documents with a null id are left out: what
    is found in them could not be removed by id.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text")).where("id is not null")
    clusters = _clusters(texts, similarity, shingle, min_words, rows)
    removed = _lines(texts, min_words).join(clusters, "hash").where(F.struct("id", "paragraph") != F.col("keeper")).select(
        "id", "paragraph", F.lit(0).alias("first_word"), "n_words", "cluster_id", F.col("keeper.id").alias("kept_id")).checkpoint()
    found = removed.unionByName(_passages(texts, removed, min_words, min_passage, reach))
    return found.withColumnsRenamed({"id": id_col, "kept_id": f"kept_{id_col}"})
