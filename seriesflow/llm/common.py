"""Helpers shared by the corpus operators: text columns as byte buffers,
ranks within large groups and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column back to back, and the offset at
    which each row begins, with the total length last. A null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)
    offsets = offsets[column.offset:column.offset + len(column) + 1]
    if len(column) == 0 or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def row_blocks(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``size`` bytes each, one row at least."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def rank_in_groups(df: DataFrame, group: str, order: str, rank: str, rows_per_part: int = 250_000) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in any order.

    A group may hold most of the table, so its rows are spread over parts by
    a hash of ``order``; each part is numbered by itself and starts where the
    counts of the earlier parts end.
    """
    parts = max(1, df.count() // rows_per_part + 1)
    spread = df.withColumn("_part", F.pmod(F.xxhash64(F.col(order)), F.lit(parts)))
    counts = spread.groupBy(F.col(group), F.col("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        F.col(group).alias("_group"), F.col("_part").alias("_start_part"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(group, "_part").orderBy(order)
    return (spread.withColumn("_at", F.row_number().over(within) - 1)
            .join(starts, (F.col(group) == F.col("_group")) & (F.col("_part") == F.col("_start_part")))
            .withColumn(rank, F.col("_start") + F.col("_at"))
            .drop("_part", "_at", "_group", "_start_part", "_start"))


def _forest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace the links of each batch by links to the smallest member."""
    for batch in batches:
        root: dict[int, int] = {}

        def find(node: int, root: dict[int, int] = root) -> int:
            top = node
            while (up := root.setdefault(top, top)) != top:
                top = up
            while root[node] != top:
                root[node], node = top, root[node]
            return top

        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            a, b = find(a), find(b)
            if a != b:
                root[max(a, b)] = min(a, b)
        pairs = [(node, top) for node in root if (top := find(node)) != node]
        yield pd.DataFrame(pairs, columns=["a", "b"], dtype="int64")


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of the links; the component is its
    smallest node.

    Alternates two steps until nothing changes: each node passes the smallest
    node it knows first to its larger neighbours, then to its smaller ones.
    The rounds grow with the logarithm of the longest chain. Every round is
    checkpointed to shared storage.
    """
    def to_smallest(pairs: DataFrame, both_ways: bool) -> DataFrame:
        if both_ways:
            pairs = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = pairs.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("low"))
        least = least.withColumn("low", F.least("hub", "low"))
        joined = pairs.join(least, F.col("a") == F.col("hub"))
        if both_ways:
            moved = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        else:
            moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
                least.select(F.col("hub").alias("a"), F.col("low").alias("b")))
        return moved.where(F.col("a") != F.col("b")).distinct()

    pairs = links.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b")).where("a <> b")
    pairs = pairs.mapInPandas(_forest, "a long, b long").distinct().checkpoint()
    seen = None
    while True:
        state = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = state
        pairs = to_smallest(to_smallest(pairs, True), False).checkpoint()


def text_or_empty(column: str) -> Column:
    """The column as text; null counts as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, limit: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(id, text, label) of at most ``limit`` labelled documents, chosen by a
    hash of their id. Rows without a label or an id are left out."""
    chosen = (labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label"))
              .where("id is not null and label is not null")
              .dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(limit))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text"))
    return rows.join(F.broadcast(chosen), "id").select("id", "text", "label")
