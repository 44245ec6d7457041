"""Division of a corpus into shards of nearly equal bytes.

Rows with equal texts belong together. They are dealt by a hash of the text
into a bounded number of bundles, and the bundles are balanced by differencing:
the two partial divisions with the largest spread are combined again and again,
the heaviest part of one with the lightest of the other.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.common import rank_in_groups, text_or_empty

#: Bytes that a row takes besides its text.
ROW_BYTES = 8


def difference(sizes: list[int], shards: int) -> list[int]:
    """A shard for each size, with sums as equal as differencing makes them."""
    if not sizes:
        return []
    first = np.zeros(shards, np.int64)
    heap, merges = [], []
    for k, size in enumerate(sizes):
        sums = first.copy()
        sums[0] = size
        heap.append((-size, k, sums))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, a, heavy = heapq.heappop(heap)
        _, b, light = heapq.heappop(heap)
        sums = heavy + light[::-1]  # both run from the largest to the smallest
        order = np.argsort(-sums, kind="stable")
        sums = sums[order] - sums[order[-1]]
        node = len(sizes) + len(merges)
        merges.append((a, b, order))
        heapq.heappush(heap, (-int(sums[0]), node, sums))
    place = {heap[0][1]: np.arange(shards)}  # the shard of each part of a division
    for node in range(len(sizes) + len(merges) - 1, len(sizes) - 1, -1):
        a, b, order = merges[node - len(sizes)]
        own = np.empty(shards, np.int64)
        own[order] = place.pop(node)
        place[a], place[b] = own, own[::-1]
    return [int(place[k][0]) for k in range(len(sizes))]


def shard_by_bytes(docs: DataFrame, shards: int = 24, bundles_per_shard: int = 1024,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of each row.

    ``size`` is the text's UTF-8 bytes and ``ROW_BYTES``; slots number the
    rows of a shard from 0. Equal texts share a shard; null equals the empty
    text. The driver sees one sum per bundle, at most ``shards *
    bundles_per_shard`` of them at any size of corpus. A text whose copies
    outweigh a shard cannot be split, and makes its shard larger.
    """
    text = text_or_empty(text_col)
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(shards * bundles_per_shard)).alias("_bundle")).checkpoint()
    sums = sorted(rows.groupBy("_bundle").agg(F.sum("size")).collect())
    placed = difference([s for _, s in sums], shards)
    chosen = np.zeros(shards * bundles_per_shard, np.int64)
    chosen[[b for b, _ in sums]] = placed
    where = docs.sparkSession.createDataFrame(
        [(k, int(s)) for k, s in enumerate(chosen)], "_bundle long, shard int")
    dealt = rows.join(F.broadcast(where), "_bundle").drop("_bundle")
    return rank_in_groups(dealt, "shard", "doc_id", "slot")
