"""Hard negatives for training embeddings: rows of other labels that score
close below an anchor's positives.

A score is an inner product. Vectors are cut into segments, and each segment is
summed up by its mean and its deviation. Over one segment of ``m`` components,
the product of two vectors is ``m`` times the product of their means, plus or
minus at most ``m`` times the product of their deviations. The sums of these
bounds rule most rows out; those left are bounded again with finer segments, and
only what remains is scored exactly. Nothing is missed: the bounds are strict.

Anchors are taken in blocks of bounded size. A block travels to all rows, which
stay where they are, so no pairs are shuffled but the best of each task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ANCHORS_PER_BLOCK = 4096
#: Each task looks through at least so many rows, if there are more of them
#: than cores, so that the best of all tasks stay few beside the rows.
ROWS_PER_TASK = 50_000
#: Numbers of segments, from coarse to fine.
SEGMENTS = (4, 16, 32)
_TILE = 2048
_FOUND = "anchor int, window int, id long, score double"


def summaries(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each segment of each row, both times the square
    root of the segment's length, so that their products add up to bounds."""
    edges = np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int)
    root = np.sqrt(np.diff(edges))
    mean = np.add.reduceat(vectors, edges[:-1], axis=1) / root
    square = np.add.reduceat(vectors * vectors, edges[:-1], axis=1)
    return mean, np.sqrt(np.maximum(square - mean * mean, 0))


@dataclass
class Search:
    """For each anchor, the ``keep`` best rows in each of its score windows.

    ``low`` and ``high`` have a row per anchor and a column per window, in
    hundredths of a score; a window without rows has ``high`` below ``low``.
    Rows must have the anchor's label if ``same``, another one if not.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    keep: int
    same: bool

    def candidates(self, part: slice, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray,
                   floor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(anchor, row, score) of pairs that some window may still take."""
        anchors = self.vectors[part]
        least, most = floor[part].min(axis=1)[:, None] / 100, self.high[part].max(axis=1)[:, None] / 100
        open_ = (self.labels[part, None] == labels) == self.same
        open_ &= self.ids[part, None] != ids
        # Rounding must not rule out a row that lies on the edge of a window.
        slack = 1e-9 * (1 + np.sqrt((anchors**2).sum(axis=1).max() * (vectors**2).sum(axis=1).max()))
        for segments in SEGMENTS:
            rows = np.flatnonzero(open_.any(axis=0))
            mean, spread = summaries(anchors, segments)
            row_mean, row_spread = summaries(vectors[rows], segments)
            middle, reach = mean @ row_mean.T, spread @ row_spread.T + slack
            open_[:, rows] &= (middle + reach >= least) & (middle - reach <= most)
        rows = np.flatnonzero(open_.any(axis=0))
        scores = anchors @ vectors[rows].T
        a, r = np.nonzero(open_[:, rows] & (scores >= least - slack) & (scores <= most + slack))
        return a + part.start, rows[r], scores[a, r]

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, windows = self.low.shape
        score = np.full((windows, count, self.keep), -np.inf)
        found = np.zeros((windows, count, self.keep), np.int64)
        floor = self.low.copy()
        for batch in batches:
            vectors = batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            ids, labels = (batch[c].to_numpy(zero_copy_only=False) for c in ("id", "label"))
            for first in range(0, len(batch), _TILE):
                rows = slice(first, first + _TILE)
                for start in range(0, count, _TILE):
                    part = slice(start, min(start + _TILE, count))
                    a, r, s = self.candidates(part, ids[rows], labels[rows], vectors[rows], floor)
                    for w in range(windows):
                        fits = (s * 100 >= floor[a, w]) & (s * 100 <= self.high[a, w])
                        self.merge(score[w], found[w], a[fits], s[fits], ids[rows][r[fits]])
                        full = score[w, part, -1] * 100
                        floor[part, w] = np.maximum(floor[part, w], full)
        w, a, k = np.nonzero(score > -np.inf)
        yield pa.RecordBatch.from_arrays(
            [pa.array(a, pa.int32()), pa.array(w, pa.int32()), pa.array(found[w, a, k]), pa.array(score[w, a, k])],
            names=["anchor", "window", "id", "score"])

    def merge(self, score: np.ndarray, found: np.ndarray, a: np.ndarray, s: np.ndarray, ids: np.ndarray) -> None:
        """Keep the best of the rows found so far and the new ones."""
        if not len(a):
            return
        touched = np.unique(a)
        a = np.concatenate([a, np.repeat(touched, self.keep)])
        s = np.concatenate([s, score[touched].ravel()])
        ids = np.concatenate([ids, found[touched].ravel()])
        order = np.lexsort((ids, -s, a))
        a, s, ids = a[order], s[order], ids[order]
        rank = np.arange(len(a)) - np.searchsorted(a, a)
        best = rank < self.keep
        score[a[best], rank[best]], found[a[best], rank[best]] = s[best], ids[best]


def _best(rows: DataFrame, search: Search) -> DataFrame:
    """(anchor, window, rank, id, score): the best of all tasks, from rank 1."""
    order = Window.partitionBy("anchor", "window").orderBy(F.col("score").desc(), "id")
    return (rows.mapInArrow(search, _FOUND).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= search.keep))


def _finite(vector: Column) -> Column:
    infinity = F.lit(float("inf"))
    return F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < infinity), F.lit(False)))


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        low: int = 30, high: int = 90, id_col: str = "vec_id", label_col: str = "label",
                        vector_col: str = "embedding") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    An anchor's positives are the ``positives`` other rows of its label with
    the highest scores. Each gets the ``negatives`` best rows of other labels
    that score between ``low`` and ``high`` percent of the positive. Ties go to
    the smaller id. Rows with a null id, label or vector, or with a component
    that is null or not finite, take no part, and vectors meet only those of
    their length. Rows that share an id count one by one, but never meet.
    """
    vector = F.col(vector_col).cast("array<double>")
    usable = rows.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), vector.alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("_anchor")).where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & _finite(F.col("vector"))).checkpoint()
    spark = rows.sparkSession
    found = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score double, negative_score double")
    lengths = usable.groupBy(F.size("vector").alias("length")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("_anchor").alias("anchors")).where("anchors > 0").collect()
    for length, count, anchors in lengths:
        blocks = -(-anchors // ANCHORS_PER_BLOCK)
        tasks = max(spark.sparkContext.defaultParallelism, count // ROWS_PER_TASK)
        same_length = usable.where(F.size("vector") == length).select("id", "label", "vector", "_anchor")
        for block in range(blocks):
            chosen = same_length.where(F.col("_anchor") & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)).drop("_anchor").toPandas()
            if len(chosen):
                found = found.union(_mine_block(same_length.drop("_anchor").coalesce(tasks), chosen, positives, negatives, low, high))
    return found


def _mine_block(rows: DataFrame, anchors, positives: int, negatives: int, low: int, high: int) -> DataFrame:
    """The negatives of one block of anchors, a pandas frame."""
    ids, labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
    vectors = np.stack(anchors["vector"].to_list())
    everything = np.full((len(ids), 1), np.inf)
    nearest = _best(rows, Search(ids, labels, vectors, -everything, everything, positives, True)).toPandas()
    # A window per positive; anchors with fewer have windows that take nothing.
    at = nearest["anchor"].to_numpy(), nearest["rank"].to_numpy() - 1
    windows = {edge: np.full((len(ids), positives), empty) for edge, empty in (("low", np.inf), ("high", -np.inf))}
    windows["low"][at], windows["high"][at] = low * nearest["score"], high * nearest["score"]
    wanted = rows.sparkSession.createDataFrame(
        [(int(a), int(r) - 1, int(ids[a]), int(p), float(s)) for a, r, p, s in nearest[["anchor", "rank", "id", "score"]].itertuples(index=False)],
        "anchor int, window int, anchor_id long, positive_id long, positive_score double")
    hard = _best(rows, Search(ids, labels, vectors, windows["low"], windows["high"], negatives, False))
    return hard.join(F.broadcast(wanted), ["anchor", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
