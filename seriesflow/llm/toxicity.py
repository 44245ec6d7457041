"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors over word beginnings that labelled toxic texts favour.
The examples most similar by cosine vote with their similarity as weight. They
are found exactly with an inverted index whose blocks store the largest weight
of each term: a block is read only if its bound can still beat the examples
found so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.common import labelled_sample, row_blocks, text_bytes, text_or_empty

#: Lengths in bytes of the word beginnings that serve as terms. Inflected
#: words share the shorter ones.
PREFIXES = range(4, 9)
#: Letters in lower case, a blank for anything else.
_LETTERS = np.array([c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256)], np.uint8)
BLOCK_BYTES = 1 << 20


def _terms(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, terms) in blocks of whole texts: each word's beginnings, packed
    into integers. A word shorter than the first length is a term itself."""
    data, offsets = text_bytes(column)
    for first, last in row_blocks(offsets, BLOCK_BYTES):
        letters = _LETTERS[data[offsets[first]:offsets[last]]]
        ends = offsets[first:last + 1] - offsets[first]
        begins = letters != 32
        begins[1:] &= letters[:-1] == 32
        heads = ends[:-1][np.diff(ends) > 0]
        begins[heads] = letters[heads] != 32
        starts = np.flatnonzero(begins)
        rows = np.searchsorted(ends, starts, "right") - 1
        room = ends[rows + 1] - starts
        word, length = np.zeros(len(starts), np.uint64), np.zeros(len(starts), np.int64)
        inside = np.ones(len(starts), bool)
        for k in range(PREFIXES[-1]):
            letter = letters[np.minimum(starts + k, len(letters) - 1)]
            inside &= (letter != 32) & (k < room)
            length += inside
            word = (word << np.uint64(8)) | np.where(inside, letter, 0).astype(np.uint64)
        for size in PREFIXES:
            cut = np.uint64(0xFFFFFFFFFFFFFFFF << 8 * (8 - size) & 0xFFFFFFFFFFFFFFFF)
            held = slice(None) if size == PREFIXES[0] else length >= size
            yield first + rows[held], word[held] & cut


class Vocabulary:
    """Finds the positions of chosen terms by one look-up in a sparse table."""

    def __init__(self, terms: np.ndarray) -> None:
        self.terms, factor = terms, np.random.default_rng(0)
        while True:
            self.factor = np.uint64(factor.integers(1 << 62) * 2 + 1)
            slots = self._slots(terms)
            if len(np.unique(slots)) == len(terms):
                break
        self.table = np.full(1 << 21, -1, np.int16)
        self.table[slots] = np.arange(len(terms))

    def _slots(self, terms: np.ndarray) -> np.ndarray:
        return terms * self.factor >> np.uint64(64 - 21)

    def counts(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(rows, terms, counts) of the chosen terms in a column of texts."""
        size, pairs = max(len(self.terms), 1), [np.zeros(0, np.int64)]
        for rows, terms in _terms(column):
            found = self.table[self._slots(terms)]
            places = np.flatnonzero(found >= 0)
            chosen = found[places].astype(np.int64)
            same = self.terms[chosen] == terms[places]
            pairs.append(rows[places[same]] * size + chosen[same])
        pairs, n = np.unique(np.concatenate(pairs), return_counts=True)
        return pairs // size, pairs % size, n


def choose_terms(examples: DataFrame, terms: int) -> np.ndarray:
    """The ``terms`` terms most tied to label 1, by the log-likelihood ratio of
    the labels of the examples that hold them. Two thirds of these must have
    label 1, and the ratio must pass what chance gives among as many terms."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(1).to_numpy()
            for rows, terms in _terms(batch.column(0)):
                order = np.lexsort((rows, terms))
                rows, terms = rows[order], terms[order]
                once = np.append(True, (rows[1:] != rows[:-1]) | (terms[1:] != terms[:-1]))[:len(rows)]
                rows, terms = rows[once], terms[once]
                starts = np.flatnonzero(np.append(True, terms[1:] != terms[:-1])[:len(terms)])
                if len(starts):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(terms[starts].view(np.int64)), pa.array(np.add.reduceat(labels[rows], starts).astype(np.int64)),
                         pa.array(np.diff(np.append(starts, len(terms))))], ["term", "toxic", "n"])

    totals = examples.agg(F.count(F.lit(1)), F.sum("label")).first()
    if not totals[1] or totals[0] == totals[1]:
        return np.zeros(0, np.uint64)
    share = totals[1] / totals[0]
    n, toxic = F.col("n"), F.col("toxic")
    clean = n - toxic
    ratio = 2 * (toxic * F.log(toxic / n / share) + F.when(clean > 0, clean * F.log(clean / n / (1 - share))).otherwise(0))
    counted = (examples.select(F.col("text"), F.col("label").cast("long")).mapInArrow(count, "term long, toxic long, n long")
               .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n")))
    chance = 2 * np.log(max(counted.count(), 2))
    best = (counted.where((3 * toxic > 2 * n) & (ratio > chance)).orderBy(ratio.desc(), "term").limit(terms)
            .select("term").collect())
    return np.array([r[0] for r in best], np.int64).view(np.uint64)


class BlockMaxIndex:
    """Exact nearest examples by dot product over an inverted index."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], terms: int, block: int = 64) -> None:
        self.size, self.block = len(vectors), block
        blocks = -(-self.size // block)
        doc = np.repeat(np.arange(self.size), [len(t) for t, _ in vectors])
        term = np.concatenate([t for t, _ in vectors] or [np.zeros(0, int)]).astype(np.int64)
        weight = np.concatenate([w for _, w in vectors] or [np.zeros(0)])
        order = np.argsort(term * self.size + doc, kind="stable")
        self.docs, self.weights = doc[order], weight[order]
        self.highest = np.zeros((terms, blocks))
        np.maximum.at(self.highest, (term, doc // block), weight)
        lists = np.arange(terms)[:, None] * self.size + np.arange(blocks + 1) * block
        lists[:, -1] = np.arange(1, terms + 1) * self.size
        self.starts = np.searchsorted((term * self.size + doc)[order], lists)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples with the largest positive products, best first;
        the earlier example wins a tie within what has been read."""
        bounds = weights @ self.highest[terms]
        found, scores = np.zeros(0, np.int64), np.zeros(0)
        for b in np.argsort(-bounds, kind="stable").tolist():
            if bounds[b] <= 0 or len(scores) == k and bounds[b] <= scores[-1]:
                break
            sums = np.zeros(self.block)
            for t, w in zip(terms.tolist(), weights.tolist()):
                i, j = self.starts[t, b], self.starts[t, b + 1]
                sums[self.docs[i:j] - b * self.block] += w * self.weights[i:j]
            hit = np.flatnonzero(sums)
            found, scores = np.append(found, hit + b * self.block), np.append(scores, sums[hit])
            best = np.lexsort((found, -scores))[:k]
            found, scores = found[best], scores[best]
        return found, scores


def rising_rates(hits: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """hits / rows, with neighbours merged until no rate falls."""
    merged: list[list[float]] = []
    for h, n in zip(hits.tolist(), rows.tolist()):
        merged.append([h, n, 1])
        while len(merged) > 1 and merged[-2][0] * merged[-1][1] >= merged[-1][0] * merged[-2][1]:
            last = merged.pop()
            merged[-1] = [a + b for a, b in zip(merged[-1], last)]
    return np.repeat([h / n for h, n, _ in merged], [k for *_, k in merged])


class NearestExamples:
    """Labelled vectors, their index and the calibration of its votes."""

    def __init__(self, vocabulary: Vocabulary, idf: np.ndarray, examples: pd.DataFrame, neighbours: int) -> None:
        self.vocabulary, self.idf, self.neighbours = vocabulary, idf, neighbours
        blank = examples["terms"].str.len() == 0
        self.prior = (examples["label"].sum() + 1) / (len(examples) + 2)
        self.without = (examples["label"][blank].sum() + self.prior) / (blank.sum() + 1)
        held = examples[~blank].copy()
        held["first"] = held["terms"].str[0]  # examples that share terms meet in a block
        held = held.sort_values(["first", "id"])
        self.ids, self.labels = held["id"].to_numpy(), held["label"].to_numpy()
        vectors = [self.vector(np.array(t), np.array(n)) for t, n in zip(held["terms"], held["counts"])]
        self.index = BlockMaxIndex(vectors, len(idf))
        votes = np.array([self.vote(*v, leave=k)[0] for k, v in enumerate(vectors)])
        self.cuts = np.linspace(0, 1, 11)[1:-1]
        bins = np.searchsorted(self.cuts, votes, "right")
        toxic, rows = (np.bincount(bins, w, 10) for w in (self.labels, np.ones(len(bins))))
        self.rates = rising_rates(toxic + (np.arange(10) + 0.5) / 10, rows + 1)

    def vector(self, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights = (1 + np.log(counts)) * self.idf[terms]
        return terms, weights / np.sqrt((weights ** 2).sum())

    def vote(self, terms: np.ndarray, weights: np.ndarray, leave: int = -1) -> tuple[float, np.ndarray]:
        near, close = self.index.nearest(terms, weights, self.neighbours + (leave >= 0))
        near, close = near[near != leave], close[near != leave]
        return (float((close * self.labels[near]).sum() + 2 * self.prior) / (close.sum() + 2), near)

    def score(self, terms: np.ndarray, counts: np.ndarray) -> tuple[float, list[int]]:
        """The calibrated share of toxic votes, and the nearest examples."""
        share, near = self.vote(*self.vector(terms, counts))
        return float(self.rates[np.searchsorted(self.cuts, share, "right")]), self.ids[near[:5]].tolist()


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", max_examples: int = 12_000, terms: int = 1024,
        neighbours: int = 15, id_col: str = "doc_id", text_col: str = "text") -> NearestExamples:
    """Learn terms and examples from at most ``max_examples`` labelled
    documents; how rare a term is comes from all of ``docs``."""
    examples = labelled_sample(docs, labels, label_col, max_examples, id_col, text_col).checkpoint()
    vocabulary = Vocabulary(choose_terms(examples, terms))
    size = len(vocabulary.terms)

    def document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(size, np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            total += np.bincount(vocabulary.counts(batch.column(0))[1], minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array([*range(size), -1], pa.int32()), pa.array([*total, rows], pa.int64())], ["term", "n"])

    counts = dict(docs.select(text_or_empty(text_col)).mapInArrow(document_counts, "term int, n long").groupBy("term").sum("n").collect())
    idf = np.log((counts.get(-1, 0) + 1) / (np.array([counts.get(k, 0) for k in range(size)], float) + 1)) + 1

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [([], []) for _ in range(batch.num_rows)]
            for row, term, count in zip(*(c.tolist() for c in vocabulary.counts(batch.column(1)))):
                held[row][0].append(term)
                held[row][1].append(count)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array([h[0] for h in held], pa.list_(pa.int32())),
                 pa.array([h[1] for h in held], pa.list_(pa.int64()))], ["id", "label", "terms", "counts"])

    known = examples.mapInArrow(vectors, "id long, label int, terms array<int>, counts array<long>").toPandas()
    return NearestExamples(vocabulary, idf, known, neighbours)


def score(docs: DataFrame, model: NearestExamples, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score, evidence) of every row of ``docs``: the likelihood of label
    1 and the ids of the examples nearest to the text. A text without any of
    the terms, a null one too, gets the rate of such examples and no evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            scores, evidence = np.full(batch.num_rows, model.without), [[]] * batch.num_rows
            rows, terms, counts = model.vocabulary.counts(batch.column(1))
            held, starts = np.unique(rows, return_index=True)
            for row, i, j in zip(held.tolist(), starts.tolist(), [*starts[1:].tolist(), len(rows)]):
                scores[row], evidence[row] = model.score(terms[i:j], counts[i:j])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array(evidence, pa.list_(pa.int64()))], [id_col, "score", "evidence"])

    rows = docs.select(F.col(id_col).cast("long"), text_or_empty(text_col))
    return rows.mapInArrow(compute, f"`{id_col}` long, score double, evidence array<long>")
