"""Detection of benchmark items in training documents.

Rare word sequences of the items are looked up in every document. Where enough
of them meet, Smith-Waterman alignment of the words scores how much of the item
is there, so that edited and paraphrased copies are found as well.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.common import row_blocks, text_bytes, text_or_empty

SEED = 3  # words
MATCH, MISMATCH, GAP = 2, -1, -1
BLOCK_BYTES = 1 << 20
#: Bytes of a lower-case text that belong to words: letters, digits and parts
#: of characters beyond ASCII.
_IN_WORD = np.array([97 <= c <= 122 or 48 <= c <= 57 or c > 127 for c in range(256)])
#: Scripts written without blanks, where each character is a word: the first
#: two bytes of Thai, Lao, Myanmar and Khmer, of kana and Chinese characters,
#: and of the rarer Chinese characters beyond them.
_ALONE = np.zeros(1 << 16, bool)
for _first, _low, _high in [(0xE0, 0xB8, 0xBB), (0xE1, 0x80, 0x82), (0xE1, 0x9E, 0x9F), *((b, 0x80, 0xBF) for b in range(0xE3, 0xEA)),
                            (0xF0, 0xA0, 0xBF)]:
    _ALONE[(_first << 8) + _low:(_first << 8) + _high + 1] = True
_MIX = np.random.default_rng(11).integers(1 << 62, size=(65, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_NEXT = [np.uint64(int(x) * 2 + 1) for x in np.random.default_rng(12).integers(1 << 62, size=SEED)]


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash, row) of each word in texts that lie back to back. Bytes from the
    64th of a word on are mixed alike at every place."""
    inside = _IN_WORD[data]
    new = inside.copy()
    new[1:] &= ~inside[:-1]
    heads = ends[:-1][np.diff(ends) > 0]
    new[heads] = inside[heads]
    wide = np.flatnonzero(data[:-1] >= 0xE0)
    alone = wide[_ALONE[(data[wide].astype(np.int64) << 8) + data[wide + 1]]]
    if len(alone):
        new[alone] = True
        after = alone + np.where(data[alone] >= 0xF0, 4, 3)
        after = after[after < len(data)]
        new[after] = inside[after]
    letters = np.flatnonzero(inside)
    starts = np.flatnonzero(new)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = np.flatnonzero(new[letters])
    place = np.minimum(np.arange(len(letters)) - np.repeat(first, np.diff(np.append(first, len(letters)))), 64)
    hashes = np.add.reduceat(_MIX[place, data[letters]], first)
    return hashes ^ (hashes >> np.uint64(31)), np.searchsorted(ends, starts, "right") - 1


def seeds_of(hashes: np.ndarray, size: int = SEED) -> np.ndarray:
    """One number for each ``size`` words in a row."""
    count = max(len(hashes) - size + 1, 0)
    value = np.zeros(count, np.uint64)
    for k, factor in enumerate(_NEXT[:size]):
        value += hashes[k:k + count] * factor
    return value * _NEXT[0]


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """The Smith-Waterman score of two word sequences as a share of the best
    the item can reach, and the end of the alignment in the passage."""
    steps = np.arange(len(passage) + 1) * -GAP
    row, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        score = np.maximum(row + GAP, 0)
        score[1:] = np.maximum(score[1:], row[:-1] + np.where(passage == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(score + steps) - steps  # gaps in the item
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best / (MATCH * max(len(item), 1)), end


class ItemIndex:
    """The words of benchmark items, and where each of their seeds stands. An
    item of fewer words than a seed is a seed as a whole."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        self.ids = [i for i, _ in items]
        self.items = [word_hashes(*text_bytes(pa.array([text])))[0] for _, text in items]
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.sizes = sorted({min(len(item), SEED) for item in self.items if len(item)})
        for k, item in enumerate(self.items):
            for at, seed in enumerate(self.seeds(item).tolist()):
                self.places[seed].append((k, at))
        self.keys = np.array(sorted(self.places), np.uint64)
        self.maybe = np.zeros(1 << 22, bool)  # a first look at the leading bits
        self.maybe[self.keys >> np.uint64(42)] = True

    @staticmethod
    def seeds(item: np.ndarray) -> np.ndarray:
        return seeds_of(item, min(len(item), SEED)) if len(item) else np.zeros(0, np.uint64)

    def _places(self, hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(place, key) of the seeds of ``size`` words that items hold too."""
        seeds = seeds_of(hashes, size)
        places = np.flatnonzero(self.maybe[seeds >> np.uint64(42)])
        places = places[rows[places] == rows[places + size - 1]]
        keys = np.minimum(np.searchsorted(self.keys, seeds[places]), len(self.keys) - 1)
        real = self.keys[keys] == seeds[places]
        return places[real], keys[real]

    def find(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """(first row, words, row of each word, places and keys of the seeds
        found) in blocks of whole texts."""
        data, offsets = text_bytes(column)
        for first, last in row_blocks(offsets, BLOCK_BYTES):
            hashes, rows = word_hashes(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
            found = [self._places(hashes, rows, size) for size in self.sizes] or [(np.zeros(0, np.int64),) * 2]
            places, keys = map(np.concatenate, zip(*found))
            order = np.argsort(places, kind="stable")
            yield first, hashes, rows, places[order], keys[order]


def _matches(index: ItemIndex, text: np.ndarray, places: list[int], keys: list[int], min_seeds: float,
             threshold: float) -> Iterator[tuple[int, float, int, int]]:
    """(item, score, first word, end) of each item found in a document."""
    starts = defaultdict(list)  # where an item would begin, by each seed
    for place, key in zip(places, keys):
        for item, at in index.places[int(index.keys[key])]:
            starts[item].append(place - at)
    for item, begins in starts.items():
        length = len(index.items[item])
        reach, need = length // 4 + 2, max(1, int(min_seeds * (length - SEED + 1)))
        begins = np.sort(begins)
        best, at = (0.0, 0), 0
        while at < len(begins):
            close = int(np.searchsorted(begins, begins[at] + reach, "right"))
            if close - at >= need:
                low = max(int(begins[at]) - reach, 0)
                score, end = align(index.items[item], text[low:int(begins[close - 1]) + length + reach])
                best = max(best, (score, low + end))
                at = close
            else:
                at += 1
        if best[0] >= threshold:
            yield item, best[0], max(best[1] - length, 0), best[1]


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.6, min_seeds: float = 0.15, common: float = 20.0,
               items_per_pass: int = 5_000, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """(id, item, score, first_word, end_word, item_words): each benchmark item found in a
    document, with the best of its places there.

    score is the share of the item's words that align, less gaps and edits.
    An item's seeds that more than ``common`` times as many documents hold as
    its median seed are no rare ones, and are left out. At least a share
    ``min_seeds`` of an item's seeds must lie near each other. Items are sent
    to the tasks ``items_per_pass`` at a time, with one pass over the documents
    for each such block. Null or empty texts hold no items. Items of one or two
    words are found wherever these stand, which says little by itself;
    item_words tells them apart. In scripts without blanks each character is a
    word. Items with a null id are left out.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.lower(text_or_empty(text_col)).alias("text"))
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.lower(text_or_empty("text")).alias("text")).where("item is not null")
    blocks = max(1, -(-items.count() // items_per_pass))
    names = [id_col, item_col, "score", "first_word", "end_word", "item_words"]
    schema = f"`{id_col}` long, `{item_col}` long, score double, first_word long, end_word long, item_words long"
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block)
        shared = spark.sparkContext.broadcast(ItemIndex(sorted(map(tuple, part.collect()))))

        def count(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            total = np.zeros(len(index.keys), np.int64)
            for batch in batches:
                for _, _, rows, places, keys in index.find(batch.column(1)):
                    once = np.unique(rows[places] * len(index.keys) + keys)  # a document counts once
                    total += np.bincount(once % max(len(index.keys), 1), minlength=len(index.keys))
            held = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["seed", "n"])

        counts = dict(texts.mapInArrow(count, "seed long, n long").groupBy("seed").sum("n").collect())
        rare = np.zeros(len(shared.value.keys), bool)
        for item in shared.value.items:
            keys = np.searchsorted(shared.value.keys, shared.value.seeds(item))
            held = np.array([counts.get(k, 0) for k in keys.tolist()])
            rare[keys[held <= common * max(np.median(held) if len(held) else 0, 1)]] = True

        def match(batches: Iterator[pa.RecordBatch], shared=shared, rare=rare) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                rows, ids = [], batch.column(0).to_pylist()
                for first, words, row, places, keys in index.find(batch.column(1)):
                    places, keys = places[rare[keys]], keys[rare[keys]]
                    docs, starts = np.unique(row[places], return_index=True)
                    begins, ends = np.searchsorted(row, docs), np.searchsorted(row, docs, "right")
                    for doc, i, j, a, b in zip(docs.tolist(), starts.tolist(), [*starts[1:].tolist(), len(places)], begins.tolist(), ends.tolist()):
                        found = _matches(index, words[a:b], (places[i:j] - a).tolist(), keys[i:j].tolist(), min_seeds, threshold)
                        rows += [(ids[first + doc], index.ids[item], *rest, len(index.items[item])) for item, *rest in found]
                kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 6, kinds)], names)

        found = found.union(texts.mapInArrow(match, schema))
    return found
