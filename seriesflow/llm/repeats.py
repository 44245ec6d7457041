"""Removal of long byte strings that occur earlier in the corpus.

A byte goes if a string of ``length`` bytes that covers it also starts earlier.
Three steps keep the work in proportion to what repeats:

1. Every window of ``length`` bytes picks the least hash among the shorter
   strings in it. Equal windows pick equal strings, so windows are compared
   only where they share one. Neighbouring windows with the same pick form a
   stretch.
2. Of equal stretches all but the first go. A stretch whose pick occurs in no
   other stretch stays.
3. The text of what is left meets by pick. Its suffixes are sorted, and
   windows that stand together in that order are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seriesflow.llm.common import row_blocks, text_bytes, text_or_empty
from seriesflow.llm.suffixes import suffix_order

BLOCK_BYTES = 1 << 20
#: Bytes of the texts that are sorted together, unless one pick has more.
SORT_BYTES = 1 << 20
SPACE, END = 32, 255  # no byte of UTF-8 text is 255
_MIX = np.random.default_rng(5).integers(1 << 62, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEPS = [np.uint64(int(x) * 2 + 1) for x in np.random.default_rng(6).integers(1 << 62, size=16)]


def string_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each position on; a power of two."""
    value, width, step = _MIX[data], 1, 0
    while width < size:
        value = value[:-width] * _STEPS[step] + value[width:]
        value ^= value >> np.uint64(29)
        width, step = 2 * width, step + 1
    return value * _STEPS[-1]


def windowed_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours."""
    have = 1
    while 2 * have <= width:
        values, have = np.minimum(values[:-have], values[have:]), 2 * have
    return np.minimum(values[:len(values) - (width - have)], values[width - have:]) if have < width else values


def stretches(data: np.ndarray, ends: np.ndarray, length: int, size: int) -> tuple[np.ndarray, ...]:
    """(row, start, windows, pick) of the stretches in texts back to back."""
    empty = np.zeros(0, np.int64)
    if len(data) < length:
        return empty, empty, empty, empty
    hashes = string_hashes(data, size)
    # The position settles ties, so that the pick depends on the window alone.
    ranked = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    least = windowed_least(ranked, length - size + 1)
    row = np.repeat(np.arange(len(ends) - 1), np.diff(ends))[:len(least)]
    inside = np.arange(len(least)) + length <= ends[row + 1]
    new = np.append(True, (least[1:] != least[:-1]) | (row[1:] != row[:-1]))
    starts = np.flatnonzero(new & inside)
    stops = np.append(np.flatnonzero(new), len(least))
    stops = stops[np.searchsorted(stops, starts, "right")]
    stops = np.minimum(stops, ends[row[starts] + 1] - length + 1)
    pick = hashes[(least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)].view(np.int64)
    return row[starts], starts - ends[row[starts]], stops - starts, pick


def _first_copies(texts: DataFrame, length: int, size: int) -> DataFrame:
    """(id, start, windows, pick, content, known) of every stretch.

    Copies of a stretch within one batch are ``known`` to repeat and only pass
    through, so a stretch that is everywhere meets itself once per batch.
    """
    names = ["id", "start", "windows", "pick", "content", "known"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            data, offsets = text_bytes(batch.column(1))
            parts = []
            for first, last in row_blocks(offsets, BLOCK_BYTES):
                block = data[offsets[first]:offsets[last]]
                row, start, windows, pick = stretches(block, offsets[first:last + 1] - offsets[first], length, size)
                at = offsets[first + row] - offsets[first] + start
                raw, digest = block.tobytes(), xxhash.xxh3_64_intdigest
                content = np.fromiter((digest(raw[a:b]) for a, b in zip(at.tolist(), (at + windows + length - 1).tolist())), np.uint64, len(at))
                parts.append((ids[first + row], start, windows, pick, content.view(np.int64)))
            if not parts:
                continue
            doc, start, windows, pick, content = map(np.concatenate, zip(*parts))
            order = np.lexsort((start, doc, content, pick))
            doc, start, windows, pick, content = (c[order] for c in (doc, start, windows, pick, content))
            again = np.append(False, (pick[1:] == pick[:-1]) & (content[1:] == content[:-1]))[:len(doc)]
            lead = np.maximum.accumulate(np.where(again, 0, np.arange(len(doc))))
            known = again & ((doc != doc[lead]) | (start != start[lead]))
            # Known repeats that touch are one span, under a key of their own.
            held = np.flatnonzero(known)
            held = held[np.lexsort((start[held], doc[held]))]
            a, b = start[held], start[held] + windows[held]
            new = np.append(True, (doc[held][1:] != doc[held][:-1]) | (a[1:] > b[:-1]))[:len(held)]
            spans = np.flatnonzero(new)
            stop = np.maximum.reduceat(b, spans) if len(spans) else b
            free = ~known
            columns = [np.concatenate(c) for c in (
                (doc[free], doc[held][spans]), (start[free], a[spans]), (windows[free], stop - a[spans]),
                (pick[free], content[held][spans] ^ a[spans] ^ (doc[held][spans] << 20)), (content[free], content[held][spans]),
                (np.zeros(free.sum(), bool), np.ones(len(spans), bool)))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return texts.mapInArrow(find, "id long, start long, windows long, pick long, content long, known boolean")


def first_equal_windows(fragments: list[bytes], length: int) -> np.ndarray:
    """For every window of ``length`` bytes, fragment after fragment, the
    number of the first equal one. Suffixes are sorted from each blank on."""
    data = np.frombuffer(b"\xff".join(fragments) + b"\xff" * (length + 1), np.uint8)
    sizes = np.array([len(f) for f in fragments])
    stops = np.cumsum(sizes + 1) - 1
    begins = stops - sizes
    counts = np.maximum(sizes - length + 1, 0)
    windows = np.repeat(begins - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    tokens = np.flatnonzero((data[:stops[-1]] == SPACE) | (data[:stops[-1]] == END)) if len(stops) else np.zeros(0, np.int64)
    tokens = np.append(tokens, stops[-1])
    blanks = data[tokens] == SPACE

    raw = data.tobytes()
    names = [raw[a:b + (raw[b] == SPACE)] if blank else b"" for a, b, blank in zip(tokens.tolist(), tokens[1:].tolist(), blanks.tolist())]
    numbers = {name: k for k, name in enumerate(sorted(set(names) | {b""}), 1)}
    order = suffix_order(np.array([*map(numbers.__getitem__, names), 0], np.int64))
    places = tokens[order]

    common = np.zeros(len(order), np.int64)  # bytes shared with the suffix before
    for at in range(1, len(order), 20_000):
        one, two = places[at - 1:at + 19_999], places[at:at + 20_000]
        one = one[:len(two)]
        rows = np.lib.stride_tricks.sliding_window_view(data, length)
        differ = rows[np.minimum(one, len(rows) - 1)] != rows[np.minimum(two, len(rows) - 1)]
        common[at:at + len(two)] = np.where(differ.any(axis=1), differ.argmax(axis=1), length)

    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    token = np.searchsorted(tokens, windows)
    lead = np.minimum(tokens[token] - windows, length)  # bytes before the first blank
    key = np.zeros(len(windows), np.uint64)
    by_lead = np.argsort(lead, kind="stable")
    bounds = np.searchsorted(lead[by_lead], np.arange(length + 2))
    for size in range(length + 1):
        rows = by_lead[bounds[size]:bounds[size + 1]]
        if len(rows):
            together = np.cumsum(common < length - size)  # suffixes equal that far
            own = together[rank[token[rows]]] if size < length else np.zeros(len(rows), np.int64)
            key[rows] = own.astype(np.uint64) * np.uint64(length + 1) + np.uint64(size)
    for k in range(length):  # the bytes before the blank
        rows = by_lead[bounds[k + 1]:]
        key[rows] = (key[rows] ^ _MIX[data[windows[rows] + k]]) * _STEPS[0]
        key[rows] ^= key[rows] >> np.uint64(32)
    _, first, inverse = np.unique(key, return_index=True, return_inverse=True)
    return first[inverse]


def _sorted_repeats(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """(id, start, windows) of repeated windows; rows come sorted by pick."""
    def settle(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        rows.sort(key=lambda r: r[1:3])
        first = first_equal_windows([r[3] for r in rows], length)
        counts = np.array([len(r[3]) - length + 1 for r in rows])
        row = np.repeat(np.arange(len(rows)), counts)
        at = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        ids, begins = np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
        place = begins[row] + at
        # Rows that share an id hold the same place more than once.
        again = (ids[row[first]] != ids[row]) | (place[first] != place)
        edge = np.append(True, (again[1:] != again[:-1]) | (row[1:] != row[:-1]))
        starts = np.flatnonzero(edge)
        sizes = np.diff(np.append(starts, len(row)))[again[starts]]
        starts = starts[again[starts]]
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[row[starts]]), pa.array(place[starts]), pa.array(sizes)], ["id", "start", "windows"])

    held, size = [], 0
    for batch in batches:
        for row in zip(*(batch.column(k).to_pylist() for k in range(4))):
            if size > SORT_BYTES and row[0] != held[-1][0]:
                yield settle(held)
                held, size = [], 0
            held.append(row)
            size += len(row[3])
    if held:
        yield settle(held)


def _fragments(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """(pick, id, start, fragment): the bytes of each stretch of a text."""
    for batch in batches:
        rows = []
        for doc, text, places in zip(*(batch.column(name) for name in ("id", "text", "places"))):
            doc, raw = doc.as_py(), text.as_py().encode()
            for place in places.as_py():
                fragment = raw[place["start"]:place["start"] + place["windows"] + length - 1]
                if len(fragment) >= length:
                    rows.append((place["pick"], doc, place["start"], fragment))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, kind) for c, kind in zip(zip(*rows) if rows else [[]] * 4, kinds)], ["pick", "id", "start", "fragment"])


def repeated_spans(texts: DataFrame, length: int, size: int) -> DataFrame:
    """(id, start, windows): runs of windows that also start earlier.

    Fragments are cut from ``texts`` with all its columns, so that a caller who
    joins the spans to ``texts`` by id reads the same exchange again.
    """
    equal = Window.partitionBy("pick", "content").orderBy("id", "start")
    shared = Window.partitionBy("pick").orderBy("content", "id", "start").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    own = F.struct("id", "start")
    found = (_first_copies(texts.select("id", "text"), length, size)
             .withColumn("alone", F.first("content").over(shared) == F.last("content").over(shared))
             .withColumn("again", F.col("known") | (F.first(own).over(equal) != own))
             .where("again or not alone").select("id", "start", "windows", "pick", "again").checkpoint())
    places = found.where("not again").groupBy("id").agg(F.collect_set(F.struct("start", "windows", "pick")).alias("places"))
    cut = (texts.join(places, "id").mapInArrow(lambda batches: _fragments(batches, length), "pick long, id long, start long, fragment binary")
           .repartition("pick").sortWithinPartitions("pick"))
    compared = cut.mapInArrow(lambda batches: _sorted_repeats(batches, length), "id long, start long, windows long")
    return found.where("again").select("id", "start", "windows").union(compared)


def remove_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text",
                   pick_bytes: int = 32) -> DataFrame:
    """(id, text, n_bytes, n_removed, n_spans, kept, row) of every row of
    ``docs``; ``row`` holds its columns other than the text.

    ``kept`` holds the remaining UTF-8 bytes. ``text`` is the same as text,
    less the parts of characters that a cut left behind. Earlier means in a
    document with a smaller id, or further ahead in the same one. Null texts
    are empty. A null id counts as the smallest. Rows that share an id are
    judged as one document, and lose the same places.
    """
    lowest = -(1 << 63)
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(lowest)).alias("id"), text_or_empty(text_col).alias("text"),
                        F.struct(id_col, *(c for c in docs.columns if c not in (id_col, text_col))).alias("row"))
    spans = repeated_spans(texts, length, pick_bytes).groupBy("id").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1), batch.column(3)):
                raw = text.as_py().encode()
                kept, at, removed, runs = [], 0, 0, 0
                for start, stop in sorted((s["start"], min(s["start"] + s["windows"] + length - 1, len(raw))) for s in spans.as_py() or ()):
                    if stop <= at and runs:
                        continue
                    if start > at or not runs:
                        kept.append(raw[at:start])
                        runs += 1
                    removed += stop - max(start, at)
                    at = stop
                rows.append((b"".join((*kept, raw[at:])), len(raw), removed, runs))
            kept, total, removed, runs = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([k.decode(errors="ignore") for k in kept], pa.string()),
                 *(pa.array(c, pa.int64()) for c in (total, removed, runs)), pa.array(kept, pa.binary()), batch.column(2)],
                ["id", "text", "n_bytes", "n_removed", "n_spans", "kept", "row"])

    schema = StructType.fromDDL("id long, text string, n_bytes long, n_removed long, n_spans long, kept binary")
    done = texts.join(spans, "id", "left").mapInArrow(cut, schema.add("row", texts.schema["row"].dataType))
    return done.withColumn("id", F.nullif("id", F.lit(lowest))).withColumnRenamed("id", id_col)
