"""Packing of tokenised documents into sequences of bounded length.

Each sequence is filled by the minimum bin slack rule: among the lengths that
are left, the combination that fills it best is found by a subset-sum dynamic
programme on a bitset, and is then taken out. Sequences are planned on counts
of lengths alone, of which there are at most ``capacity``; the same filling is
repeated for as long as the counts allow, so the plan does not grow with the
documents.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from seriesflow.llm.common import rank_in_groups, text_or_empty

#: How byte-level vocabularies of this kind cut a text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words kept with their tokens; the store is emptied when it is full.
CACHED_WORDS = 500_000
#: Bits for the rank of a piece among those of its length; the length is above.
RANK_BITS = 48
#: Marks that a word's letters and digits never merge with.
MARKS = ".,;:!?#*$%&|<>()-"


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a byte-level vocabulary: printable
    Latin-1 characters for themselves, the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


@lru_cache(maxsize=2)
def _encoding(vocabulary: str) -> tiktoken.Encoding:
    """An encoder for a tokenizer file with a byte-level vocabulary whose ids
    follow the order of its merges."""
    model, letters = json.loads(vocabulary), _byte_letters()
    special = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
    ranks = {bytes(letters[c] for c in token): rank for token, rank in model["model"]["vocab"].items()
             if token not in special}
    return tiktoken.Encoding("corpus", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


class TokenBytes(dict):
    """Maps a word, cut at single spaces, to its token ids as 32-bit
    integers. Words repeat, so most need no tokenizer."""

    def __init__(self, vocabulary: str) -> None:
        super().__init__()
        self.encoding = _encoding(vocabulary)
        self.special = self.encoding.special_tokens_set

    def ids(self, text: str) -> bytes:
        return array("I", self.encoding.encode_ordinary(text)).tobytes()

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(MARKS)
        if stem != word and stem and stem[-1].isalpha():
            value = self[stem] + self.ids(word[len(stem):])
        else:
            value = self.ids(" " + word)
        self[word] = value
        return value

    def encode(self, text: str) -> bytes:
        """Ids of a whole text. A space between two visible characters always
        begins a token; a text with other runs of white space, or with a
        special token, is encoded in one piece."""
        if len(self) > CACHED_WORDS:
            self.clear()
        words = text.split(" ")
        if any(token in text for token in self.special):
            return array("I", self.encoding.encode(text, allowed_special=self.special)).tobytes()
        if not all(words) or any(w[0].isspace() for w in words):
            return self.ids(text)
        return self.ids(words[0]) + b"".join(map(self.__getitem__, words[1:]))


def token_pieces(docs: DataFrame, vocabulary_path: str, capacity: int = 1024, end_id: int = 2,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of each document's tokens.

    A document is its token ids and then ``end_id``. Longer documents than
    ``capacity`` are cut into full pieces, of which the first may be shorter.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()  # sent along: workers may not have the file

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = TokenBytes(vocabulary), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = memoryview(words.encode(text.as_py()) + end)
                total = len(ids) // 4
                cuts = [0, *range(total % capacity or capacity, total + 1, capacity)] if total > capacity else [0, total]
                rows += [(doc, k, a, b - a, zlib.crc32(ids[4 * a:4 * b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            columns = list(zip(*rows)) or [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("text"))
    return rows.mapInArrow(encode, "doc_id long, piece int, start long, length long, ids_crc32 long")


def fullest(counts: np.ndarray, room: int) -> list[int]:
    """Lengths, at most ``counts[length]`` of each, whose sum comes closest to
    ``room`` without passing it. Bit s of the set says that sum s is within
    reach; longer lengths are taken first, which leaves short ones for later."""
    reach, steps = 1, []
    within = (1 << room + 1) - 1
    for length in np.flatnonzero(counts[:room + 1])[::-1].tolist():
        for _ in range(min(int(counts[length]), room // length)):
            more = reach | reach << length & within
            if more == reach:
                break
            steps.append((length, reach))
            reach = more
        if reach >> room:
            break
    total, taken = reach.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> total & 1:
            taken.append(length)
            total -= length
    return taken


def plan_sequences(counts: np.ndarray) -> pd.DataFrame:
    """Fill sequences until no piece is left.

    ``counts[length]`` pieces are to be placed, and the last index is the
    capacity. A row of the plan places the pieces of one length with ranks
    from ``rank`` on: ``each`` to a sequence, beside each other at ``offset``,
    in ``copies`` sequences from ``sequence`` on.
    """
    left, capacity = counts.astype(np.int64), len(counts) - 1
    used, rows, sequence = np.zeros_like(left), [], 0
    longest = capacity
    while longest:
        if not left[longest]:
            longest -= 1
            continue
        left[longest] -= 1
        filling = np.bincount([longest, *fullest(left, capacity - longest)], minlength=capacity + 1)
        left[longest] += 1
        lengths = np.flatnonzero(filling)
        copies = int((left[lengths] // filling[lengths]).min())
        offset = 0
        for length in lengths.tolist():
            each = int(filling[length])
            rows.append((length, int(used[length]), each, sequence, copies, offset))
            offset += each * length
        used += filling * copies
        left -= filling * copies
        sequence += copies
    return pd.DataFrame(rows, columns=["length", "rank", "each", "sequence", "copies", "offset"])


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add sequence_id and offset to pieces of 1..``capacity`` tokens.

    Every piece gets a place of its own, and a sequence has no gaps. ``pieces``
    is read several times; it should be stored. Only the count of each length
    reaches the driver.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    plan = plan_sequences(counts)
    steps = {name: column.to_numpy(np.int64) for name, column in plan.sort_values(["length", "rank"]).items()}
    keys = (steps["length"] << RANK_BITS) + steps["rank"]
    names = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "_rank"))
            step = np.searchsorted(keys, (length << RANK_BITS) + rank, "right") - 1
            at, each = rank - steps["rank"][step], steps["each"][step]
            added = steps["sequence"][step] + at // each, steps["offset"][step] + at % each * length
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), *map(pa.array, added)], [*names, "sequence_id", "offset"])

    ranked = rank_in_groups(pieces.withColumn("_key", F.xxhash64(*names)), "length", "_key", "_rank").drop("_key")
    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return ranked.mapInArrow(place, schema)


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(docs: DataFrame, vocabulary_path: str | None = None, capacity: int = 1024, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise ``docs`` and pack them into sequences of ``capacity`` tokens.

    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id,
    offset. Null and empty texts are the end token alone. Rows with null or
    repeated ids are packed like others.
    """
    pieces = token_pieces(docs, vocabulary_path or default_vocabulary(), capacity, end_id, id_col, text_col)
    return pack(pieces.checkpoint(), capacity)
