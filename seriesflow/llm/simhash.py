"""Near-duplicate detection by SimHash fingerprints.

Documents whose 64-bit fingerprints differ in few bits are linked, and linked
documents form one component. The search for such pairs follows the general
pigeonhole principle: the bits are cut into partitions, and each fingerprint
gives every partition a distance of its own, so that any fingerprint within
reach agrees with it in one partition up to that distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.common import connected_components

BITS = 64
SEED = 42
#: Cost of comparing one candidate, against that of sending one probe.
COMPARE = 0.05


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text: words split at ASCII white space, A-Z lower-cased,
    shingles of ``shingle`` words (all words where there are fewer); a bit is
    set if it is in over half of the shingles' hashes. No words give 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.concatenate(([0], np.cumsum([len(w) + 1 for w in words])))
    count = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    first, last = starts[:count].tolist(), (starts[-count:] - 1).tolist()
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(first, last)), np.uint64, count)
    value = 0
    for low in range(8):  # each byte of the masked hashes counts one bit
        lanes = (hashes >> np.uint64(low)) & np.uint64(0x0101010101010101)
        totals = np.zeros(8, np.int64)
        for at in range(0, count, 255):
            packed = lanes[at:at + 255].sum(dtype=np.uint64)
            totals += np.frombuffer(packed.tobytes(), np.uint8)
        for byte in np.flatnonzero(2 * totals > count).tolist():
            value |= 1 << (8 * byte + low)
    return value


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """(id, fingerprint) of each row; the fingerprint is a signed long."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(compute, "id long, fingerprint long")


def _bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _bit_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """How often each pair of bits is set together, over all fingerprints."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS, BITS), np.int64)
        rows = 0
        for batch in batches:
            bits = _bits(batch["fingerprint"].to_numpy()).astype(np.float32)
            total += (bits.T @ bits).astype(np.int64)
            rows += len(bits)
        yield pd.DataFrame({"bit": range(BITS), "n": rows, "together": total.tolist()})

    counted = prints.mapInPandas(count, "bit int, n long, together array<long>")
    sums = [F.sum(F.col("together")[k]).alias(f"b{k}") for k in range(BITS)]
    rows = sorted(counted.groupBy("bit").agg(F.sum("n").alias("n"), *sums).collect())
    return (rows[0][1], np.array([r[2:] for r in rows], float)) if rows else (0, np.zeros((BITS, BITS)))


def group_bits(rows: int, together: np.ndarray, parts: int) -> list[list[int]]:
    """Cut the bits into ``parts`` groups of correlated bits, so that what is
    left between groups is as independent as can be."""
    share = np.diag(together) / max(rows, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(together / max(rows, 1) - np.outer(share, share)) / np.outer(spread, spread)
    left, groups = set(range(BITS)), []
    for k in range(parts):
        size = len(left) // (parts - k)
        group = [max(left, key=lambda b: (related[b, sorted(left)].sum(), -b))]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda b: (related[b, group].sum(), -b)))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def part_values(values: np.ndarray, group: list[int]) -> np.ndarray:
    """The bits of one group, packed into an integer."""
    out = np.zeros(len(values), np.int64)
    for k, bit in enumerate(group):
        out |= ((values >> bit) & 1) << k
    return out


def expected_candidates(bits: np.ndarray, shares: np.ndarray, rows: int, distance: int) -> np.ndarray:
    """For each fingerprint, how many others to expect within 0..distance of
    it in one group, from the share of fingerprints with each bit set."""
    agree = np.where(bits == 1, shares, 1 - shares)
    exactly = np.zeros((len(bits), distance + 1))
    exactly[:, 0] = 1
    for k in range(bits.shape[1]):
        p = agree[:, k:k + 1]
        moved = exactly * p
        moved[:, 1:] += exactly[:, :-1] * (1 - p)
        exactly = moved
    return rows * np.cumsum(exactly, axis=1)


def allocate(costs: list[np.ndarray], budget: int) -> np.ndarray:
    """Choose each group's distance, per fingerprint, by dynamic programming.

    ``costs[g][:, d]`` is the cost of searching group g up to distance d - 1,
    where -1 leaves the group out. Distances add up to ``budget``, which the
    pigeonhole principle needs: the searched bits differ in more places than
    that plus the number of groups otherwise. Returns (fingerprints, groups).
    """
    rows, parts = len(costs[0]), len(costs)
    top = costs[0].shape[1]
    width = budget + parts + 1  # sums run from -parts to budget
    best = np.full((rows, width), np.inf)
    best[:, 0] = 0
    picks = []
    for cost in costs:
        options = np.full((top, rows, width), np.inf)
        for d in range(min(top, width)):
            options[d, :, d:] = best[:, :width - d] + cost[:, d:d + 1]
        picks.append(options.argmin(axis=0))
        best = options.min(axis=0)
    chosen = np.zeros((rows, parts), np.int64)
    at = np.full(rows, width - 1)
    for g in range(parts - 1, -1, -1):
        chosen[:, g] = picks[g][np.arange(rows), at]
        at -= chosen[:, g]
    return chosen - 1


def near_pairs(prints: DataFrame, distance: int) -> DataFrame:
    """(a, b), a < b: the pairs of different fingerprints at ``distance`` bits
    or less. ``prints`` holds each fingerprint once."""
    rows, together = _bit_counts(prints)

    def cost(parts: int) -> float:
        """Fewer, wider groups send more probes and meet fewer strangers."""
        width, spare = BITS // parts, distance - parts + 1
        probes = sum(comb(width, d) for g in range(parts) for d in range((spare + g) // parts + 1))
        return probes * (1 + COMPARE * rows / 2.0 ** width)

    parts = min(range(1, distance + 2), key=cost)
    groups = group_bits(rows, together, parts)
    shares = [np.clip(np.diag(together)[g] / max(rows, 1), 1e-4, 1 - 1e-4) for g in groups]

    def flips(group: int, d: int) -> np.ndarray:
        places = combinations(range(len(groups[group])), d)
        return np.array([sum(1 << k for k in chosen) for chosen in places], np.int64)

    def keys(batches: Iterator[pd.DataFrame], probe: bool) -> Iterator[pd.DataFrame]:
        for batch in batches:
            whole = batch["fingerprint"].to_numpy()
            for at in range(0, len(whole), 2000):
                values = whole[at:at + 2000]
                packed = [part_values(values, g) for g in groups]
                if not probe:
                    for g in range(parts):
                        yield pd.DataFrame({"part": np.int32(g), "bits": packed[g], "found": values})
                    continue
                bits = _bits(values)
                costs = []
                for g, group in enumerate(groups):
                    met = COMPARE * expected_candidates(bits[:, group], shares[g], rows, distance)
                    sent = np.cumsum([comb(len(group), d) for d in range(distance + 1)])
                    costs.append(np.hstack([np.zeros((len(values), 1)), met + sent]))
                chosen = allocate(costs, distance - parts + 1)
                for g, d in product(range(parts), range(distance + 1)):
                    rows_in = np.flatnonzero(chosen[:, g] >= d)
                    if len(rows_in):
                        masks = flips(g, d)
                        yield pd.DataFrame({
                            "part": np.int32(g), "bits": (packed[g][rows_in, None] ^ masks).ravel(),
                            "fingerprint": np.repeat(values[rows_in], len(masks))})

    index = prints.mapInPandas(lambda it: keys(it, False), "part int, bits long, found long")
    probes = prints.mapInPandas(lambda it: keys(it, True), "part int, bits long, fingerprint long")
    close = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("found"))) <= distance
    return (probes.join(index, ["part", "bits"]).where((F.col("fingerprint") < F.col("found")) & close)
            .select(F.col("fingerprint").alias("a"), F.col("found").alias("b")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    distance: int = 3) -> DataFrame:
    """(id, fingerprint, component_id) of each row of ``docs``.

    Rows are linked when their fingerprints differ in ``distance`` bits or
    less; component_id is the smallest id that links reach. Null and blank
    texts share the fingerprint 0 and are linked like any others. Rows with a
    null or repeated id each keep a row. Equal fingerprints are searched once,
    so copies cost nothing beyond their own row.
    """
    prints = fingerprints(docs, id_col, text_col, shingle).checkpoint()
    smallest = prints.groupBy("fingerprint").agg(F.min("id").alias("low")).checkpoint()
    nodes = connected_components(near_pairs(smallest.select("fingerprint"), distance), "a", "b")
    labelled = smallest.join(nodes, F.col("fingerprint") == F.col("node"), "left").select(
        F.col("fingerprint").alias("_print"), "low", F.coalesce("component", "fingerprint").alias("_root"))
    roots = labelled.groupBy("_root").agg(F.min("low").alias("component_id"))
    labels = labelled.join(roots, "_root").select("_print", "component_id")
    return (prints.join(labels, F.col("fingerprint") == F.col("_print"))
            .select(F.col("id").alias(id_col), "fingerprint", "component_id"))
