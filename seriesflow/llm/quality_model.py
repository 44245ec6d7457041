"""Document quality from passages, with labels on whole documents only.

Every passage is encoded by how its characters follow each other and how much
it repeats itself. A small network learns, from the labels of the documents,
which passages matter (gated attention) and scores their weighted mean.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.common import labelled_sample, row_blocks, text_bytes, text_or_empty

PASSAGE = 1024  # bytes
BUCKETS = 1024
BLOCK_BYTES = 1 << 20
FEATURES = 8 * 8 + 3


def _kinds() -> np.ndarray:
    """The class of each byte: lower case, upper case, digit, blank, line end,
    sentence mark, other mark, part of a longer character."""
    kinds = np.full(256, 6, np.int64)
    for kind, chars in enumerate((range(97, 123), range(65, 91), range(48, 58), b" \t", b"\n\r", b".,;:?'\"-()", (), range(128, 256))):
        kinds[list(chars)] = kind
    return kinds


KINDS = _kinds()


def encode(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, rows, row of each passage, features of each passage) in
    blocks of whole texts. An empty text is one passage without characters."""
    data, offsets = text_bytes(column)
    for first, last in row_blocks(offsets, BLOCK_BYTES):
        block = data[offsets[first]:offsets[last]]
        starts = offsets[first:last] - offsets[first]
        sizes = np.diff(offsets[first:last + 1])
        pieces = np.maximum(1, -(-sizes // PASSAGE))
        row = np.repeat(np.arange(last - first), pieces)
        total = len(row)
        base = np.cumsum(pieces) - pieces
        length = np.minimum(sizes[row] - (np.arange(total) - base[row]) * PASSAGE, PASSAGE)
        passage = np.repeat(np.arange(total), length)
        kinds = KINDS[block]
        same = passage[1:] == passage[:-1] if len(block) else np.zeros(0, bool)
        pairs = np.bincount((passage[1:] * 64 + kinds[:-1] * 8 + kinds[1:])[same], minlength=64 * total).reshape(total, 64)
        distinct = np.zeros(total)
        if len(block) > 8:
            wide = np.lib.stride_tricks.sliding_window_view(block, 8).copy().view(np.uint64).ravel()
            bucket = (wide * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(54)).astype(np.int64)
            seen = np.zeros((total, BUCKETS), bool)
            seen[passage[:len(bucket)], bucket] = True
            distinct = seen.sum(axis=1)
        n = np.maximum(length, 1)
        expected = BUCKETS * (1 - np.exp(-n / BUCKETS))
        yield first, last - first, row, np.column_stack(
            [np.sqrt(pairs / n[:, None]), distinct / expected, np.log1p(length) / 7, np.log1p(sizes[row]) / 10]).astype(np.float32)
        del starts


class GatedAttention:
    """Multiple-instance network: p = sigmoid(c . sum(a_k h_k) + b), where
    h = tanh(Wx) and a = softmax(w . (tanh(Vh) * sigmoid(Uh)))."""

    def __init__(self, features: int, hidden: int = 24, gate: int = 12, seed: int = 0) -> None:
        draw = np.random.default_rng(seed)
        self.mean, self.scale = np.zeros(features), np.ones(features)
        self.weights = {"W": draw.normal(0, features ** -0.5, (features, hidden)), "V": draw.normal(0, hidden ** -0.5, (hidden, gate)),
                        "U": draw.normal(0, hidden ** -0.5, (hidden, gate)), "w": draw.normal(0, gate ** -0.5, gate),
                        "c": draw.normal(0, hidden ** -0.5, hidden), "b": np.zeros(1)}

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """``starts`` holds the first passage of each document."""
        p = self.weights
        sizes = np.diff(np.append(starts, len(x)))
        x = np.clip((x - self.mean) / self.scale, -6, 6)
        h = np.tanh(x @ p["W"])
        t, s = np.tanh(h @ p["V"]), 1 / (1 + np.exp(-(h @ p["U"])))
        e = (t * s) @ p["w"]
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, starts), sizes))
        a = e / np.repeat(np.add.reduceat(e, starts), sizes)
        z = np.add.reduceat(a[:, None] * h, starts)
        return {"x": x, "h": h, "t": t, "s": s, "a": a, "z": z, "p": 1 / (1 + np.exp(-(z @ p["c"] + p["b"]))), "n": sizes}

    def fit(self, x: np.ndarray, starts: np.ndarray, labels: np.ndarray, steps: int = 600, rate: float = 0.01, decay: float = 1e-4) -> None:
        """Minimise the log loss with Adam over all documents at once."""
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            f, p = self.forward(x, starts), self.weights
            out = (f["p"] - labels) / len(labels)
            back = np.repeat(out, f["n"])
            pull = f["h"] @ p["c"]  # what each passage adds to its document's logit
            de = back * f["a"] * (pull - np.repeat(f["z"] @ p["c"], f["n"]))
            dt, ds = de[:, None] * p["w"] * f["s"] * (1 - f["t"] ** 2), de[:, None] * p["w"] * f["t"] * f["s"] * (1 - f["s"])
            dh = (back * f["a"])[:, None] * p["c"] + dt @ p["V"].T + ds @ p["U"].T
            grads = {"W": f["x"].T @ (dh * (1 - f["h"] ** 2)), "V": f["h"].T @ dt, "U": f["h"].T @ ds,
                     "w": (f["t"] * f["s"]).T @ de, "c": f["z"].T @ out, "b": np.array([out.sum()])}
            for k, g in grads.items():
                g = g + decay * p[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g ** 2
                p[k] = p[k] - rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "quality", max_examples: int = 6_000,
        id_col: str = "doc_id", text_col: str = "text") -> GatedAttention:
    """Train on all passages of at most ``max_examples`` labelled documents."""
    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, rows, row, x in encode(batch.column(1)):
                texts = np.split(x, np.flatnonzero(np.diff(row)) + 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(2).slice(first, rows), pa.array([t.ravel() for t in texts], pa.list_(pa.float32()))], ["label", "x"])

    sample = labelled_sample(docs, labels, label_col, max_examples, id_col, text_col)
    known = sample.mapInArrow(passages, "label int, x array<float>").toPandas()
    model = GatedAttention(FEATURES)
    if len(known):
        x = [np.asarray(v).reshape(-1, FEATURES) for v in known["x"]]
        starts = np.cumsum([0, *(len(v) for v in x[:-1])])
        model.fit(np.concatenate(x).astype(float), starts, known["label"].to_numpy(float))
    return model


def score(docs: DataFrame, model: GatedAttention, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) of every row: the likelihood of label 1, from the whole
    text. Null texts score like empty ones."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, rows, row, x in encode(batch.column(1)):
                starts = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, rows), pa.array(model.forward(x, starts)["p"].astype(float))], [id_col, "score"])

    rows = docs.select(F.col(id_col).cast("long"), text_or_empty(text_col))
    return rows.mapInArrow(compute, f"`{id_col}` long, score double")
