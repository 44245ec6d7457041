"""Rule-based filtering with thresholds that follow each part of the corpus.

Fixed cut-offs fit one language or site and not the next. Here each language
and source gets a quantile sketch of every measure; the bounds are read from
the sketches and joined back to the documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.common import text_or_empty

SYMBOLS = b"#*$%&|<>"
WINDOW = 3

#: Measures that are judged, with the least distance from the quartiles that
#: counts as unusual. It keeps a part of the corpus where nearly all values
#: are equal from rejecting the first value that differs.
MEASURES = {"symbols_per_word": 0.05, "chars_per_word": 1.0, "dup_line_share": 0.5, "repeat_share": 0.3}
SCHEMA = "doc_id long, lang string, source string, n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"


def measure(text: bytes) -> tuple[int, int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words of
    a UTF-8 text. Words are cut at ASCII white space; lines without a word
    don't count."""
    words = text.split()
    dense = np.frombuffer(b"".join(words), np.uint8)
    chars = int(np.count_nonzero((dense & 0xC0) != 0x80))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    windows = list(zip(*(words[k:] for k in range(WINDOW))))
    repeated = 0
    counts = Counter(windows)
    if len(counts) < len(windows):
        again = np.fromiter((counts[w] > 1 for w in windows), bool, len(windows))
        inside = np.zeros(len(words), bool)
        for k in range(WINDOW):
            inside[k:k + len(again)] |= again
        repeated = int(inside.sum())
    return len(words), chars, symbols, len(lines), len(lines) - len(set(lines)), repeated


def measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
             source_col: str = "source") -> DataFrame:
    """The counts of :func:`measure` for every whole text."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([measure(t.as_py()) for t in batch.column(3)], np.int64).reshape(-1, 6)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], *(pa.array(c) for c in found.T)], [f.split()[0] for f in SCHEMA.split(", ")])

    rows = docs.select(F.col(id_col).cast("long"), F.col(lang_col).cast("string"), F.col(source_col).cast("string"),
                       text_or_empty(text_col).cast("binary"))
    return rows.mapInArrow(compute, SCHEMA)


def _bounds(sketch: Column, reach: float, slack: float) -> tuple[Column, Column]:
    low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
    far = F.greatest(F.lit(reach) * (high - low), F.lit(slack))
    return low - far, high + far


def quality_filter(docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50, reach: float = 3.0,
                   min_group: int = 200, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                   source_col: str = "source") -> DataFrame:
    """Each document's counts, ``base_failed`` and ``kept``.

    base_failed: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` percent of them in repeated windows. Others are kept
    if every measure lies within ``reach`` interquartile ranges of the
    quartiles of its language and source. The sketches leave out documents that
    fail the base rules. Groups of fewer than ``min_group`` documents use the
    merged sketches of their language, and those of all languages if these are
    few too. Null languages and sources are groups of their own.
    """
    words = F.greatest(F.col("n_words"), F.lit(1))
    counted = measures(docs, id_col, text_col, lang_col, source_col).withColumns({
        "base_failed": (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")),
        "symbols_per_word": F.col("n_symbols") / words, "chars_per_word": F.col("word_chars") / words,
        "dup_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeat_share": F.col("n_repeat_words") / words}).checkpoint()

    sketches = counted.where(~F.col("base_failed")).groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES)).checkpoint()
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(m).alias(m) for m in MEASURES)]

    def limits(table: DataFrame, prefix: str, *keys: str) -> DataFrame:
        ends = {f"{prefix}_{m}": F.struct(*(e.alias(x) for e, x in zip(_bounds(F.col(m), reach, slack), ("low", "high"))))
                for m, slack in MEASURES.items()}
        return table.where(F.col("n") >= (min_group if keys else 1)).select(
            *(F.col(k).alias(f"{prefix}_{k}") for k in keys), *(c.alias(name) for name, c in ends.items()))

    own = limits(sketches, "own", "lang", "source")
    by_lang = limits(sketches.groupBy("lang").agg(*merged), "lang", "lang")
    overall = limits(sketches.groupBy().agg(*merged), "all")
    judged = (counted
              .join(own, F.col("lang").eqNullSafe(F.col("own_lang")) & F.col("source").eqNullSafe(F.col("own_source")), "left")
              .join(by_lang, F.col("lang").eqNullSafe(F.col("lang_lang")), "left")
              .join(F.broadcast(overall), F.lit(True), "left"))
    usual = F.lit(True)
    for m in MEASURES:
        span = F.coalesce(f"own_{m}", f"lang_{m}", f"all_{m}")
        usual &= F.col(m).between(span["low"], span["high"])
    return judged.select(
        F.col("doc_id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & F.coalesce(usual, F.lit(True))).alias("kept"), *MEASURES)
