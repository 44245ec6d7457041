"""Mixing sources to target weights, with a limit on how often text repeats.

Each source gets a share of the mix in proportion to its weight, but never more
than ``max_epochs`` times its own words. What such a source cannot take goes to
the others, again by weight. A source's documents then all repeat the whole
number of times that its target holds, and a seeded part of them once more.

The part is cut by value: documents stand in the order of a seeded hash, and
those up to the cut repeat once more, with one further document that brings the
source nearest to its target. So a document's repetitions follow from its hash
and its source's row in a small plan, texts are never shuffled, and a source may
hold most of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Plans of at most so many sources are broadcast; larger ones are joined.
BROADCAST_SOURCES = 100_000
#: Sizes are summed per source and hash range before the cut is searched; the
#: top 16 bits of the hash name the range.
_RANGE_BITS = 48


def _order(id_col: str, text_col: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))


def _fill(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add ``target`` to sources with ``source_size`` and ``weight``.

    Sources stand in the order in which a rising level, words per weight,
    fills them. If all before a source are full, the rest of the budget gives
    the level of the others; this rises up to the first source that does not
    fill and falls after it, so the largest one holds for all.
    """
    limit = F.col("source_size") * max_epochs
    rising = Window.orderBy(F.try_divide(limit, F.col("weight")).asc_nulls_last(), "source")
    everything = Window.partitionBy()
    full = F.coalesce(F.sum(limit).over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("source_size").over(everything) * F.lit(budget) - full
    open_weight = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    levels = sources.withColumn("_level", F.try_divide(left, open_weight))
    level = F.coalesce(F.max("_level").over(everything), F.lit(0.0))
    return levels.withColumn("target", F.least(limit.cast("double"), F.col("weight") * level)).drop("_level")


def _joined(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add each row's source plan, and whether the row stands up to the cut."""
    plan = plan.withColumnRenamed("source", "_planned")
    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    hash_range = F.shiftright("_order", _RANGE_BITS)
    before_cut = (hash_range < F.col("last_range")) | (
        (hash_range == F.col("last_range")) & (F.col("_order") <= F.col("last_order")))
    return rows.join(plan, F.col("source").eqNullSafe(F.col("_planned"))).withColumn(
        "_before_cut", F.coalesce(before_cut, F.lit(False)))


def plan_sources(rows: DataFrame, weights: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """One row per source: its size, target, whole repetitions, and which
    documents repeat once more.

    ``rows`` has (source, size, _order). Documents up to ``last_order`` in the
    hash range ``last_range`` repeat once more, as long as they fit whole; then
    ``extra_order``, the one whose size comes nearest to the words still due.
    """
    hash_range = F.shiftright("_order", _RANGE_BITS).alias("_range")
    ranges = rows.groupBy("source", hash_range).agg(F.sum("size").alias("_size"))
    sources = ranges.groupBy("source").agg(F.sum("_size").alias("source_size"))
    given = weights.select(F.col("source").alias("_given"), F.col("weight").cast("double").alias("weight"))
    weighed = sources.join(given, F.col("source").eqNullSafe(F.col("_given")), "left").drop("_given")
    filled = _fill(weighed.fillna(0.0, ["weight"]), budget, max_epochs).withColumn(
        "whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int"))
    filled = filled.withColumn("_rest", F.col("target") - F.col("whole") * F.col("source_size")).checkpoint()

    # The range of hashes in which the rest ends, then the document.
    need = filled.select(F.col("source").alias("_filled"), "_rest")
    before = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ends = (ranges.withColumn("_before", F.coalesce(F.sum("_size").over(before), F.lit(0)))
            .join(need, F.col("source").eqNullSafe(F.col("_filled")))
            .where("_before <= _rest and _rest < _before + _size")
            .select(F.col("source").alias("_ending"), F.col("_range").alias("last_range"), "_before", "_rest"))
    inside = rows.join(ends, F.col("source").eqNullSafe(F.col("_ending")) & (hash_range == F.col("last_range")))
    sizes = inside.groupBy("source", "last_range", "_before", "_rest", "_order").agg(F.sum("size").alias("_size"))
    upto = Window.partitionBy("source").orderBy("_order").rowsBetween(Window.unboundedPreceding, 0)
    reached = F.col("_before") + F.sum("_size").over(upto)
    fits = F.col("_reached") <= F.col("_rest")
    cuts = (sizes.withColumn("_reached", reached).groupBy(F.col("source").alias("_cut"), "last_range", "_before", "_rest")
            .agg(F.max(F.when(fits, F.col("_order"))).alias("last_order"), F.max(F.when(fits, F.col("_reached"))).alias("_reached"))
            .withColumn("_due", F.col("_rest") - F.coalesce("_reached", "_before")).drop("_before", "_rest", "_reached"))
    plan = filled.drop("_rest", "weight").join(cuts, F.col("source").eqNullSafe(F.col("_cut")), "left").drop("_cut").checkpoint()

    # Rows equal in id and text share a hash, so their sizes count together.
    left = (_joined(rows, plan).where("not _before_cut and _due > 0")
            .groupBy("source", "_order", "_due").agg(F.sum("size").alias("_size")))
    miss = F.abs(F.col("_size") - F.col("_due"))
    extra = (left.where(miss < F.col("_due")).groupBy(F.col("source").alias("_extra"))
             .agg(F.min(F.struct(miss, F.col("_order").alias("order"))).alias("_best"))
             .select("_extra", F.col("_best.order").alias("extra_order")))
    return plan.join(extra, F.col("source").eqNullSafe(F.col("_extra")), "left").drop("_extra", "_due").checkpoint()


def mix_sources(docs: DataFrame, weights: DataFrame, budget: float = 1.0, max_epochs: int = 3, seed: int = 1,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """(doc_id, source, size, source_size, target, epochs, taken) of each row.

    ``weights`` has (source, weight), each source once; null is a source like
    any other, and one without a weight gets no words. ``budget`` is the size
    of the mix as a share of all words. ``size`` counts the words of the text
    (null: none), ``epochs`` how often the row stands in the mix and ``taken``
    its words there. Rows equal in id and text repeat equally often. The same
    rows, weights and seed give the same mix, however they are partitioned.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        _order(id_col, text_col, seed).alias("_order")).checkpoint()
    once_more = F.col("_before_cut") | F.coalesce(F.col("_order") == F.col("extra_order"), F.lit(False))
    mixed = _joined(rows, plan_sources(rows, weights, budget, max_epochs)).withColumn(
        "epochs", F.col("whole") + once_more.cast("int"))
    return mixed.select("doc_id", "source", "size", "source_size", "target", "epochs",
                        (F.col("size") * F.col("epochs")).alias("taken"))


def repeat_documents(docs: DataFrame, mixed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents of the mix with all their columns, each as often as
    ``mixed`` says. Ids must be unique and not null."""
    epochs = mixed.select(F.col("doc_id").alias("_id"), F.col("epochs").alias("_epochs")).where("_epochs > 0")
    return (docs.join(epochs, F.col(id_col) == F.col("_id"))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_epochs")))).select(*(F.col(f"`{c}`") for c in docs.columns)))
