"""The source mix against a plain water filling, with invented documents."""

import random
import re
from collections import Counter, defaultdict

import pytest

from seriesflow.llm import mixing

SCHEMA = "doc_id long, text string, source string, size long, target string, epochs string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    names = ["hot"] * 300 + ["small"] * 12 + ["mid"] * 60 + [None] * 40 + ["unweighed"] * 5 + ["blank"] * 3
    texts = ["" if s == "blank" else " ".join("w" * draw.randrange(1, 4) for _ in range(draw.randrange(1, 60))) for s in names]
    texts[3], texts[4], texts[5] = None, " \n\t ", "é x y " * 4000
    return [(None if i in (7, 8) else i, t, s, 1, "clash", None) for i, (t, s) in enumerate(zip(texts, names))]


WEIGHTS = {"hot": 1.0, "small": 5.0, "mid": 2.0, None: 3.0, "blank": 4.0, "absent": 9.0}


def filled(sizes, budget, limit):
    """Clamp what is over its limit and share the rest by weight, until none is."""
    target, free = {s: 0.0 for s in sizes}, {s for s in sizes if WEIGHTS.get(s)}
    while free:
        rest = budget - sum(target[s] for s in sizes if s not in free)
        level = rest / sum(WEIGHTS[s] for s in free)
        over = {s for s in free if level * WEIGHTS[s] >= limit * sizes[s]}
        if not over:
            target.update({s: level * WEIGHTS[s] for s in free})
            break
        target.update({s: float(limit * sizes[s]) for s in over})
        free -= over
    return target


@pytest.mark.parametrize("budget, limit", [(1.0, 3), (0.25, 1), (9.0, 2)])
def test_mix(spark, rows, budget, limit):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    weights = spark.createDataFrame(list(WEIGHTS.items()), "source string, weight double")
    got = mixing.mix_sources(docs, weights, budget, limit).collect()
    sizes, largest = Counter(), defaultdict(int)
    for _, text, source, *_ in rows:
        words = len(WORD.findall(text or ""))
        sizes[source] += words
        largest[source] = max(largest[source], words)
    want = filled(sizes, budget * sum(sizes.values()), limit)
    assert len(got) == len(rows)
    taken = Counter()
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        assert r.taken == r.epochs * r.size and 0 <= r.epochs <= limit
        taken[r.source] += r.taken
    for source in sizes:
        assert abs(taken[source] - want[source]) <= largest[source] / 2 + 1e-6
    again = mixing.mix_sources(docs.repartition(2, "text"), weights, budget, limit).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, got))
    other = mixing.mix_sources(docs, weights, budget, limit, seed=2).collect()
    assert budget == 9.0 or Counter(map(tuple, other)) != Counter(map(tuple, got))


def test_repeated_documents(spark, rows):
    docs = spark.createDataFrame([r for r in rows if r[0] is not None], SCHEMA)
    mixed = mixing.mix_sources(docs, spark.createDataFrame(list(WEIGHTS.items()), "source string, weight double"))
    epochs = {r.doc_id: r.epochs for r in mixed.collect() if r.epochs}
    out = mixing.repeat_documents(docs, mixed)
    assert out.columns == docs.columns
    assert Counter(r.doc_id for r in out.collect()) == epochs


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    weights = spark.createDataFrame([], "source string, weight double")
    assert mixing.mix_sources(empty, weights).collect() == []
