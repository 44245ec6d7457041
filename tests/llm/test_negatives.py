"""Hard negatives against exact scores of all pairs, with invented vectors."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriesflow.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<double>, score string, rank string"


def vectors(draw, count, length, spread=6):
    middle = [[draw.randrange(-20, 20) for _ in range(length)] for _ in range(4)]
    out = []
    for i in range(count):
        at = draw.randrange(4)
        label = at if draw.random() < 0.8 else draw.randrange(4)
        out.append((i, label, [float(x + draw.randrange(-spread, spread + 1)) for x in middle[at]], "clash", None))
    return out


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(9)
    out = vectors(draw, 500, 11)
    out += [(1000 + i, *out[0][1:]) for i in range(40)]                 # copies, so many scores are equal
    out += [(2000 + i, (out[0][1] + 1) % 4, *out[3][2:]) for i in range(40)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [None] * 11, [nan] + [1.0] * 10, [inf] + [1.0] * 10, [1.0] * 4, [2.0] * 4]
    out += [(3000 + i, i % 2, v, None, None) for i, v in enumerate(odd)]
    return [*out, (None, 1, [1.0] * 11, None, None), (3100, None, [1.0] * 11, None, None)]


def expected(rows, positives, count, low, high):
    usable = [(i, l, v) for i, l, v, *_ in rows if i is not None and l is not None and v and all(
        x is not None and np.isfinite(x) for x in v)]
    out = set()
    for i, label, v in usable:
        if i % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, m) for j, m, w in usable if j != i and len(w) == len(v))
        for p, j, _ in [s for s in scored if s[2] == label][:positives]:
            hard = [s for s in scored if s[2] != label and low * -p <= 100 * -s[0] <= high * -p][:count]
            out |= {(i, j, k + 1, n, -p, -s) for k, (s, n, _) in enumerate(hard)}
    return out


@pytest.mark.parametrize("block, positives, count, low, high", [(4096, 5, 10, 30, 90), (7, 2, 3, 50, 100)])
def test_negatives(spark, rows, monkeypatch, block, positives, count, low, high):
    monkeypatch.setattr(negatives, "ANCHORS_PER_BLOCK", block)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(6)
    got = negatives.mine_hard_negatives(frame, F.col("vec_id") % 10 == 0, positives, count, low, high)
    want = expected(rows, positives, count, low, high)
    assert want and sorted(map(tuple, got.collect())) == sorted(want)


def test_bounds_hold():
    draw = np.random.default_rng(1)
    a, b = draw.normal(size=(30, 13)), draw.normal(size=(40, 13))
    exact, reach = a @ b.T, None
    for segments in (1, 3, 6, 13):
        (mean, spread), (other, other_spread) = negatives.summaries(a, segments), negatives.summaries(b, segments)
        middle, now = mean @ other.T, spread @ other_spread.T
        assert (np.abs(exact - middle) <= now + 1e-9).all()
        assert reach is None or now.mean() < reach
        reach = now.mean()


def test_no_rows(spark):
    assert negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
