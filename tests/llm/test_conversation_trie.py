"""The conversation trie against a plain one, with invented chats."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from seriesflow.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, path string"


@pytest.fixture(scope="module")
def chats():
    """Made-up conversations by id, each a list of (role, text)."""
    draw = random.Random(2)
    words = ["", "hi", "héllo 日本", "a:b", None]
    out = {i: [(draw.choice(["user", "assistant", None]), draw.choice(words)) for _ in range(draw.randrange(1, 6))] for i in range(-20, 150)}
    long = [("user", f"step {k}") for k in range(300)]
    out.update({1000 + 70_000 * i: [("user", "hi")] * 3 for i in range(50)})      # one very common conversation
    out.update({900 + i: long[:i * 30 + 1] for i in range(10)})                   # each continues the one before
    return out


def plain(chats):
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in chats.items():
        path = tuple((r or "", t or "") for r, t in turns)
        ends[path].append(conv)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children, leaves, saved = Counter(), Counter(), Counter()
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = leaves[path] or 1
        if path:
            saved[path] += (len(members[path]) - 1) * len(path[-1][1])
            children[path[:-1]] += 1
            leaves[path[:-1]] += leaves[path]
            saved[path[:-1]] += saved[path]
    return Counter((
        len(p), min(m), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p],
        hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest() if p in ends else None) for p, m in members.items())


@pytest.mark.parametrize("turns_per_task", [250_000, 40])
def test_trie(spark, chats, monkeypatch, turns_per_task):
    monkeypatch.setattr(trie, "TURNS_PER_TASK", turns_per_task)
    rows = [(c, None if k == 0 else k * 3, r, t, "clash", None) for c, turns in chats.items() for k, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", None, None)], SCHEMA).repartition(4)
    turnless = spark.createDataFrame([(77777,), (5,)], "conv_id long")
    paths = trie.conversation_paths(turns, turnless)
    nodes = trie.build_trie(paths).join(trie.digest_ends(paths), "node", "left")
    got = nodes.select("depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends_sha256")
    assert Counter(map(tuple, got.collect())) == plain({**chats, 77777: []})
    assert nodes.select("node").distinct().count() == nodes.count()


def test_no_conversations(spark):
    paths = trie.conversation_paths(spark.createDataFrame([], SCHEMA))
    assert trie.build_trie(paths).collect() == [] and trie.digest_ends(paths).collect() == []
