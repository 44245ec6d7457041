"""The prefix tree of conversations: which beginnings are shared, and what is
saved by storing or computing each of them once.

The tree is found by peeling. From the longest conversations down, those that
end at a depth are merged with the nodes that survived from below; each node is
then complete, gives its sums to the node without its last turn, and the nodes
are grouped anew. One pass finds the nodes and their sums over whole subtrees.

A conversation is a path of fixed-width turn digests, so paths that start alike
are neighbours in sorted order. Each task peels one range of distinct paths.
Only the nodes on the first and the last path of a range can have members in
another one; they stay open, and are merged and peeled last. Copies of a
conversation are counted before any of this, however many there are.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Turns that one task peels at a time.
TURNS_PER_TASK = 250_000
#: Open nodes are broadcast up to this number, and joined beyond it.
BROADCAST_NODES = 1_000_000
_DIGEST, _LENGTH = 16, 4
_TURN = _DIGEST + _LENGTH
_SUMS = "conv_id long, n_convs long, n_children long, n_leaves long, saved long"
_NODE = f"node binary, parent binary, depth int, length long, open boolean, {_SUMS}, parent_conv_id long"


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path): a digest of each turn's role and text and the text's
    length, in the order of the turns, back to back.

    ``turns`` has (conv_id, turn, role, text). Turns without a number come
    first; those that share one stand in the order of their digests. A null role
    or text is an empty one. ``conversations`` may name further conversations,
    which have no turns. Rows without a conversation take no part. A path takes
    20 bytes a turn and must fit into memory.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    entry = F.concat(digest, F.lpad(F.hex(F.length(text)), 2 * _LENGTH, "0"))
    # Structs compare field by field; a turn without a number comes first.
    rows = turns.select(F.col("conv_id").cast("long"), F.struct(
        F.col("turn").isNotNull().alias("numbered"), F.col("turn").cast("long").alias("turn"), entry.alias("entry")).alias("item"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    ordered = F.sort_array(F.collect_list("item"))
    return (rows.where("conv_id is not null").groupBy("conv_id").agg(ordered.alias("items"))
            .select("conv_id", F.unhex(F.array_join("items.entry", "")).alias("path")))


def _prefixes(path: bytes) -> list[bytes]:
    """The key of each beginning of a path, the empty one first."""
    running = hashlib.md5(usedforsecurity=False)
    keys = [running.digest()]
    for at in range(0, len(path), _TURN):
        running.update(path[at:at + _TURN])
        keys.append(running.copy().digest())
    return keys


class _Node:
    """A node's members and the sums over its complete children."""

    __slots__ = ("children", "conv_id", "leaves", "members", "row", "saved")

    def __init__(self, row: int):
        self.row, self.conv_id, self.members, self.children, self.leaves, self.saved = row, None, 0, 0, 0, 0

    def add_members(self, conv_id: int | None, members: int) -> None:
        if conv_id is not None:
            self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.members += members

    def complete(self, length: int) -> None:
        self.leaves = self.leaves or 1
        self.saved += (self.members - 1) * length

    def add_child(self, child: _Node) -> None:
        self.add_members(child.conv_id, child.members)
        self.children += 1
        self.leaves += child.leaves
        self.saved += child.saved


def _peel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of one range of distinct paths, with (path, conv_id, n_convs)."""
    read = list(batches)
    if not sum(len(b) for b in read):
        return
    table = pa.Table.from_batches(read)
    paths, convs, counts = (table[c].to_pylist() for c in ("path", "conv_id", "n_convs"))
    keys = [_prefixes(path) for path in paths]
    ending = defaultdict(list)
    for row, key in enumerate(keys):
        ending[len(key) - 1].append(row)
    # Nodes on these two paths may have members in other ranges.
    edges = {key for path in (min(paths), max(paths)) for key in _prefixes(path)}
    found: list[tuple] = []
    below: list[tuple] = []  # complete nodes of the depth before, whose parents were not
    level: dict[bytes, _Node] = {}
    for depth in range(max(ending), -1, -1):
        for row in ending[depth]:
            key = keys[row][depth]
            if key not in level:
                level[key] = _Node(row)
            level[key].add_members(convs[row], counts[row])
        found += [(*node, None if node[1] in edges else level[node[1]].conv_id) for node in below]
        below, above = [], {}
        for key, node in level.items():
            path, parent = paths[node.row], keys[node.row][depth - 1] if depth else None
            length = int.from_bytes(path[depth * _TURN - _LENGTH:depth * _TURN]) if depth else 0
            if depth and parent not in above:
                above[parent] = _Node(node.row)
            if key not in edges:
                node.complete(length)
                above[parent].add_child(node)
            values = (key, parent, depth, length, key in edges, node.conv_id, node.members, node.children, node.leaves, node.saved)
            if key in edges:
                found.append((*values, None))
            else:
                below.append(values)
        level = above
    schema = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int32()), ("length", pa.int64()),
                        ("open", pa.bool_()), *((c, pa.int64()) for c in (
                            "conv_id", "n_convs", "n_children", "n_leaves", "saved", "parent_conv_id"))])
    yield from pa.table([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema).to_batches(65536)


def _peel_open(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Complete the open nodes, which hold all their ancestors, in one task."""
    read = list(batches)
    if not read:
        return
    rows = pd.concat(read).sort_values("depth", ascending=False)
    nodes = {}
    columns = ["node", "parent", "length", "conv_id", "n_convs", "n_children", "n_leaves", "saved"]
    for at, (key, _, _, conv_id, members, children, leaves, saved) in enumerate(rows[columns].itertuples(index=False)):
        node = nodes[key] = _Node(at)
        node.add_members(None if pd.isna(conv_id) else int(conv_id), members)
        node.children, node.leaves, node.saved = children, leaves, saved
    for key, parent, length in rows[["node", "parent", "length"]].itertuples(index=False):
        nodes[key].complete(length)
        if parent is not None:
            nodes[parent].add_child(nodes[key])
    done = [nodes[key] for key in rows["node"]]
    yield rows.assign(
        conv_id=[n.conv_id for n in done], n_convs=[n.members for n in done], n_children=[n.children for n in done],
        n_leaves=[n.leaves for n in done], saved=[n.saved for n in done],
        parent_conv_id=pd.array([None if p is None else nodes[p].conv_id for p in rows["parent"]], "Int64"))


def build_trie(paths: DataFrame) -> DataFrame:
    """One row per node, that is per distinct beginning of the conversations in
    ``paths`` (see :func:`conversation_paths`), the empty one included.

    Returns (node, parent, depth, length, conv_id, parent_conv_id, n_convs,
    n_children, n_leaves, saved): keys of the node and its parent, the length
    of its last text, its smallest member and its parent's, its members, its
    children, and the childless nodes and the characters saved in its subtree.
    A node saves its last text once for each member but one; the text is that
    of turn ``depth`` of conversation ``conv_id``. Without conversations there
    are no nodes.

    The nodes that stay open hold at most two paths per task, and are finished
    in one task.
    """
    distinct = paths.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).checkpoint()
    turns = (distinct.agg(F.sum(F.octet_length("path"))).first()[0] or 0) // _TURN
    tasks = max(paths.sparkSession.sparkContext.defaultParallelism, turns // TURNS_PER_TASK)
    peeled = distinct.repartitionByRange(tasks, "path").mapInArrow(_peel, _NODE).checkpoint()
    merged = peeled.where("open").groupBy("node").agg(
        *(F.first(c).alias(c) for c in ("parent", "depth", "length")), F.first("open").alias("open"), F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")), F.first("parent_conv_id").alias("parent_conv_id"))
    top = merged.repartition(1).mapInPandas(_peel_open, merged.schema).checkpoint()
    parents = top.select(F.col("node").alias("_parent"), F.col("conv_id").alias("_conv"))
    if top.count() <= BROADCAST_NODES:
        parents = F.broadcast(parents)
    closed = peeled.where("not open")
    under_open = (closed.where("parent_conv_id is null").join(parents, F.col("parent") == F.col("_parent"))
                  .withColumn("parent_conv_id", F.col("_conv")).drop("_parent", "_conv"))
    return closed.where("parent_conv_id is not null").unionByName(under_open).unionByName(top).drop("open")


def _digest_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's texts, joined by commas, read in order."""
    node, running = None, None
    for batch in batches:
        done = []
        for key, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
            if key == node:
                running.update(b"," + ids.encode())
                continue
            if running:
                done.append((node, running.hexdigest()))
            node, running = key, hashlib.sha256(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["node", "ends_sha256"])
    if running:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([running.hexdigest()])], names=["node", "ends_sha256"])


def digest_ends(paths: DataFrame) -> DataFrame:
    """(node, ends_sha256): a digest of the ids of the conversations that end at
    a node, in ascending order and joined by commas.

    Ids are sorted and joined in stretches of 65,536 numbers, so that the many
    copies of one conversation are spread; their digest then reads the
    stretches one after another.
    """
    stretch = F.shiftright("conv_id", 16).alias("stretch")
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    return (paths.groupBy(F.unhex(F.md5("path")).alias("node"), stretch).agg(ids.alias("ids"))
            .repartition("node").sortWithinPartitions("node", "stretch").select("node", "ids")
            .mapInArrow(_digest_runs, "node binary, ends_sha256 string"))
