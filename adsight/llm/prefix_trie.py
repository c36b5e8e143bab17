"""Prefix trie of conversations: which opening turns they share, and what sharing them saves.

A node is a distinct sequence of opening turns; its members are the conversations
that begin with it.  The work is done on vertical bitmaps.  Conversations are put in
the order of their turns and cut into blocks.  In a block, every turn at every
position has a posting: the set of conversations that have it there, as a bitset.
Going depth first, the members of a node intersected with the postings of the next
position give its children, population counts their sizes, and what ends at this
depth its end list.

Blocks may cut through a node, also where very many conversations are equal.  So
the nodes of all blocks are merged by the hash of their turns.  Counts over a
subtree are right within a block; what blocks count twice is only due to nodes that
several of them hold.  There are few of these, as neighbouring blocks share one
path, and their surplus is passed up to their ancestors and taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adsight.llm.frames import stored

#: Conversations of a block, and so bits of a bitset.
BLOCK = 8192
ROOT = md5(b"").digest()
_NODE = "node binary, parent binary, depth bigint, first bigint, parent_first bigint, members bigint, size bigint, children bigint, leaves bigint, saved bigint, is_leaf int, ends array<bigint>"


def _turn_key(turn: Column) -> Column:
    """Equal for equal role and text only."""
    role, text = (F.coalesce(turn[c], F.lit("")) for c in ("role", "text"))
    return F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))


def _numbers(bits: int) -> np.ndarray:
    """Places of the set bits."""
    raw = np.frombuffer(bits.to_bytes((bits.bit_length() + 7) // 8, "little"), np.uint8)
    return np.flatnonzero(np.unpackbits(raw, bitorder="little"))


def block_nodes(ids: np.ndarray, paths: list[list[bytes]], sizes: list[list[int]]) -> dict[str, list]:
    """Columns of ``_NODE`` for one block of conversations, ``ids`` ascending."""
    postings: list[dict[bytes, int]] = []
    ended: dict[int, int] = {}
    for i, path in enumerate(paths):
        bit = 1 << i  # ascending ids: the lowest bit of a set is its smallest member
        ended[len(path)] = ended.get(len(path), 0) | bit
        for depth, key in enumerate(path):
            if depth == len(postings):
                postings.append({})
            postings[depth][key] = postings[depth].get(key, 0) | bit
    out: dict[str, list] = {c.split()[0]: [] for c in _NODE.split(", ")}
    above: list[int] = []
    todo = [((1 << len(paths)) - 1, ROOT, None, -1, 0)]
    while todo:
        members, node, parent, up, depth = todo.pop()
        lowest = (members & -members).bit_length() - 1
        own, at = members.bit_count(), len(above)
        size = sizes[lowest][depth - 1] if depth else 0
        ends = members & ended.get(depth, 0)
        left, children = members ^ ends, 0
        while left:
            key = paths[(left & -left).bit_length() - 1][depth]
            child = left & postings[depth][key]
            todo.append((child, md5(node + key).digest(), node, at, depth + 1))
            left ^= child
            children += 1
        above.append(up)
        first = int(ids[lowest])
        row = (node, parent, depth, first, out["first"][up] if depth else None, own, size, children, int(not children), (own - 1) * size,
               int(not children), ids[_numbers(ends)] if ends else ids[:0])
        for column, value in zip(out.values(), row, strict=True):
            column.append(value)
    for at in range(len(above) - 1, 0, -1):  # children come after their parent
        out["leaves"][above[at]] += out["leaves"][at]
        out["saved"][above[at]] += out["saved"][at]
    return out


def _blocks(size: int):
    """Arrow function: ``(conv_id, path, sizes)`` to the nodes of every block."""
    types = {"binary": pa.binary(), "bigint": pa.int64(), "int": pa.int32(), "array<bigint>": pa.list_(pa.int64())}
    fields = [c.split() for c in _NODE.split(", ")]

    def nodes(part: pa.Table) -> Iterator[pa.RecordBatch]:
        part = part.sort_by("conv_id")
        found = block_nodes(part["conv_id"].to_numpy(), part["path"].to_pylist(), part["sizes"].to_pylist())
        yield from pa.table([pa.array(found[name], types[kind]) for name, kind in fields], names=[name for name, _ in fields]).to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            for at in range(0, len(batch), size):
                waiting.append(batch.slice(at, size))
                if sum(map(len, waiting)) >= size:
                    yield from nodes(pa.Table.from_batches(waiting))
                    waiting = []
        if waiting:
            yield from nodes(pa.Table.from_batches(waiting))

    return run


def _summed_up(nodes: DataFrame, values: list[str]) -> DataFrame:
    """``(node, *values)``: each value summed over the node and all below it.

    Each round passes sums up twice as far as the one before, so their number grows
    with the logarithm of the depth.
    """
    state = stored(nodes.select("node", F.col("parent").alias("up"), *values), "split-nodes")
    while not state.filter("up is not null").isEmpty():
        passed = state.filter("up is not null").groupBy(F.col("up").alias("node")).agg(*[F.sum(v).alias(f"more_{v}") for v in values])
        further = state.select(F.col("node").alias("up"), F.col("up").alias("next"))
        state = stored(state.join(passed, "node", "left").join(further, "up", "left").select(
            "node", F.col("next").alias("up"), *[(F.col(v) + F.coalesce(f"more_{v}", F.lit(0))).alias(v) for v in values]), "split-nodes")
    return state.select("node", *values)


def prefix_trie(conversations: DataFrame, conv_id: str = "conv_id", turns: str = "turns", block: int = BLOCK) -> DataFrame:
    """One row per node of the trie over ``(conv_id, turns array<struct<role, text>>)``.

    ``conv_id`` (the smallest member) and ``depth`` name a node and ``parent_conv_id``
    its parent (null for the root).  ``n_convs`` counts members, ``n_children``
    children, ``n_leaves`` the childless nodes of the subtree, and ``ends`` lists the
    conversations that end here.  ``saved`` sums, over the subtree, the bytes of each
    node's last text times its members but one: what need not be stored or computed
    again.  Null turns, roles and texts count as empty, null ``turns`` as none; a
    conversation without turns ends at the root.  Rows without an id are no
    conversation and are left out; ids must not repeat.  Without conversations there
    is no node.  Other columns are ignored.
    """
    turn = F.coalesce(F.col(turns), F.array().cast(conversations.schema[turns].dataType))
    paths = stored(conversations.filter(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).cast("long").alias("conv_id"), F.transform(turn, _turn_key).alias("path"),
        F.transform(turn, lambda t: F.coalesce(F.octet_length(t["text"]), F.lit(0)).cast("long")).alias("sizes")), "turn-paths")
    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    found = stored(ordered.mapInArrow(_blocks(block), _NODE), "block-nodes")

    merged = stored(found.groupBy("node").agg(
        F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("first").alias("first"), F.min("parent_first").alias("parent_first"),
        *[F.sum(c).alias(c) for c in ("members", "children", "leaves", "saved")], F.max("size").alias("size"),
        (F.min("is_leaf") - F.sum("is_leaf")).alias("more_leaves"), (F.count(F.lit(1)) - 1).alias("surplus"),
        F.sort_array(F.flatten(F.collect_list("ends"))).alias("ends")), "trie-nodes")

    split = merged.filter("surplus > 0")
    below = _summed_up(split.withColumn("more_saved", F.col("surplus") * F.col("size")), ["more_leaves", "more_saved"])
    twice = split.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.sum("surplus").alias("twice"))
    mended = below.join(twice, "node", "left")
    parents = split.select(F.col("node").alias("parent"), F.col("first").alias("true_first"))
    more = lambda c: F.coalesce(c, F.lit(0))
    return merged.drop("more_leaves").join(mended, "node", "left").join(parents, "parent", "left").select(
        F.col("first").alias("conv_id"), "depth", F.coalesce("true_first", "parent_first").alias("parent_conv_id"), F.col("members").alias("n_convs"),
        (F.col("children") - more("twice")).alias("n_children"), (F.col("leaves") + more("more_leaves")).alias("n_leaves"),
        (F.col("saved") + more("more_saved")).alias("saved"), "ends")


def node_digests(trie: DataFrame) -> DataFrame:
    """The nodes with a digest of their end list in its place."""
    return trie.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
                       F.sha2(F.array_join(F.col("ends").cast("array<string>"), ","), 256).alias("ends_sha256"))
