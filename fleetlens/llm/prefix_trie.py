"""Which conversations start alike: a trie of shared first turns by vertical bitmaps.

Conversations are dealt into shards of neighbouring ids. A shard indexes each
(position, turn) to a bitset of the conversations that have this turn there. From
the root on, a node's bitset is intersected with the postings of the next
position, depth first, which yields its children; their bits say how many
conversations they hold and which of them end there. Nodes of all shards are then
added up by a digest of their path, so a first turn that a third of all
conversations share costs one row for each shard.

A task holds one shard of at most ``CONVERSATIONS`` conversations at a time, as
short digests of their turns. What concerns a whole subtree is summed by doubling:
every node knows its ancestors 1, 2, 4 ... levels up, so even conversations of
thousands of turns take few steps.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import new_dir, rows, stored
from fleetlens.llm.turns import turn_key, turn_start, with_turnless

CONVERSATIONS, TURNS = 4096, 1 << 18
NODES = pa.schema([("node", pa.binary()), ("above", pa.list_(pa.binary())), ("depth", pa.int64()), ("chars", pa.int64()), ("n_convs", pa.int64()), ("conv_id", pa.int64()), ("ends", pa.list_(pa.int64()))])
ROOT = bytes(16)


def _bits(bitset: int) -> Iterator[int]:
    while bitset:
        low = bitset & -bitset
        yield low.bit_length() - 1
        bitset ^= low


def shard_nodes(ids: list[int], turns: list[list[tuple[bytes, int]]]) -> Iterator[tuple]:
    """The trie of one shard: ``ids`` ascend, and ``turns`` holds each one's keys and text lengths."""
    postings: dict[tuple[int, bytes], int] = defaultdict(int)
    ending: dict[int, int] = defaultdict(int)
    for i, conversation in enumerate(turns):
        for at, (key, _) in enumerate(conversation):
            postings[at, key] |= 1 << i
        ending[len(conversation)] |= 1 << i
    path: list[bytes] = []
    todo = [(0, ROOT, 0, (1 << len(ids)) - 1)]
    while todo:
        depth, node, chars, members = todo.pop()
        del path[depth:]
        above = [path[depth - (1 << k)] for k in range(depth.bit_length())]
        path.append(node)
        ends = members & ending[depth] if depth in ending else 0
        yield node, above, depth, chars, members.bit_count(), ids[next(_bits(members))], [ids[i] for i in _bits(ends)]
        rest = members ^ ends
        while rest:
            key, chars = turns[next(_bits(rest))][depth]
            child = rest & postings[depth, key]
            todo.append((depth + 1, xxhash.xxh3_128_digest(node + key), chars, child))
            rest ^= child


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut rows, which are sorted by conversation and turn, into shards and list their nodes."""
    ids: list[int] = []
    turns: list[list[tuple[bytes, int]]] = []
    held = 0

    def listed() -> Iterator[pa.RecordBatch]:
        out, size = [], 0
        for node in shard_nodes(ids, turns) if ids else ():
            out.append(node)
            size += 8 + len(node[-1])
            if size > 1 << 17:
                yield _batch(out)
                out, size = [], 0
        yield _batch(out)

    for conv_id, key, chars in rows(batches, "conv_id", "key", "chars"):
        if not ids or ids[-1] != conv_id:
            if len(ids) == CONVERSATIONS or held > TURNS:
                yield from listed()
                ids, turns, held = [], [], 0
            ids.append(conv_id)
            turns.append([])
        if key is not None:
            turns[-1].append((key, chars))
            held += 1
    yield from listed()


def _batch(out: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*out, strict=True)) or [()] * len(NODES)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, NODES, strict=True)], schema=NODES)


def trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Nodes, and the conversations that end at them, from rows of ``conv_id, turn, role, text``.

    A node stands for the conversations that start with the same ``depth`` turns;
    the root, at depth 0, for all of them. Nodes have ``node, parent, depth,
    conv_id`` (their smallest conversation), ``parent_conv_id, n_convs, n_children,
    n_leaves`` (childless nodes in the subtree) and ``saved_chars``, the characters
    that storing each turn of the subtree once saves. Ends have ``node, conv_id``
    (the smallest of the list) and ``ends``, ascending ids; a node's lists follow
    each other by ``conv_id``.

    Turns come by ``turn``, null first; those of one number by role and text.
    Null roles and texts are empty ones. Rows without ``conv_id`` belong to no conversation.
    ``conversations(conv_id)`` may name more of them, without turns; they end at the
    root. Without conversations there are no nodes.
    """
    spark = turns.sparkSession
    folder = new_dir(spark, "trie")
    short = turns.filter("conv_id is not null").select(F.col("conv_id").cast("long"), F.col("turn").cast("long").alias("turn"), turn_start(F.col("role"), F.col("text")).alias("start"), turn_key(F.col("role"), F.col("text")).alias("key"), F.coalesce(F.length("text"), F.lit(0)).alias("chars"))
    ordered = with_turnless(short, conversations).repartitionByRange("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "start", "key")
    found = stored(ordered.mapInArrow(_shards, "node binary, above array<binary>, depth long, chars long, n_convs long, conv_id long, ends array<long>"), f"{folder}/shards")
    # A path fixes the node's ancestors, depth and text, so they are keys too.
    nodes = found.groupBy("node", "above", "depth", "chars").agg(F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    nodes = stored(nodes.withColumn("parent", F.get("above", F.lit(0))), f"{folder}/nodes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("single"))
    nodes = stored(nodes.join(children, "node", "left").fillna(0, ["n_children", "single"]), f"{folder}/counted")
    # Below a node of one conversation there is one leaf and nothing to save, so only shared nodes are summed.
    leaves = F.when(F.col("n_children") == 0, 1).otherwise(F.col("single")).cast("long")
    sums = nodes.filter("n_convs > 1").select("node", "above", leaves.alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_chars"))
    levels = nodes.filter("n_convs > 1").agg(F.max(F.size("above"))).first()[0] or 0
    for k in range(levels):
        below = sums.select(F.get("above", F.lit(k)).alias("node"), "n_leaves", "saved_chars").filter("node is not null")
        below = below.groupBy("node").agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved_chars").alias("more_saved"))
        both = sums.join(below, "node", "left").fillna(0, ["more_leaves", "more_saved"])
        sums = stored(both.select("node", "above", (F.col("n_leaves") + F.col("more_leaves")).alias("n_leaves"), (F.col("saved_chars") + F.col("more_saved")).alias("saved_chars")), f"{folder}/sums-{k}")
    whole = nodes.join(sums.drop("above"), "node", "left")
    parents = nodes.filter("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    whole = whole.join(parents, "parent", "left").select(
        "node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children",
        F.coalesce("n_leaves", F.lit(1)).cast("long").alias("n_leaves"), F.coalesce("saved_chars", F.lit(0)).cast("long").alias("saved_chars"))
    return whole, found.filter(F.size("ends") > 0).select("node", "conv_id", "ends")
