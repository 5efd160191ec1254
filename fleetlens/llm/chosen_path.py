"""Near-duplicate documents by chosen-path set similarity join.

A document is the set of its word shingles. Random trees split the documents: at
each node one or two positions of their min-hash signatures are chosen, and
documents with the same token there go on together. Similar documents share most
tokens, so some path keeps a similar pair together in nearly every tree, while
others part at once. Nodes that have become small are compared exhaustively by
signature; several independent trees bring the chance of missing a pair close to
nothing. Groups found that way are then compared on their full sets.

Equal sets count as one document throughout, and where documents are alike each
is compared only until its group is known, so copies cost no more than others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import new_dir, rows, stored, text_key
from fleetlens.llm.components import components
from fleetlens.llm.rooms import in_rooms, large_rooms, links, matrix, small_pairs, spread

TOKENS = 64
_draw = np.random.default_rng(20240229)
TIMES, PLUS = (_draw.integers(0, 1 << 32, TOKENS, np.uint32) for _ in range(2))
TIMES |= np.uint32(1)


class Shingler(dict):
    """Hashed word shingles of texts; a word's hash is remembered until ``max_words`` are."""

    def __init__(self, width: int, max_words: int = 300_000):
        super().__init__()
        self.width, self.max_words = width, max_words

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.max_words:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found

    def shingles(self, text: str | None) -> np.ndarray:
        """The sorted set of a text's shingles; a shorter text is one shingle, no words are none."""
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        n = len(words) - self.width + 1
        if n < 1:
            return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), 1)] if words else [], np.uint64)
        ids = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        out = np.zeros(n, np.uint64)
        for i in range(self.width):
            out = (out ^ (out >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + ids[i : i + n]
        return np.unique((out ^ (out >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93))


def signature(shingles: np.ndarray) -> np.ndarray:
    """For each of the hash functions the least value among the shingles."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(TOKENS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 2048):
        np.minimum(least, (short[at : at + 2048, None] * TIMES + PLUS).min(axis=0), out=least)
    return least


def set_key(shingles: np.ndarray) -> int:
    """One signed 64-bit number for a whole set."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, text_key, n_shingles, id, tokens`` for every document; ``id`` is the same for equal sets, null for empty ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(width)
        for batch in batches:
            out = []
            for doc_id, key, text in rows([batch], "doc_id", "text_key", "text"):
                found = shingler.shingles(text)
                out.append((doc_id, key, len(found), set_key(found), signature(found).tobytes()) if len(found) else (doc_id, key, 0, None, None))
            columns = list(zip(*out, strict=True)) or [()] * 5
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)], names=["doc_id", "text_key", "n_shingles", "id", "tokens"])

    return docs.select(F.col("doc_id").cast("long"), text_key(F.col("text")).alias("text_key"), "text").mapInArrow(run, "doc_id long, text_key long, n_shingles long, id long, tokens binary")


def _branch(node: Column) -> Column:
    """Children of a document's node: one chosen position for each node, a second for every fourth."""
    position = lambda salt: F.pmod(F.xxhash64(node, F.lit(salt)), F.lit(TOKENS)).cast("int")
    child = lambda p: F.xxhash64(node, p, F.substring("tokens", p * 4 + 1, F.lit(4)))
    second = F.pmod(F.xxhash64(node, F.lit("second")), F.lit(4)) == 0
    return F.explode(F.when(second, F.array_distinct(F.array(child(position(1)), child(position(2))))).otherwise(F.array(child(position(1)))))


def small_nodes(classes: DataFrame, trees: int, node_size: int, depth: int) -> DataFrame:
    """``node, id`` of all nodes with 2 to ``node_size`` documents at which the trees end.

    A node that is still larger at the greatest depth is split into rooms in which
    any two of its blocks meet.
    """
    spark = classes.sparkSession
    folder, found = new_dir(spark, "nodes"), []
    level = classes.select("id", "tokens", F.explode(F.sequence(F.lit(1), F.lit(trees)).cast("array<long>")).alias("node"))
    for step in range(1, depth + 1):
        members = stored(level.select("id", _branch(F.col("node")).alias("node")), f"{folder}/{step}")
        sizes = stored(members.groupBy("node").agg(F.count("*").alias("size")).filter("size > 1"), f"{folder}/{step}-sizes")
        sized = stored(members.join(sizes, "node"), f"{folder}/{step}-shared")
        found.append(sized.filter(F.col("size") <= node_size).select("node", "id"))
        large = sized.filter(F.col("size") > node_size)
        if large.isEmpty():
            break
        level = large.join(classes.select("id", "tokens"), "id")
    else:
        blocks = F.ceil(2 * F.col("size") / node_size).cast("int")
        found.append(_rooms(large, blocks, F.xxhash64("id")).select(F.xxhash64("node", "i", "j").alias("node"), "id"))
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def _rooms(members: DataFrame, blocks: Column, draw: Column) -> DataFrame:
    """Deal members into blocks and send each to a room ``i, j`` for any two blocks, or to the only one."""
    dealt = members.withColumn("mine", F.pmod(draw, blocks).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return dealt.filter((blocks == 1) | (F.col("mine") != F.col("other"))).withColumn("i", F.least("mine", "other")).withColumn("j", F.greatest("mine", "other"))


def _alike(table: pa.Table, starts: np.ndarray, similarity: float) -> pa.RecordBatch:
    """Join the documents of each node whose signatures agree enough."""
    rows, least = table.num_rows, similarity * TOKENS
    tokens, ids = matrix(table, "tokens").view(np.uint32), table.column("id").to_numpy()
    pairs = []
    for a, b in small_pairs(starts, rows):
        near = (tokens[a] == tokens[b]).sum(axis=1) >= least
        pairs.append((a[near], b[near]))
    for start, end in large_rooms(starts, rows):
        pairs.append(spread(np.arange(start, end), lambda k, rest: (tokens[rest] == tokens[k]).sum(axis=1) >= least))
    return links(ids, pairs)


def _linked(table: pa.Table, starts: np.ndarray, percent: int) -> pa.RecordBatch:
    """Join the documents of each group by their full sets: sizes are compared as whole numbers."""
    column, sizes = table.column("shingles"), table.column("size").to_numpy()
    pairs = []
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), table.num_rows], strict=True):
        size = sizes[start:end]
        known, codes = np.unique(np.frombuffer(b"".join(column.slice(start, end - start).to_pylist()), np.uint64), return_inverse=True)
        at = np.concatenate([[0], np.cumsum(size)])
        mark = np.zeros(len(known), bool)

        def linked(k: int, rest: np.ndarray, size=size, codes=codes, at=at, mark=mark) -> np.ndarray:
            mark[codes[at[k] : at[k + 1]]] = True
            common = np.add.reduceat(mark[codes], at[:-1], dtype=np.int64)[rest]
            mark[codes[at[k] : at[k + 1]]] = False
            return 100 * common >= percent * (size[rest] + size[k] - common)

        a, b = spread(np.arange(end - start), linked)
        pairs.append((a + start, b + start))
    return links(table.column("id").to_numpy(), pairs)


def full_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``id, part, size, shingles`` of one document for each wanted ``doc_id, text_key, id, part``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(width)
        for batch in batches:
            out = []
            for text, key, part in rows([batch], "text", "id", "part"):
                found = shingler.shingles(text)
                if len(found) and set_key(found) == key:
                    out.append((key, part, len(found), found.tobytes()))
            columns = list(zip(*out, strict=True)) or [()] * 4
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)], names=["id", "part", "size", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long").alias("_doc"), text_key(F.col("text")).alias("_key"), "text")
    texts = texts.join(wanted, F.col("_doc").eqNullSafe(F.col("doc_id")) & (F.col("_key") == F.col("text_key")))
    return texts.select("text", "id", "part").mapInArrow(run, "id long, part long, size long, shingles binary")


def confirm(sets: DataFrame, percent: int, room_shingles: int) -> DataFrame:
    """Links ``a, b`` that join the documents of each part as all links on full sets would.

    Parts of up to ``room_shingles`` are compared in one task. Larger ones are
    first dealt into rooms twice, at random, which joins most of what belongs
    together. Then only documents outside the part's largest group are still
    compared with all others, room by room, so a huge group of copies costs a
    few passes and not one for each pair of rooms.
    """
    join = lambda df, *keys: in_rooms(df.select(*keys, "id", "size", "shingles"), list(keys), lambda table, starts: _linked(table, starts, percent), "a long, b long")
    parts = sets.groupBy("part").agg(F.sum("size").alias("shingles_in_part"))
    rooms = F.ceil(F.col("shingles_in_part") / room_shingles).cast("int")
    sized = sets.join(parts.select("part", rooms.alias("rooms")), "part")
    twice = F.when(F.col("rooms") == 1, F.array(F.lit(0))).otherwise(F.array(F.lit(1), F.lit(2)))
    dealt = sized.withColumn("deal", F.explode(twice)).withColumn("room", F.pmod(F.xxhash64("id", "deal"), "rooms"))
    joined = stored(join(dealt, "part", "deal", "room"), new_dir(sets.sparkSession, "links"))
    large = sized.filter("rooms > 1")
    if large.isEmpty():
        return joined
    found = large.join(components(joined).withColumnRenamed("component_id", "group"), "id", "left").withColumn("group", F.coalesce("group", "id"))
    groups = found.groupBy("part", "group").agg(F.count("*").alias("docs"), F.sum("size").alias("in_group"))
    main = groups.groupBy("part").agg(F.max_by("group", F.struct("docs", "group")).alias("main"), F.sum("in_group").alias("all"), F.max_by("in_group", F.struct("docs", "group")).alias("in_main"))
    main = main.select("part", "main", F.ceil((F.col("all") - F.col("in_main")) / room_shingles).cast("int").alias("minor_rooms")).filter("minor_rooms > 0")
    found = found.join(main, "part").withColumn("room", F.pmod(F.xxhash64("id"), "rooms").cast("int"))
    everyone = found.withColumn("minor", F.explode(F.sequence(F.lit(0), F.col("minor_rooms") - 1)))
    minors = found.filter("group != main").withColumn("minor", F.pmod(F.xxhash64("id", F.lit("minor")), "minor_rooms").cast("int"))
    minors = minors.withColumn("room", F.explode(F.sequence(F.lit(0), F.col("rooms") - 1)))
    columns = ["part", "room", "minor", "id", "size", "shingles"]
    return joined.union(join(everyone.select(columns).union(minors.select(columns)), "part", "room", "minor"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, trees: int = 12, node_size: int = 1024, depth: int = 5, room_shingles: int = 2_000_000) -> DataFrame:
    """``doc_id, text_key, n_shingles, component_id, kept, group`` for every row of ``doc_id, text``.

    Words are what white space parts, A-Z count as a-z. Documents are linked if
    100 * common >= ``percent`` * all of their shingles of ``width`` words; a
    shorter text is one shingle, one without words has none and no links.
    ``component_id`` is the smallest ``doc_id`` reachable by links, and ``kept``
    marks it. Rows that repeat a ``doc_id`` are separate documents:
    ``text_key`` tells them apart, and ``group`` is the same for linked documents
    alone, null without words.
    """
    spark = docs.sparkSession
    signed = stored(signatures(docs, width), new_dir(spark, "signatures"))
    classes = signed.filter("id is not null").groupBy("id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("of"), F.first("tokens").alias("tokens"))
    classes = stored(classes.select("id", "of.doc_id", "of.text_key", "tokens"), new_dir(spark, "classes"))
    nodes = small_nodes(classes, trees, node_size, depth).join(classes.select("id", "tokens"), "id")
    # Four standard deviations of the estimate below the least similarity.
    p = percent / 100
    least = p - 4 * (p * (1 - p) / TOKENS) ** 0.5
    candidates = components(in_rooms(nodes, ["node"], lambda table, starts: _alike(table, starts, least), "a long, b long"))
    wanted = classes.select("doc_id", "text_key", "id").join(candidates.withColumnRenamed("component_id", "part"), "id")
    sets = stored(full_sets(docs, wanted, width), new_dir(spark, "sets"))
    found = components(confirm(sets, percent, room_shingles)).withColumnRenamed("component_id", "group")
    grouped = classes.select("id", "doc_id").join(found, "id", "left").withColumn("group", F.coalesce("group", "id"))
    least_id = stored(grouped.groupBy("group").agg(F.min("doc_id").alias("component_id")), new_dir(spark, "least-ids"))
    known = grouped.join(least_id, "group").select("id", "component_id", "group")
    out = signed.select("doc_id", "text_key", "n_shingles", "id").join(known, "id", "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "text_key", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"), "group")
