"""Mix sources to target weights: which words of which documents go into which output shard.

The documents of a source follow each other in random order, and this stream of
words is cut into blocks of equal length. A source's target is a number of words;
it fixes exactly how many blocks are drawn, and how much of the last one. All
sources' quotas of blocks are then parted between the two halves of the output
shards by a multivariate hypergeometric draw, each half's again, and so on down to
single shards. That gives every shard what it would get if all drawn blocks were
shuffled as a whole, yet each task works out its own shard from the quotas alone.
Within a shard the blocks are put in random order.

Everything random follows from ``seed``, so a repeated task or run draws the same.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from math import gcd

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.common import new_dir, rows, stored, text_key

WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Source:
    """What the mix takes of one source: ``target`` words, that is whole passes and a part of one more."""

    name: str | None
    number: int
    size: int
    target: float
    block: int

    @property
    def blocks(self) -> int:
        return -(-self.size // self.block)

    @property
    def taken(self) -> int:
        return int(self.target + 0.5)

    @property
    def quota(self) -> int:
        """Blocks to draw; the last may be drawn in part."""
        passes, rest = divmod(self.taken, self.size) if self.size else (0, 0)
        return passes * self.blocks + -(-rest // self.block)


def targets(sizes: Mapping[str | None, int], weights: Mapping[str | None, float], total: float, most: float) -> dict[str | None, float]:
    """Share ``total`` words by weight; no source gives more than ``most`` times its size, and others share what it can't."""
    out, left, rest = dict.fromkeys(sizes, 0.0), {s for s in sizes if weights[s] > 0}, float(total)
    while left:
        unit = rest / sum(weights[s] for s in sorted(left, key=str))
        full = {s for s in left if unit * weights[s] > most * sizes[s]}
        for s in full or left:
            out[s] = float(most * sizes[s]) if full else unit * weights[s]
        if not full:
            break
        left -= full
        rest = total - sum(out.values())
    return out


def shard_share(quotas: np.ndarray, shard: int, shards: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """How many blocks of each source a shard gets, and how many the shards before it get."""
    before, first, last = np.zeros_like(quotas), 0, shards
    while last - first > 1:
        middle, total = (first + last) // 2, int(quotas.sum())
        rng = np.random.default_rng([seed, first, last])
        left = rng.multivariate_hypergeometric(quotas, total * (middle - first) // (last - first), method="marginals")
        if shard < middle:
            quotas, last = left, middle
        else:
            before, quotas, first = before + left, quotas - left, middle
    return quotas, before


@lru_cache(maxsize=4096)
def _permutation(n: int, *seed: int) -> tuple[int, int]:
    """A step without common factor with n, and a shift: together they reach every number below n once."""
    step, shift = (int(x) for x in np.random.default_rng(seed).integers(1, 1 << 40, 2))
    while gcd(step, n) != 1:
        step += 1
    return step, shift


def _drawn(source: Source, rank: int, seed: int) -> tuple[int, int, int]:
    """The pass, the block and the number of its words that are drawn at some rank of a source."""
    turn, at = divmod(rank, source.blocks)
    full, block = source.size // source.block, at
    if at < full:  # a shorter last block always comes last, so ranks tell how many words were drawn
        step, shift = _permutation(full, seed, source.number, turn)
        block = (at * step + shift) % full
    words = min(source.block, source.size - at * source.block)
    return turn, block, min(words, source.taken - turn * source.size - at * source.block)


def _placed(docs: DataFrame, source: Column, parts: int, seed: int) -> DataFrame:
    """Each document's ``size`` in words and, as ``at``, the words before it in its source's random order.

    The order is cut into ``parts``, each summed by itself, so that no task holds a large source.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    drawn = F.xxhash64(F.lit(seed), F.col("doc_id"), text_key(F.col("text")))
    sized = docs.select("doc_id", source.cast("string").alias("source"), size.alias("size"), text_key(F.col("text")).alias("text_key"), drawn.alias("drawn"))
    sized = stored(sized.withColumn("part", F.pmod("drawn", F.lit(parts)).cast("int")), new_dir(docs.sparkSession, "sizes"))
    within = Window.partitionBy("source", "part").orderBy("drawn", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    sums = sized.groupBy("source", "part").agg(F.sum("size").alias("words"))
    before = sums.select("source", "part", F.coalesce(F.sum("words").over(Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    before = before.select(F.col("source").alias("_source"), F.col("part").alias("_part"), "before")
    placed = sized.withColumn("at", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = placed.join(before, F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_part")))
    return placed.select("doc_id", "source", "size", (F.col("before") + F.col("at")).alias("at"), "text_key")


@dataclass(frozen=True)
class Mix:
    """All ``documents`` with what the mix asks of their source, and the drawn ``pieces`` of documents."""

    documents: DataFrame
    pieces: DataFrame


def mix(docs: DataFrame, weigh: Callable[[Sequence[str | None]], Mapping[str | None, float]], share: float = 1.0, most: float = 1.0, source: str = "source", shards: int = 64, block: int = 16_384, parts: int = 256, seed: int = 1) -> Mix:
    """Draw ``share`` times the words of all ``docs``, parted among their sources by weight.

    ``weigh`` returns each source's weight; it is given their names by code point,
    null last. No source is used more than ``most`` times. ``documents`` have ``doc_id,
    source, size, at, source_size, target``, and ``pieces`` have ``shard, place`` (the
    order within the shard), ``doc_id, source, at, start, length, text_key``: a
    document's words from ``start`` on. Documents are cut only where blocks begin and
    end. ``at`` tells a source's documents apart, should they repeat a ``doc_id``.

    Every document counts, whatever its source; null is a source too. Null and empty
    texts have no words and are never drawn. A few numbers for each source reach the
    driver and the tasks: sources are what people set weights for. Corpora of more
    than a billion blocks need longer blocks.
    """
    spark = docs.sparkSession
    placed = stored(_placed(docs, F.col(source), parts, seed), new_dir(spark, "placed"))
    sizes = {r.source: r.words for r in placed.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    aims = targets(sizes, weigh(names), share * sum(sizes.values()), most)
    sources = [Source(s, i, sizes[s], aims[s], block) for i, s in enumerate(names)]
    quotas = np.array([s.quota for s in sources], np.int64)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (shard,) in rows(batches, "id"):
            mine, before = shard_share(quotas, shard, shards, seed)
            for s in np.flatnonzero(mine).tolist():
                end = int(before[s] + mine[s])
                for at in range(int(before[s]), end, 1 << 16):
                    turns, blocks, words = zip(*(_drawn(sources[s], rank, seed) for rank in range(at, min(at + (1 << 16), end))), strict=True)
                    columns = np.full(len(turns), shard), np.full(len(turns), s), turns, blocks, words
                    yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["shard", "number", "pass", "block", "words"])

    drawn = spark.range(shards if sources else 0).repartition("id").mapInArrow(draw, "shard long, number long, pass long, block long, words long")
    known = spark.createDataFrame([(s.name, s.number, s.size, float(s.target)) for s in sources], "_source string, number long, source_size long, target double")
    placed = placed.join(F.broadcast(known), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")  # one row for each source
    blocks = F.sequence(F.floor(F.col("at") / block), F.floor((F.col("at") + F.col("size") - 1) / block))
    cut = placed.filter("size > 0").select("doc_id", "source", "size", "at", "text_key", "number", F.explode(blocks).alias("block"))
    start = F.greatest(F.lit(0), F.col("block") * block - F.col("at"))
    end = F.least(F.col("size"), F.col("block") * block + F.col("words") - F.col("at"))
    found = cut.join(drawn, ["number", "block"]).withColumns({"start": start, "length": end - start}).filter("length > 0")
    place = F.struct(F.xxhash64(F.lit(seed), "number", "pass", "block").alias("drawn"), "number", "pass", "block", "at")
    return Mix(placed.drop("text_key", "number"), found.select("shard", place.alias("place"), "doc_id", "source", "at", "start", "length", "text_key"))


def with_texts(pieces: DataFrame, docs: DataFrame) -> DataFrame:
    """Add each piece's ``text``, white space included, so that all pieces of a document make up its whole text."""
    texts = docs.select(F.col("doc_id").alias("_doc"), text_key(F.col("text")).alias("_key"), F.col("text").alias("_text")).dropDuplicates(["_doc", "_key"])
    texts = stored(texts, new_dir(docs.sparkSession, "texts"))
    found = pieces.join(texts, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_key") == F.col("_key"))).drop("_doc", "_key")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch, out = whole.slice(at, 1000), []
                for text, start, length in rows([batch], "_text", "start", "length"):
                    words = [m.start() for m in re.finditer(WORD, text)]
                    out.append(text[words[start] if start else 0 : words[start + length] if start + length < len(words) else None])
                yield batch.drop_columns(["_text"]).append_column("text", pa.array(out, pa.string()))

    return found.mapInArrow(cut, found.drop("_text").withColumn("text", F.lit("")).schema)
