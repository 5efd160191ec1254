"""Rendezvous hashing: place records on weighted shards so that few move when shards change.

Every shard draws a score from a record's key and the shard's own name, and the
highest score wins. A new shard can only win records for itself, and a removed
one only gives up its own. A shard's share is proportional to its weight.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Hashes are cut to as many bits as a double holds exactly.
BITS = 52


def shard_of(key: Column, shards: int | Sequence[int] | Mapping[int, float]) -> Column:
    """The shard of a key: among 0 to n - 1, a list of shards, or shards with weights.

    The same key always gets the same shard; null is a key like any other.
    Shards without weight get nothing.
    """
    if isinstance(shards, int):
        shards = range(shards)
    weights = dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1.0)
    used = {k: float(w) for k, w in weights.items() if w > 0}
    if not used:
        raise ValueError("no shard has a weight")

    def score(shard: int, weight: float) -> Column:
        drawn = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 64 - BITS) + F.lit(0.5)) / F.lit(float(2**BITS))
        return F.struct((F.lit(-weight) / F.log(drawn)).alias("score"), F.lit(shard).alias("shard"))

    scores = [score(k, w) for k, w in sorted(used.items())]
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def with_slots(df: DataFrame, shard: str, key: str, ties: Sequence[str] = (), parts: int = 64) -> DataFrame:
    """Number each shard's records from 0 without gaps, as column ``slot``.

    Each shard is split into ``parts`` by a hash of the key, numbered apart, and
    counts of the earlier parts are added, so no task sorts a whole shard. Rows
    that repeat key and ``ties`` take slots in any order.
    """
    split = df.withColumn("_part", F.pmod(F.xxhash64(F.lit("slot"), F.col(key), *ties), F.lit(parts)))
    counts = split.groupBy(shard, "_part").agg(F.count("*").alias("_rows"))
    earlier = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # At most one row for each shard and part.
    before = counts.select(shard, "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(shard, "_part").orderBy(key, *ties))
    numbered = split.withColumn("_place", place).join(F.broadcast(before), [shard, "_part"])
    return numbered.withColumn("slot", F.col("_before") + F.col("_place") - 1).drop("_part", "_before", "_place")
