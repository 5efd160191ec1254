"""How many live lines a bounded-lateness stream would discard.

A stream with allowed lateness L keeps a watermark: the latest event time
seen so far minus L. A line whose event time is below the watermark when it
arrives is discarded. Over lines in arrival (seq) order, the watermark at a
line is the running maximum of earlier event times, computed here as a
distributed prefix maximum: within seq blocks, then across blocks from a
per-block table, itself prefixed in super-blocks, so no window ever holds
more than one block of lines or one super-block of blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.time import utc_hour

DEFAULT_ALLOWANCES = (60, 600, 3600, 6 * 3600, 86400)
BLOCK_LINES = 100_000
SUPER_BLOCK = 1_000


def _prefix_max_before(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Adds, per row, the maximum ``value`` of all rows with a smaller ``key``.

    Two levels keep every window small: rows are grouped in super-blocks of
    ``SUPER_BLOCK`` keys; a window within each super-block gives the
    in-block prefix, and a window over the super-block maxima (one row per
    super-block) gives the offset.
    """
    sup = F.floor(F.col(key) / F.lit(SUPER_BLOCK))
    df = df.withColumn("_sup", sup)
    inner = df.withColumn("_in", F.max(value).over(
        Window.partitionBy("_sup").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)))
    sups = df.groupBy("_sup").agg(F.max(value).alias("_sm"))
    sups = sups.select("_sup", F.max("_sm").over(
        Window.orderBy("_sup").rowsBetween(Window.unboundedPreceding, -1)).alias("_off"))
    return inner.join(sups, "_sup").select(
        *df.columns[:-1], F.greatest("_in", "_off").alias(name))


def late_drop_counts(decoded: DataFrame, allowances: Sequence[int] = DEFAULT_ALLOWANCES,
                     block_lines: int = BLOCK_LINES) -> DataFrame:
    """Per arrival hour and allowed lateness (seconds): lines, and those discarded.

    Lines with no event time cannot be placed and are never counted as dropped.
    """
    rows = decoded.select("seq", "received_at", F.unix_micros("timestamp").alias("t"))
    rows = rows.withColumn("_blk", F.floor(F.col("seq") / F.lit(block_lines)))
    before = Window.partitionBy("_blk").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    inner = rows.withColumn("_m_in", F.max("t").over(before))
    blocks = _prefix_max_before(rows.groupBy("_blk").agg(F.max("t").alias("_bm")),
                                "_blk", "_bm", "_m_prev")
    seen = inner.join(blocks.select("_blk", "_m_prev"), "_blk").withColumn(
        "_wm", F.greatest("_m_in", "_m_prev"))
    checks = F.array(*[
        F.struct(F.lit(int(a)).alias("allowed_lateness_seconds"),
                 F.coalesce(F.col("t") < F.col("_wm") - F.lit(int(a) * 1_000_000),
                            F.lit(False)).alias("dropped"))
        for a in allowances
    ])
    flat = seen.select(utc_hour("received_at").alias("hour"), F.inline(checks))
    return flat.groupBy("hour", "allowed_lateness_seconds").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("dropped").cast("bigint").alias("dropped"),
    )
