"""Exponentially weighted baselines per host, as a distributed prefix scan.

For a host's temperatures t1, t2, ... in (timestamp, temp_c) order the
baseline is e1 = t1, e_i = alpha * t_i + (1 - alpha) * e_(i-1). The
recurrence is sequential, so it cannot be a window aggregate. Instead:

1. Range-partition all rows on (host, time, temp) and sort within
   partitions. Range bounds split even the busiest host over many tasks.
2. Each task scans its sorted rows once, one Arrow batch in memory at a time,
   and runs the recurrence per host segment, assuming the segment's first
   temperature as its carry-in.
3. A per-(partition, host) summary, at most one row per task per host, is
   folded in partition order (a higher-order ``aggregate``, on the JVM) to
   get each segment's true carry-in.
4. Each row is corrected by (1 - alpha)^k times the carry error. The first
   segment of a host needs no correction, so most results are the plain
   sequential recurrence bit for bit.

Times travel as microseconds, since Python cannot hold those beyond the year
9999. The scanned rows are checkpointed so range bounds are sampled only once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import shared_dir

_SCAN_SCHEMA = (
    "pid int, host_id string, at_us long, temp_c double, k long, "
    "e_prev double, e_after double, seg_assumed double"
)


def _scan(alpha: float):
    decay = 1.0 - alpha

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        host, k, e, assumed = None, 0, 0.0, 0.0
        for pdf in batches:
            scanned = []
            for h, t in zip(pdf["host_id"].tolist(), pdf["temp_c"].tolist(), strict=True):
                if h != host:
                    host, k, e, assumed = h, 0, t, t
                before = e
                k += 1
                # e1 = t1 exactly; later values follow the recurrence.
                e = t if k == 1 else alpha * t + decay * e
                scanned.append((k, before, e, assumed))
            columns = pd.DataFrame(scanned, columns=["k", "e_prev", "e_after", "seg_assumed"])
            yield pd.concat([pdf.assign(pid=pid).reset_index(drop=True), columns], axis=1)

    return run


def _carries(segments: DataFrame, alpha: float) -> DataFrame:
    """Each (task, host) segment's true carry-in, and whether it is the host's first.

    A host's segment list has at most one entry per task, so it is gathered
    per host and folded with a higher-order ``aggregate``: the carry into the
    next segment is the segment's assumed end plus its decayed carry error.
    """
    decay = 1.0 - alpha
    seg = F.struct("pid", "seg_assumed", "seg_end", "seg_n")
    ordered = segments.groupBy("host_id").agg(F.array_sort(F.collect_list(seg)).alias("_segs"))
    start = F.struct(F.lit(None).cast("double").alias("c"),
                     F.array().cast("array<struct<pid:int,carry:double,first:boolean>>").alias("out"))

    def step(acc, x):
        c_in = F.coalesce(acc["c"], x["seg_assumed"])
        nxt = x["seg_end"] + F.pow(F.lit(decay), x["seg_n"]) * (c_in - x["seg_assumed"])
        return F.struct(nxt.alias("c"), F.array_append(
            acc["out"], F.struct(x["pid"].alias("pid"), c_in.alias("carry"),
                                 acc["c"].isNull().alias("first"))).alias("out"))

    folded = ordered.select("host_id", F.aggregate("_segs", start, step)["out"].alias("_c"))
    return folded.select("host_id", F.inline("_c"))


def ewma_baselines(df: DataFrame, alpha: float = 0.2, partitions: int | None = None) -> DataFrame:
    """Every reading after a host's first, with ``baseline`` = e_(i-1) and its position ``k``.

    Rows need non-NULL host_id, timestamp and temp_c; repeats each count.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = df.filter(
        F.col("host_id").isNotNull() & F.col("timestamp").isNotNull() & F.col("temp_c").isNotNull()
    ).select("host_id", F.unix_micros("timestamp").alias("at_us"), "temp_c")
    order = ["host_id", "at_us", "temp_c"]
    scanned = (
        rows.repartitionByRange(n, *order).sortWithinPartitions(*order)
        .mapInPandas(_scan(alpha), _SCAN_SCHEMA)
        .checkpoint()
    )
    segments = scanned.groupBy("pid", "host_id").agg(
        F.min("seg_assumed").alias("seg_assumed"),
        F.max_by("e_after", "k").alias("seg_end"),
        F.max("k").alias("seg_n"),
    )
    joined = scanned.join(_carries(segments, alpha), ["pid", "host_id"])
    correction = F.pow(F.lit(1.0 - alpha), F.col("k") - 1) * (F.col("carry") - F.col("seg_assumed"))
    baseline = F.when(F.col("first"), F.col("e_prev")).otherwise(F.col("e_prev") + correction)
    return joined.filter(~(F.col("first") & (F.col("k") == 1))).select(
        "host_id", F.timestamp_micros("at_us").alias("timestamp"), "temp_c", baseline.alias("baseline")
    )


def ewma_spikes(df: DataFrame, alpha: float = 0.2, jump: float = 10.0,
                partitions: int | None = None) -> DataFrame:
    """Readings more than ``jump`` degrees above the host's baseline just before them."""
    b = ewma_baselines(df, alpha, partitions)
    return b.filter(F.col("temp_c") > F.col("baseline") + F.lit(jump))
