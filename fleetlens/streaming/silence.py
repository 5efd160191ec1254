"""Alerts on live hosts that fall silent.

What is kept of a host are the spans of time in which it never paused for longer
than the limit, so the state grows with hosts and silences, not with lines. A
batch's lines are first reduced to one span per host and hour. A host is silent as
soon as the newest line of any host is further away than the limit.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.sources.stores import prune_versions, read_version, write_version

SPANS_DDL = "host_id string, first timestamp, last timestamp"
ALERTS_DDL = "host_id string, last_received timestamp, alert_at timestamp, resumed_at timestamp"


def active_spans(spans: DataFrame, limit_seconds: int) -> DataFrame:
    """Join each host's spans ``first, last`` that overlap or lie at most the limit apart."""
    host = Window.partitionBy("host_id").orderBy("first", "last")
    earlier = F.max("last").over(host.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("first") - F.unix_micros(earlier) > limit_seconds * 1_000_000
    numbered = spans.withColumn("_new", F.coalesce(apart, F.lit(False)).cast("int")).withColumn("_span", F.sum("_new").over(host.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("host_id", "_span").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_span")


def silences(spans: DataFrame, limit_seconds: int) -> DataFrame:
    """One alert per silence: since when, when it was due, and when the host came back, if it has."""
    newest = spans.select(F.max("last")).scalar()
    limit = F.make_dt_interval(secs=F.lit(limit_seconds))
    resumed = F.lead("first").over(Window.partitionBy("host_id").orderBy("first"))
    found = spans.select("host_id", F.col("last").alias("last_received"), (F.col("last") + limit).alias("alert_at"), resumed.alias("resumed_at"))
    return found.filter("host_id is not null").filter(F.col("resumed_at").isNotNull() | (F.col("alert_at") < newest))


def silence_sink(root: str, limit_seconds: int = 3600, keep: int = 2) -> Callable[[DataFrame, int], None]:
    """Keep ``<root>/alerts`` at all silences so far; batches have ``host_id`` and ``received_at``.

    Each batch writes both tables anew as versions of its own number, so a retried
    batch counts once. Lines without a host only tell the time.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        part = F.floor(F.unix_micros("received_at") / (limit_seconds * 1_000_000))
        spans = batch.groupBy("host_id", part.alias("_part")).agg(F.min("received_at").alias("first"), F.max("received_at").alias("last")).drop("_part")
        known = read_version(spark, f"{root}/spans", before=batch_id, schema=SPANS_DDL)
        path = write_version(active_spans(spans if known is None else known.unionByName(spans), limit_seconds), f"{root}/spans", version=batch_id)
        write_version(silences(spark.read.schema(SPANS_DDL).parquet(path), limit_seconds), f"{root}/alerts", version=batch_id)
        for table in ("spans", "alerts"):
            prune_versions(spark, f"{root}/{table}", keep)

    return run
