"""Queries over the raw feeds and the live lines: conforming, decoding, quality."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import quality, sequence, stats
from fleetlens.operators.conform import canonical, unify
from fleetlens.operators.decode import decode_lines
from fleetlens.plans.inputs import (
    FEED_TABLES,
    conformed_feed,
    decoded_live,
    history,
    hot,
    live_lines,
    raw_feed,
)
from fleetlens.session import use_utc


def conform_india(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conformed_feed(spark, tables_dir, "india")


def conform_usa(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conformed_feed(spark, tables_dir, "usa")


def conform_germany(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conformed_feed(spark, tables_dir, "germany")


def history_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history(spark, tables_dir)


def decode_live_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decoded_live(spark, tables_dir)


def serving_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History and live rows as one canonical table, nothing reconciled."""
    return unify(history(spark, tables_dir), canonical(decoded_live(spark, tables_dir)))


def raw_feeds_merged_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw feeds in one table whose schema is the union of theirs."""
    use_utc(spark)
    tagged = [raw_feed(spark, tables_dir, f).select(F.lit(f).alias("feed"), "*")
              for f in FEED_TABLES]
    return unify(*tagged, allow_missing=True)


def out_of_range_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.out_of_range_readings(history(spark, tables_dir))


def feed_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: rows, NULL hosts/times/temperatures after conforming, repeats, undecodable."""
    use_utc(spark)
    parts = []
    for feed in FEED_TABLES:
        raw = raw_feed(spark, tables_dir, feed)
        conformed = conformed_feed(spark, tables_dir, feed)
        counts = conformed.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("host_id").isNull()).alias("null_host"),
            F.count_if(F.col("timestamp").isNull()).alias("null_time"),
            F.count_if(F.col("temp_c").isNull()).alias("null_temp"),
        )
        distinct = raw.distinct().select(F.count(F.lit(1))).scalar()
        parts.append(counts.select(F.lit(feed).alias("feed"), "*",
                                   (F.col("rows") - distinct).alias("repeated_rows"),
                                   F.lit(0).alias("undecodable")))
    lines = live_lines(spark, tables_dir)
    dec = decode_lines(lines, flag="not_json")
    counts = dec.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("host_id").isNull()).alias("null_host"),
        F.count_if(F.col("timestamp").isNull()).alias("null_time"),
        F.count_if(F.col("temp_c").isNull()).alias("null_temp"),
        F.count_if(F.col("not_json")).alias("undecodable"),
    )
    distinct = lines.select(quality.text_hash("value")).distinct().select(F.count(F.lit(1))).scalar()
    parts.append(counts.select(F.lit("live").alias("feed"), "rows", "null_host", "null_time",
                               "null_temp", (F.col("rows") - distinct).alias("repeated_rows"),
                               "undecodable"))
    out = reduce(DataFrame.unionByName, parts)
    return out.select("feed", *[F.col(c).cast("bigint").alias(c) for c in
                                ("rows", "null_host", "null_time", "null_temp",
                                 "repeated_rows", "undecodable")])


def live_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.schema_drift(live_lines(spark, tables_dir))


def late_live_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    dec = decode_lines(live_lines(spark, tables_dir), keep=("seq", "received_at"))
    return quality.late_lines(dec)


def redelivered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.redelivered_lines(live_lines(spark, tables_dir))


def heavy_hitter_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.heavy_hitters(decoded_live(spark, tables_dir))


def live_changes_since_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    dec = decode_lines(live_lines(spark, tables_dir), keep=("seq",))
    return sequence.changes_since_history(dec, hot(spark, tables_dir))
