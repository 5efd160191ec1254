"""The project's input tables, read from one folder of Parquet tables.

The three site feeds land as Parquet tables here; their mapping is the same
as for the sites' native CSV, JSON and Parquet files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators.conform import GERMANY, INDIA, USA, conform, unify
from fleetlens.operators.decode import decode_lines
from fleetlens.schema import SourceSpec
from fleetlens.session import use_utc
from fleetlens.sources.files import (
    read_archive_table,
    read_feed,
    read_hot_table,
    read_live_table,
    spread,
    table_path,
)

FEED_TABLES = {"india": "india_readings", "usa": "us_readings", "germany": "de_readings"}
SPECS = {"india": INDIA, "usa": USA, "germany": GERMANY}


def feed_spec(feed: str) -> SourceSpec:
    return SPECS[feed].with_format("parquet")


def raw_feed(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    return read_feed(spark, feed_spec(feed), table_path(tables_dir, FEED_TABLES[feed]))


def conformed_feed(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    use_utc(spark)
    return conform(raw_feed(spark, tables_dir, feed), SPECS[feed])


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unify(*[conformed_feed(spark, tables_dir, f) for f in FEED_TABLES])


def hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_hot_table(spark, tables_dir)


def live_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live lines, spread over the cores when the table has too few splits."""
    use_utc(spark)
    return spread(read_live_table(spark, tables_dir))


def decoded_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_lines(live_lines(spark, tables_dir))


def archive_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return spread(read_archive_table(spark, tables_dir))
