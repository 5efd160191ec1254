"""Fewer and larger files, laid out so that a query on a host and a time reads few of them.

Streaming leaves at least one small file for each batch, and every one of them spans
all hosts. Here rows are dealt to files along a Z-curve over host and time: a file
covers few hosts and a short time, which its footer tells, so readers skip the others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.schema import CANONICAL_COLUMNS
from fleetlens.sources.stores import write_version

TIME_TYPE = "spark.sql.parquet.outputTimestampType"


@contextmanager
def _searchable_times(spark: SparkSession) -> Iterator[None]:
    """Write times as plain integers: Spark's default type has no least and greatest value in the footer."""
    before = spark.conf.get(TIME_TYPE)
    spark.conf.set(TIME_TYPE, "TIMESTAMP_MICROS")
    try:
        yield
    finally:
        spark.conf.set(TIME_TYPE, before)


def _spread_cell(value: Column, bounds: Sequence, first: int = 0) -> Column:
    """How many of the sorted bounds a value has reached, with a zero bit before each bit; a null has reached all."""
    if not bounds:
        return F.lit(int(f"{first:b}", 4))
    middle = len(bounds) // 2
    return F.when(value < F.lit(bounds[middle]), _spread_cell(value, bounds[:middle], first)).otherwise(
        _spread_cell(value, bounds[middle + 1:], first + middle + 1))


def place_on_curve(df: DataFrame, cells: int = 64) -> Column:
    """Each row's place on a Z-curve over ``cells`` ranges of hosts and as many of times.

    Only the ranges' bounds reach the driver. Ranges hold about equally many hosts, and
    equally many rows by time.
    """
    hosts = df.select("host_id").filter("host_id is not null").distinct().repartitionByRange(cells, "host_id")
    firsts = hosts.groupBy(F.spark_partition_id().alias("part")).agg(F.min("host_id").alias("first")).collect()
    at = F.unix_micros("timestamp")
    times = df.agg(F.percentile_approx(at, [i / cells for i in range(1, cells)], 10_000)).first()[0]
    return 2 * _spread_cell(F.col("host_id"), sorted(r["first"] for r in firsts)[1:]) + _spread_cell(at, sorted(set(times or [])))


def compact(df: DataFrame, root: str, rows_per_file: int = 5_000_000) -> str:
    """Write all readings as a new version of the table at ``root``, and return its folder.

    Repeated rows stay. A busy host's rows are spread over files by time. The files
    that ``df`` was read from are left to their owner.
    """
    rows = df.select(*CANONICAL_COLUMNS)
    files = max(1, math.ceil(rows.count() / rows_per_file))
    placed = rows.withColumn("place", place_on_curve(rows)).repartitionByRange(files, "place", "host_id", "timestamp")
    with _searchable_times(df.sparkSession):
        return write_version(placed.sortWithinPartitions("host_id", "timestamp").drop("place"), root)
