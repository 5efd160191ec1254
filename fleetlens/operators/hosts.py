"""Per-host and per-period rollups over the whole history.

All are hash aggregates with partial (map-side) aggregation, so a host that
sends a third of all rows is pre-aggregated in every task before any shuffle.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.order import newest_first_key
from fleetlens.functions.region import region_of, with_region
from fleetlens.functions.time import utc_date, utc_hour
from fleetlens.operators.alerts import is_anomalous
from fleetlens.session import shared_dir
from fleetlens.schema import CANONICAL_COLUMNS


def host_latest_reading(df: DataFrame) -> DataFrame:
    """Each non-NULL host's first row in newest-first order, with its region.

    ``min_by`` over the order key is mergeable, so this is one aggregation and
    never sorts or windows a host's rows.
    """
    rows = df.filter(F.col("host_id").isNotNull())
    best = rows.groupBy("host_id").agg(
        F.min_by(F.struct(*CANONICAL_COLUMNS[1:]), newest_first_key()).alias("_r")
    )
    return with_region(best.select("host_id", "_r.*"))


def top_hottest_hosts(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` hosts with the highest temperature ever, ties by host id."""
    per_host = (
        df.filter(F.col("host_id").isNotNull())
        .groupBy("host_id")
        .agg(F.max("temp_c").alias("max_temp_c"), F.count(F.lit(1)).alias("readings"))
        .filter(F.col("max_temp_c").isNotNull())
    )
    order = [F.col("max_temp_c").desc(), F.col("host_id").asc()]
    top = per_host.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "host_id", "max_temp_c", "readings",
    )


def host_anomaly_counts(df: DataFrame) -> DataFrame:
    """Per host: anomalous readings, first and last time, peak temperature among them."""
    return (
        df.filter(is_anomalous() & F.col("host_id").isNotNull())
        .groupBy("host_id")
        .agg(
            F.count(F.lit(1)).alias("anomaly_rows"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
            F.max("temp_c").alias("max_temp_c"),
        )
        .select("host_id", region_of("host_id").alias("region"), "anomaly_rows", "first_at",
                "last_at", "max_temp_c")
    )


def silent_hosts(df: DataFrame, silence_seconds: int = 3600) -> DataFrame:
    """Hosts whose last reading is more than ``silence_seconds`` older than the fleet's newest.

    The table is scanned once into per-host maxima (one row per host,
    checkpointed); the fleet's newest time is read from those and the
    silent hosts are selected from the same small table.
    """
    shared_dir(df.sparkSession)
    last = df.groupBy("host_id").agg(F.max("timestamp").alias("last_seen")).checkpoint()
    newest = last.agg(F.max(F.unix_micros("last_seen"))).first()[0]
    if newest is None:
        newest_col = F.lit(None).cast("bigint")
    else:
        newest_col = F.lit(int(newest))
    silent_us = newest_col - F.unix_micros(F.col("last_seen"))
    return (
        last.filter(F.col("host_id").isNotNull() & F.col("last_seen").isNotNull())
        .filter(silent_us > F.lit(silence_seconds * 1_000_000))
        .select(
            "host_id",
            region_of("host_id").alias("region"),
            "last_seen",
            F.floor(silent_us / F.lit(1_000_000)).cast("bigint").alias("silent_seconds"),
        )
    )


def _health_aggs() -> list:
    return [
        F.count(F.lit(1)).alias("readings"),
        F.avg("temp_c").alias("avg_temp_c"),
        F.max("temp_c").alias("max_temp_c"),
        F.avg("cpu_load").alias("avg_cpu_load"),
        F.max("cpu_load").alias("max_cpu_load"),
        F.count_if(is_anomalous()).cast("bigint").alias("anomaly_count"),
    ]


def host_daily_health(df: DataFrame) -> DataFrame:
    """Per host and UTC day: readings, mean and peak gauges, anomalous readings."""
    return (
        df.filter(F.col("host_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("host_id", utc_date("timestamp").alias("day"))
        .agg(*_health_aggs())
    )


def hourly_host_cells(df: DataFrame) -> DataFrame:
    """Readings reduced to one row per UTC hour and host; such rows can be added up further."""
    rows = with_region(df.filter(F.col("timestamp").isNotNull())).withColumn(
        "hour", utc_hour("timestamp")
    )
    return rows.groupBy("hour", "region", "host_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("temp_c").alias("st"), F.count("temp_c").alias("nt"), F.max("temp_c").alias("mt"),
        F.sum("cpu_load").alias("sc"), F.count("cpu_load").alias("nc"),
        F.max("cpu_load").alias("mc"),
        F.count_if(is_anomalous()).alias("na"),
    )


def rollup_of_cells(cells: DataFrame) -> DataFrame:
    """Per hour and region: volume, gauges, anomalies and hosts; a host may have several cells."""
    per_host = cells.groupBy("hour", "region", "host_id").agg(
        *[F.sum(c).alias(c) for c in ("n", "st", "nt", "sc", "nc", "na")],
        *[F.max(c).alias(c) for c in ("mt", "mc")])
    return _rollup(per_host)


def _rollup(per_host: DataFrame) -> DataFrame:
    return per_host.groupBy("hour", "region").agg(
        F.sum("n").cast("bigint").alias("readings"),
        F.try_divide(F.sum("st"), F.sum("nt")).alias("avg_temp_c"),
        F.max("mt").alias("max_temp_c"),
        F.try_divide(F.sum("sc"), F.sum("nc")).alias("avg_cpu_load"),
        F.max("mc").alias("max_cpu_load"),
        F.sum("na").cast("bigint").alias("anomaly_count"),
        F.count("host_id").cast("bigint").alias("hosts"),
    )


def hourly_fleet_rollup(df: DataFrame) -> DataFrame:
    """Per UTC hour and region: volume, gauges, anomalies and distinct active hosts.

    Distinct hosts are counted in a second aggregation over (hour, region,
    host) partials, so no distinct-expansion of the raw rows is needed.
    """
    return _rollup(hourly_host_cells(df))


def machine_name(host: pd.Series) -> pd.Series:
    """A host id's plain spelling: compatibility forms unified, trimmed, lower-cased."""
    return host.str.normalize("NFKC").str.strip().str.lower()


def host_id_aliases(df: DataFrame) -> DataFrame:
    """Host ids that are other spellings of one machine, with what each one holds.

    Python sees one row per host id, never a reading.
    """
    shared_dir(df.sparkSession)
    ids = df.filter(F.col("host_id").isNotNull()).groupBy("host_id").agg(
        F.count(F.lit(1)).alias("readings"), F.max("timestamp").alias("last_seen")).checkpoint()
    named = ids.withColumn("machine", F.pandas_udf(machine_name, "string")("host_id"))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("machine"))
    return named.withColumn("spellings", spellings).filter("spellings > 1").select(
        "machine", "host_id", region_of("host_id").alias("region"), "readings", "last_seen")
