"""Threshold alerts: overheating or overloaded readings.

A reading is anomalous when ``cpu_load > 90`` or ``temp_c > 90``, both strict;
a NULL gauge never hides a breach of the other. Counts are of readings, not
hosts: a host breaching twice counts twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.region import with_region

CPU_LIMIT = 90.0
TEMP_LIMIT = 90.0


def is_anomalous(cpu_limit: float = CPU_LIMIT, temp_limit: float = TEMP_LIMIT) -> Column:
    """True for an anomalous reading; NULL or false otherwise.

    SQL's three-valued OR already gives "a NULL gauge does not hide a breach
    of the other" (NULL OR true is true), and filters and ``count_if`` treat
    NULL as false. Kept this plain, the predicate is pushed into the Parquet
    scan, where row-group statistics skip data that cannot breach.
    """
    return (F.col("cpu_load") > F.lit(cpu_limit)) | (F.col("temp_c") > F.lit(temp_limit))


def anomalies(df: DataFrame, cpu_limit: float = CPU_LIMIT, temp_limit: float = TEMP_LIMIT) -> DataFrame:
    return df.filter(is_anomalous(cpu_limit, temp_limit))


def anomaly_details(df: DataFrame, cpu_limit: float = CPU_LIMIT,
                    temp_limit: float = TEMP_LIMIT) -> DataFrame:
    """Anomalous readings as time, host, region, temperature and CPU; repeats kept."""
    return with_region(anomalies(df, cpu_limit, temp_limit)).select(
        "timestamp", "host_id", "region", "temp_c", "cpu_load"
    )


def alert_summary(df: DataFrame, cpu_limit: float = CPU_LIMIT,
                  temp_limit: float = TEMP_LIMIT) -> DataFrame:
    """One row: status ('waiting' when empty, 'critical' on any anomaly, else 'normal'),
    rows, anomalous rows and distinct anomalous hosts, in one aggregate."""
    anom = is_anomalous(cpu_limit, temp_limit)
    agg = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(anom).alias("anomaly_count"),
        F.count_distinct(F.when(anom, F.col("host_id"))).alias("anomaly_hosts"),
    )
    status = (
        F.when(F.col("rows") == 0, "waiting")
        .when(F.col("anomaly_count") > 0, "critical")
        .otherwise("normal")
    )
    return agg.select(
        status.alias("status"),
        F.col("rows").cast("bigint").alias("rows"),
        F.col("anomaly_count").cast("bigint").alias("anomaly_count"),
        F.col("anomaly_hosts").cast("bigint").alias("anomaly_hosts"),
    )
