"""Fleet KPIs and their display labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.labels import one_decimal
from fleetlens.functions.region import region_of
from fleetlens.functions.order import newest_first_key
from fleetlens.functions.units import watts_to_kw
from fleetlens.operators.alerts import is_anomalous
from fleetlens.session import shared_dir


def kpis(df: DataFrame) -> DataFrame:
    """One row of fleet KPIs over ``df``, unrounded.

    ``total_power_kw`` sums power *readings* (0.0 when there are none): it is
    neither present draw nor energy. ``current_*`` are the gauges of the first
    row in newest-first order, even if NULL; no older row stands in. The
    newest row is found with ``min_by`` over an order key, a mergeable
    aggregate, so the whole computation is one partial/final aggregation.
    """
    agg = df.agg(
        F.avg("temp_c").alias("avg_temp_c"),
        F.avg("cpu_load").alias("avg_cpu_load"),
        watts_to_kw(F.coalesce(F.sum("power_watts"), F.lit(0.0))).alias("total_power_kw"),
        F.min_by(F.struct("temp_c", "cpu_load"), newest_first_key()).alias("_cur"),
    )
    return agg.select(
        "avg_temp_c",
        "avg_cpu_load",
        F.col("total_power_kw").cast("double").alias("total_power_kw"),
        F.col("_cur.temp_c").alias("current_temp_c"),
        F.col("_cur.cpu_load").alias("current_cpu_load"),
        (F.col("_cur.temp_c") - F.col("avg_temp_c")).alias("temp_delta"),
        (F.col("_cur.cpu_load") - F.col("avg_cpu_load")).alias("cpu_delta"),
    )


def kpi_labels(kpi_row: DataFrame) -> DataFrame:
    """The KPI row as display strings with one decimal and units."""
    return kpi_row.select(
        one_decimal("avg_temp_c", " °C").alias("avg_temp_label"),
        one_decimal("avg_cpu_load", "%").alias("avg_cpu_label"),
        one_decimal("total_power_kw", " kW").alias("power_label"),
        one_decimal("temp_delta").alias("temp_delta_label"),
        one_decimal("cpu_delta").alias("cpu_delta_label"),
    )


def power_draw_by_region(df: DataFrame, silence_seconds: int = 86_400) -> DataFrame:
    """Present power draw per region: each host's newest power reading, summed.

    A host's newest reading is the one with the latest time among its rows
    with a power value (ties: the highest reading, so repeats do not matter).
    Hosts whose newest reading is more than ``silence_seconds`` older than the
    fleet's are counted in ``silent_hosts`` and add nothing to the draw, which is
    NULL where every host is silent. Unlike ``kpis().total_power_kw`` this is a
    draw in kW, not a sum of readings over time.
    """
    rows = df.filter(F.col("host_id").isNotNull() & F.col("timestamp").isNotNull()
                     & F.col("power_watts").isNotNull())
    newest = rows.groupBy("host_id").agg(F.max(F.struct("timestamp", "power_watts")).alias("_n"))
    shared_dir(df.sparkSession)
    newest = newest.select("host_id", "_n.*").checkpoint()  # one row per host
    now = newest.agg(F.max(F.unix_micros("timestamp"))).first()[0] or 0
    present = F.unix_micros("timestamp") >= F.lit(now - silence_seconds * 1_000_000)
    return newest.groupBy(region_of("host_id").alias("region")).agg(
        F.count_if(present).alias("hosts"),
        watts_to_kw(F.sum(F.when(present, F.col("power_watts")))).alias("draw_kw"),
        F.max("timestamp").alias("as_of"),
        F.count_if(~present).alias("silent_hosts"),
    )


def region_summary(df: DataFrame) -> DataFrame:
    """Per region: rows, anomalous readings, and the mean temperature and CPU load."""
    return df.groupBy(region_of("host_id").alias("region")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_anomalous()).alias("anomaly_count"),
        F.avg("temp_c").alias("avg_temp_c"),
        F.avg("cpu_load").alias("avg_cpu_load"),
    )
