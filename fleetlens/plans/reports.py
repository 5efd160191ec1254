"""Dashboard reports over the hot store, on its snapshot or its whole history.

Each function takes a session and the folder holding the input tables, and
returns a lazy DataFrame; nothing is collected here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.region import with_region
from fleetlens.operators import alerts, charts, kpis, snapshot
from fleetlens.plans.inputs import hot


def _snap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot.latest(hot(spark, tables_dir))


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot.ranked_latest(hot(spark, tables_dir))


def anomaly_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.anomaly_details(_snap(spark, tables_dir))


def alert_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.alert_summary(_snap(spark, tables_dir))


def fleet_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpis(_snap(spark, tables_dir))


def kpi_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_labels(kpis.kpis(_snap(spark, tables_dir)))


def cpu_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.cpu_trend(_snap(spark, tables_dir))


def volume_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.volume_by_region(_snap(spark, tables_dir))


def temp_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.temp_histogram(_snap(spark, tables_dir))


def live_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot.live_feed(hot(spark, tables_dir))


def region_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_region(hot(spark, tables_dir).select("host_id").distinct())


def anomaly_details_full_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.anomaly_details(hot(spark, tables_dir))


def alert_summary_full_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.alert_summary(hot(spark, tables_dir))


def fleet_kpis_full_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpis(hot(spark, tables_dir))


def cpu_trend_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.cpu_trend_hourly(hot(spark, tables_dir))


def temp_histogram_width5(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.temp_histogram_fixed(hot(spark, tables_dir), 5.0)


def volume_by_region_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.volume_by_region_daily(hot(spark, tables_dir))


def fleet_power_draw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.power_draw_by_region(hot(spark, tables_dir))
