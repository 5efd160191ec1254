"""Full-history analytics over the hot store: hosts, sequences, quality and statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.time import utc_date
from fleetlens.operators import hosts, power, quality, sequence, sketches, smoothing, stats
from fleetlens.plans.inputs import hot
from fleetlens.session import job_dir, new_run_id


def host_id_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hosts.host_id_aliases(hot(spark, tables_dir))


def site_heating_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.site_heating_hours(hot(spark, tables_dir))


def hourly_fleet_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hosts.hourly_fleet_rollup(hot(spark, tables_dir))


def host_latest_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hosts.host_latest_reading(hot(spark, tables_dir))


def host_daily_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hosts.host_daily_health(hot(spark, tables_dir))


def top_hottest_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hosts.top_hottest_hosts(hot(spark, tables_dir))


def host_anomaly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hosts.host_anomaly_counts(hot(spark, tables_dir))


def silent_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hosts.silent_hosts(hot(spark, tables_dir))


def reading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequence.reading_gaps(hot(spark, tables_dir))


def host_energy_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequence.host_energy_daily(hot(spark, tables_dir))


def overheat_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequence.overheat_episodes(hot(spark, tables_dir))


def ewma_spike_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return smoothing.ewma_spikes(hot(spark, tables_dir))


def exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.exact_duplicate_rows(hot(spark, tables_dir))


def conflicting_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.conflicting_readings(hot(spark, tables_dir))


def region_percentiles_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.exact_percentiles(hot(spark, tables_dir))


def approx_temp_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.approx_percentiles(hot(spark, tables_dir))


def approx_distinct_hosts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.approx_distinct_hosts_daily(hot(spark, tables_dir))


def cpu_temp_correlation_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.correlation_by_region(hot(spark, tables_dir))


def temp_cpu_linear_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.linear_fit_by_region(hot(spark, tables_dir))


def sigma_clipped_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.sigma_clipped_baseline(hot(spark, tables_dir))


def hosts_hotter_than_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.hosts_hotter_than_load(hot(spark, tables_dir))


def host_temperature_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.temperature_shifts(hot(spark, tables_dir))


def peak_power_draw_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return power.peak_power_draw_daily(hot(spark, tables_dir))


def weekly_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings, hosts and temperature percentiles per week and region, from stored hourly summaries."""
    path = job_dir(spark, "hourly_sketches", new_run_id())
    sketches.hourly_sketches(hot(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return sketches.period_statistics(spark.read.parquet(path), F.trunc(utc_date("hour"), "week")).withColumnRenamed("period", "week")
