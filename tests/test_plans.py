"""Plan shape: reports stay JVM-side, scans are pruned, top-k is distributed."""

import pytest

from fleetlens.plans import history, reports


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = ["anomaly_details", "alert_summary", "fleet_kpis", "cpu_trend", "volume_by_region",
           "temp_histogram", "cpu_trend_hourly", "volume_by_region_daily",
           "anomaly_details_full_history"]
HISTORY = ["hourly_fleet_rollup", "host_latest_reading", "host_daily_health", "silent_hosts",
           "reading_gaps", "overheat_episodes", "conflicting_readings", "region_percentiles_exact"]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_use_no_python_and_a_distributed_top_k(spark, sf001, name):
    plan = plan_of(getattr(reports, name)(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan
    # The histogram reads its checkpointed compact table, not the top-k again.
    if not name.endswith(("hourly", "daily", "full_history")) and name != "temp_histogram":
        assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("name", HISTORY)
def test_history_moves_rows_to_one_task_only_as_partial_aggregates(spark, sf001, name):
    """A single-partition exchange may only carry one partial row per task."""
    lines = plan_of(getattr(history, name)(spark, sf001)).splitlines()
    assert not any("Python" in line for line in lines)
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "HashAggregate(keys=[]" in lines[i + 1], lines[i:i + 3]


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(reports.volume_by_region_daily(spark, sf001))
    assert "ReadSchema: struct<host_id:string,timestamp:timestamp>" in plan


def test_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(reports.anomaly_details_full_history(spark, sf001))
    assert "PushedFilters: [Or(" in plan
