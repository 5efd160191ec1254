import pytest

from fleetlens.operators import alerts, kpis
from tests.rows import GOLDEN, canonical_df, utc


# Rows in these tests are made up for the tests.


@pytest.fixture()
def golden(spark):
    return canonical_df(spark, GOLDEN)


def test_golden_alert(golden):
    r = alerts.alert_summary(golden).first()
    assert (r.status, r.rows, r.anomaly_count, r.anomaly_hosts) == ("critical", 8, 3, 2)


def test_golden_kpis(golden):
    r = kpis.kpis(golden).first()
    assert r.avg_temp_c == pytest.approx(68.45)
    assert r.avg_cpu_load == pytest.approx(68.0)
    assert r.total_power_kw == pytest.approx(2.2505)
    assert r.temp_delta == pytest.approx(26.55)
    assert r.cpu_delta == pytest.approx(-63.0)


def test_thresholds_are_strict_and_null_safe(spark):
    df = canonical_df(spark, [
        ("a", utc(2024, 1, 1), 90.0, 90.0, None, None),
        ("b", utc(2024, 1, 1), 91.0, None, None, None),
        ("c", utc(2024, 1, 1), None, 90.5, None, None),
        ("c", utc(2024, 1, 2), None, 95.0, None, None),
    ])
    hosts = sorted(r.host_id for r in alerts.anomalies(df).collect())
    assert hosts == ["b", "c", "c"]
    r = alerts.alert_summary(df).first()
    assert (r.anomaly_count, r.anomaly_hosts) == (3, 2)


def test_empty_input_waits_and_power_defaults_to_zero(spark):
    empty = canonical_df(spark, [])
    r = alerts.alert_summary(empty).first()
    assert (r.status, r.rows, r.anomaly_count) == ("waiting", 0, 0)
    nulls = canonical_df(spark, [("a", utc(2024, 1, 1), 50.0, 10.0, None, None)])
    assert kpis.kpis(nulls).first().total_power_kw == 0.0


def test_newest_row_with_null_cpu_gives_null_delta(spark):
    df = canonical_df(spark, [("DE-HPC-1", utc(2024, 1, 2), 60.0, None, None, 400.0),
                              ("IND-SRV-1", utc(2024, 1, 1), 50.0, 40.0, None, None)])
    r = kpis.kpis(df).first()
    assert r.current_cpu_load is None and r.cpu_delta is None and r.temp_delta == 5.0


def test_labels(spark):
    row = spark.createDataFrame([(0.25, 68.0, 2.2505, -0.25, None)],
                                "avg_temp_c double, avg_cpu_load double, total_power_kw double, "
                                "temp_delta double, cpu_delta double")
    r = kpis.kpi_labels(row).first()
    assert tuple(r) == ("0.3 °C", "68.0%", "2.3 kW", "-0.3", None)
