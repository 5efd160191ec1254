"""Jobs that keep something right while lines arrive, set against a batch over the same lines."""

import threading

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import hosts, power, sketches, stats
from fleetlens.schema import CANONICAL_DDL
from fleetlens.streaming import silence
from tests.rows import canonical_df, utc



def test_a_silent_host_is_reported_without_a_further_line_from_it(spark, scratch):
    """Made-up lines: b stops after the first minute, and a tells that an hour has passed."""
    sink = silence.silence_sink(scratch)
    alerts = lambda b: sorted(tuple(r) for r in spark.read.schema(silence.ALERTS_DDL).parquet(f"{scratch}/alerts/v={b}").collect())
    batches = [[("a", utc(2025, 6, 28, 0, 0)), ("b", utc(2025, 6, 28, 0, 1))], [("a", utc(2025, 6, 28, 1, 0)), (None, utc(2025, 6, 28, 1, 1))],
               [(None, utc(2025, 6, 28, 1, 1, 1))], [("b", utc(2025, 6, 28, 3, 0))]]
    for b, rows in enumerate(batches):
        for _ in range(2):  # a retry changes nothing
            sink(spark.createDataFrame(rows, "host_id string, received_at timestamp"), b)
    naive = lambda *t: utc(*t).replace(tzinfo=None)
    assert alerts(1 + 1) == [("b", naive(2025, 6, 28, 0, 1), naive(2025, 6, 28, 1, 1), None)]
    assert alerts(3) == [("a", naive(2025, 6, 28, 1, 0), naive(2025, 6, 28, 2, 0), None), ("b", naive(2025, 6, 28, 0, 1), naive(2025, 6, 28, 1, 1), naive(2025, 6, 28, 3, 0))]


def test_only_hours_with_new_lines_are_written_again(spark, scratch):
    from fleetlens.streaming.rollup import current_rollup, rollup_sink

    keep_up = rollup_sink(scratch)
    rows = [("us-1", utc(2025, 6, 1, h), 50.0 + h, None, None, None) for h in range(4)]
    keep_up(canonical_df(spark, rows), -1)
    late = [("us-2", utc(2025, 6, 1, 2, 30), 99.0, None, None, None), ("us-2", None, 1.0, None, None, None)]
    for _ in range(2):
        keep_up(canonical_df(spark, late), 0)
    assert spark.read.parquet(f"{scratch}/rollup/batch=0").select("hour").distinct().count() == 1
    expected = hosts.hourly_fleet_rollup(canonical_df(spark, rows + late))
    assert sorted(map(tuple, current_rollup(spark, scratch).collect())) == sorted(map(tuple, expected.collect()))


def test_period_statistics_stay_within_their_error(spark):
    rows = spark.range(60_000).selectExpr("concat('us-', id % 3000) host_id", "timestamp_seconds(1748736000 + id * 20) timestamp", "cast(id % 1000 as double) temp_c", "1D cpu_load", "1D voltage", "1D power_watts")
    found = sketches.period_statistics(sketches.hourly_sketches(rows), F.lit(0)).first()
    assert found.readings == 60_000 and found.est_hosts == pytest.approx(3000, rel=0.05)
    assert [found.p50_temp_c, found.p95_temp_c, found.p99_temp_c] == pytest.approx([500, 950, 990], abs=10)
    none = spark.createDataFrame([(None, utc(2025, 6, 1), None, None, None, None)], CANONICAL_DDL)
    assert tuple(sketches.period_statistics(sketches.hourly_sketches(none), F.lit(0)).first()) == (0, "Other", 1, 0, None, None, None)


def test_planted_shifts_are_found(spark):
    """Made-up hosts: one shifts by 5 degrees on the tenth day, one never, one has too few readings."""
    day = lambda i: utc(2025, 6, 1 + i // 10, i % 10)
    rows = [("shifts", day(i), 50.0 + i % 3 + 5 * (i >= 90), None, None, None) for i in range(200)]
    rows += [("steady", day(i), 36.6, None, None, None) for i in range(200)] + [("new", day(i), 1.0 * i, None, None, None) for i in range(30)]
    out = {r.host_id: (r.shift_date.day, r.shifted) for r in stats.temperature_shifts(canonical_df(spark, rows)).collect()}
    assert out == {"shifts": (10, True), "steady": (3, False)}


def test_power_counts_for_two_hours_at_most(spark):
    rows = [("DE-1", utc(2025, 6, 1, 23), 1000.0), ("DE-1", utc(2025, 6, 1, 23), 400.0), ("DE-2", utc(2025, 6, 1, 23, 30), 500.0), ("DE-2", utc(2025, 6, 2, 0, 30), 100.0), ("IND-1", utc(2025, 6, 1, 5), 7.0)]
    df = canonical_df(spark, [(h, t, None, None, None, w) for h, t, w in rows])
    out = {(r.region, r.day.day): (r.peak_kw, r.peak_at.hour, r.peak_at.minute) for r in power.peak_power_draw_daily(df.union(df)).collect()}
    assert out == {("Germany HPC", 1): (1.5, 23, 30), ("Germany HPC", 2): (1.5, 0, 0), ("India Lab", 1): (0.007, 5, 0)}
