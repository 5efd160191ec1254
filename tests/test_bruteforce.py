"""Queries with no reference SQL, checked on the real input tables against direct
single-machine computations of the same rules, or against their error bounds."""

from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest


from fleetlens.functions.region import DEFAULT_RULES
from fleetlens.plans import feeds, history, reports
from tests.rows import tables_in


def region(h):
    if h is None:
        return "Other"
    for text, label in DEFAULT_RULES:
        if text in h:
            return label
    return "Other"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return tables_in(data_root, request.param)


def hot_rows(d):
    t = pq.read_table(f"{d}/hot_metrics.parquet")
    ts = t.column("timestamp").cast("int64").to_pylist()
    return list(zip(t.column("host_id").to_pylist(), ts, t.column("temp_c").to_pylist(),
                    t.column("cpu_load").to_pylist()))


def test_ewma_spikes(spark, tables):
    by = defaultdict(list)
    for h, ts, temp, _ in hot_rows(tables):
        if h is not None and ts is not None and temp is not None:
            by[h].append((ts, temp))
    expect = []
    for h, pts in by.items():
        pts.sort()
        e = None
        for ts, v in pts:
            if e is not None and v > e + 10:
                expect.append((h, ts, v, e))
            e = v if e is None else 0.2 * v + 0.8 * e
    df = history.ewma_spike_alerts(spark, tables)
    got = sorted((r[0], r[1], r[2], r[3]) for r in
                 df.selectExpr("host_id", "unix_micros(timestamp)", "temp_c", "baseline").collect())
    expect.sort()
    assert [g[:3] for g in got] == [e[:3] for e in expect]
    assert np.allclose([g[3] for g in got], [e[3] for e in expect], atol=1e-9)


def test_sigma_clipped_baseline(spark, tables):
    vals = defaultdict(list)
    for h, _, temp, _ in hot_rows(tables):
        if temp is not None:
            vals[region(h)].append(temp)
    got = {r.region: r for r in history.sigma_clipped_baseline(spark, tables).collect()}
    assert set(got) == set(vals)
    for reg, v in vals.items():
        kept, rounds = np.array(v), 0
        while True:
            m, s = kept.mean(), kept.std()
            keep = np.abs(kept - m) <= 3 * s
            if keep.all():
                break
            kept, rounds = kept[keep], rounds + 1
        r = got[reg]
        assert (r.kept, r.dropped, r.rounds) == (len(kept), len(v) - len(kept), rounds)
        assert r.mean == pytest.approx(kept.mean()) and r.stddev == pytest.approx(kept.std())


def test_approx_quantiles_within_bounds(spark, tables):
    vals = defaultdict(list)
    for h, _, temp, _ in hot_rows(tables):
        if temp is not None:
            vals[region(h)].append(temp)
    for r in history.approx_temp_quantiles(spark, tables).collect():
        a = np.array(vals[r.region])
        assert r.readings == len(a)
        for p, v in ((0.5, r.p50_temp_c), (0.95, r.p95_temp_c), (0.99, r.p99_temp_c)):
            assert v in set(a.tolist())
            assert (a <= v).sum() >= (p - 0.01) * len(a)
            assert (a < v).sum() <= (p + 0.01) * len(a)


def test_approx_distinct_hosts_within_five_percent(spark, tables):
    exact = defaultdict(set)
    for h, ts, _, _ in hot_rows(tables):
        if h is not None and ts is not None:
            exact[(ts // 86_400_000_000, region(h))].add(h)
    got = {(r[0], r[1]): r[2] for r in history.approx_distinct_hosts_daily(spark, tables)
           .selectExpr("unix_date(day)", "region", "est_hosts").collect()}
    assert set(got) == set(exact)
    for k, hosts in exact.items():
        assert abs(got[k] - len(hosts)) <= 0.05 * len(hosts)


def test_heavy_hitters_within_bounds(spark, tables):
    dec = feeds.decode_live_lines(spark, tables).filter("host_id is not null")
    counts = Counter(r.host_id for r in dec.select("host_id").collect())
    n = sum(counts.values())
    got = {r.host_id: r.est_rows for r in feeds.heavy_hitter_hosts(spark, tables).collect()}
    for h, c in counts.items():
        if c >= 0.01 * n:
            assert h in got
        if c < 0.009 * n:
            assert h not in got
    for h, est in got.items():
        assert abs(est - counts[h]) <= 0.001 * n


def half_up(x):
    return str(Decimal(repr(x)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))


def test_kpi_labels_follow_the_kpis(spark, tables):
    k = reports.fleet_kpis(spark, tables).first()
    lab = reports.kpi_labels(spark, tables).first()
    assert lab.avg_temp_label == half_up(k.avg_temp_c) + " °C"
    assert lab.avg_cpu_label == half_up(k.avg_cpu_load) + "%"
    assert lab.power_label == half_up(k.total_power_kw) + " kW"
    for value, label in ((k.temp_delta, lab.temp_delta_label), (k.cpu_delta, lab.cpu_delta_label)):
        assert label == (None if value is None else half_up(value))
