import math
import random

import numpy as np
import pytest

from fleetlens.functions.region import DEFAULT_RULES
from fleetlens.operators import stats
from tests.rows import canonical_df, utc


def region(h):
    if h is None:
        return "Other"
    for text, label in DEFAULT_RULES:
        if text in h:
            return label
    return "Other"


@pytest.fixture(scope="module")
def rows():
    """Made-up readings: one busy host, a NULL host, a few impossible temperatures."""
    rnd = random.Random(1)
    hosts = ["IND-SRV-7"] * 5 + ["us-cloud-1", "DE-HPC-2", "edge-gw-1", None]
    out = []
    for i in range(3000):
        h = rnd.choice(hosts)
        temp = round(rnd.gauss(60, 8), 1) if rnd.random() > 0.02 else None
        if rnd.random() < 0.005:
            temp = 250.0
        cpu = float(rnd.randrange(0, 100)) if rnd.random() > 0.02 else None
        out.append((h, utc(2025, 6, 1 + i % 20, i % 24), temp, cpu, None, None))
    return out


def by_region(rows, col):
    out = {}
    for r in rows:
        v = r[col]
        if v is not None:
            out.setdefault(region(r[0]), []).append(v)
    return out


def test_exact_percentiles_are_nearest_rank(spark, rows):
    got = {r.region: r for r in stats.exact_percentiles(canonical_df(spark, rows)).collect()}
    for reg, vals in by_region(rows, 2).items():
        s = sorted(vals)
        n = len(s)
        for p, name in ((0.5, "p50_temp_c"), (0.95, "p95_temp_c"), (0.99, "p99_temp_c")):
            expect = next(v for i, v in enumerate(s) if i + 1 >= p * n)
            assert getattr(got[reg], name) == expect
        assert got[reg].readings == n


def test_approx_percentiles_within_rank_error(spark, rows):
    got = {r.region: r for r in stats.approx_percentiles(canonical_df(spark, rows)).collect()}
    for reg, vals in by_region(rows, 2).items():
        a = np.array(vals)
        n = len(a)
        for p, name in ((0.5, "p50_temp_c"), (0.95, "p95_temp_c"), (0.99, "p99_temp_c")):
            v = getattr(got[reg], name)
            assert (a <= v).sum() >= (p - 0.01) * n
            assert (a < v).sum() <= (p + 0.01) * n


def test_sigma_clip_matches_direct_iteration(spark, rows):
    got = {r.region: r for r in stats.sigma_clipped_baseline(canonical_df(spark, rows)).collect()}
    for reg, vals in by_region(rows, 2).items():
        kept = np.array(vals)
        rounds = 0
        while True:
            m, s = kept.mean(), kept.std()
            keep = np.abs(kept - m) <= 3 * s
            if keep.all():
                break
            kept, rounds = kept[keep], rounds + 1
        r = got[reg]
        assert (r.kept, r.dropped, r.rounds) == (len(kept), len(vals) - len(kept), rounds)
        assert r.mean == pytest.approx(kept.mean()) and r.stddev == pytest.approx(kept.std())


def test_correlation_and_fit(spark, rows):
    df = canonical_df(spark, rows)
    corr = {r.region: r for r in stats.correlation_by_region(df).collect()}
    fit = {r.region: r for r in stats.linear_fit_by_region(df).collect()}
    pairs = {}
    for r in rows:
        if r[2] is not None and r[3] is not None:
            pairs.setdefault(region(r[0]), []).append((r[3], r[2]))
    for reg, xy in pairs.items():
        x, y = np.array(xy).T
        assert corr[reg].pairs == len(x)
        assert corr[reg].correlation == pytest.approx(np.corrcoef(x, y)[0, 1])
        slope, intercept = np.polyfit(x, y, 1)
        assert fit[reg].slope == pytest.approx(slope)
        assert fit[reg].intercept == pytest.approx(intercept)
        assert fit[reg].r2 == pytest.approx(np.corrcoef(x, y)[0, 1] ** 2)


def test_constant_gauge_gives_null_correlation(spark):
    df = canonical_df(spark, [("IND-1", utc(2025, 6, 1), 50.0, float(c), None, None) for c in range(5)]
                      + [("DE-1", utc(2025, 6, 1), float(t), 7.0, None, None) for t in range(5)])
    corr = {r.region: r.correlation for r in stats.correlation_by_region(df).collect()}
    fit = {r.region: r for r in stats.linear_fit_by_region(df).collect()}
    assert corr == {"India Lab": None, "Germany HPC": None}
    assert fit["India Lab"].slope == 0.0 and fit["India Lab"].r2 is None
    assert fit["Germany HPC"].slope is None


def test_heavy_hitters_are_exact(spark, rows):
    got = {r.host_id: r.est_rows for r in stats.heavy_hitters(canonical_df(spark, rows)).collect()}
    counts = {}
    for r in rows:
        if r[0] is not None:
            counts[r[0]] = counts.get(r[0], 0) + 1
    total = sum(counts.values())
    assert got == {h: float(n) for h, n in counts.items() if n >= 0.01 * total}


def test_approx_distinct_within_five_percent(spark):
    rows = [(f"us-host-{i % 700}", utc(2025, 6, 1 + i % 2), 1.0, 1.0, None, None) for i in range(5000)]
    got = stats.approx_distinct_hosts_daily(canonical_df(spark, rows)).collect()
    assert len(got) == 2
    for r in got:
        assert math.isclose(r.est_hosts, 350, rel_tol=0.05)
