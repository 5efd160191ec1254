"""Sequence operators against straightforward single-machine versions of the same rules."""

import random
from datetime import timedelta

import pytest

from fleetlens.operators import smoothing
from tests.rows import canonical_df, utc


def make_rows(seed=3, n=600):
    """Made-up readings with one busy host, NULL times and temperatures, and repeats."""
    rnd = random.Random(seed)
    base = utc(2025, 6, 1)
    rows = []
    for _ in range(n):
        host = rnd.choice(["HOT-1"] * 6 + ["a", "b", None])
        t = None if rnd.random() < 0.02 else base + timedelta(minutes=rnd.randrange(0, 4000))
        temp = None if rnd.random() < 0.03 else float(rnd.choice([70, 80, 91, 95, 60, 89]))
        rows.append((host, t, temp, 10.0, None, None))
    rows += rows[:20]
    return rows


def brute_gaps(rows, limit_s):
    out = set()
    by = {}
    for h, t, *_ in rows:
        if h is not None and t is not None:
            by.setdefault(h, set()).add(t)
    for h, ts in by.items():
        s = sorted(ts)
        for a, b in zip(s, s[1:]):
            if (b - a).total_seconds() > limit_s:
                out.add((h, a, b, int((b - a).total_seconds())))
    return out


def naive(t):
    return t.replace(tzinfo=None)


def brute_episodes(rows):
    by = {}
    for h, t, temp, *_ in rows:
        if h is None or t is None or temp is None:
            continue
        by.setdefault(h, {}).setdefault(t, []).append(temp)
    out = set()
    for h, pts in by.items():
        run = []
        for t in sorted(pts) + [None]:
            if t is not None and any(v > 90 for v in pts[t]):
                run.append(t)
                continue
            if run:
                temps = [v for x in run for v in pts[x]]
                out.add((h, run[0], run[-1], sum(1 for x in run for v in pts[x] if v > 90), max(temps)))
            run = []
    return out


def brute_sessions(rows, gap_s):
    by = {}
    for h, t, *_ in rows:
        if h is not None and t is not None:
            by.setdefault(h, []).append(t)
    out = set()
    for h, ts in by.items():
        ts.sort()
        start, last, n = ts[0], ts[0], 0
        for t in ts:
            if (t - last).total_seconds() > gap_s:
                out.add((h, start, last, n))
                start, n = t, 0
            last, n = t, n + 1
        out.add((h, start, last, n))
    return out


def brute_ewma(rows, alpha=0.2, jump=10.0):
    by = {}
    for h, t, temp, *_ in rows:
        if h is not None and t is not None and temp is not None:
            by.setdefault(h, []).append((t, temp))
    out = []
    for h, pts in by.items():
        pts.sort()
        e = None
        for t, v in pts:
            if e is not None and v > e + jump:
                out.append((h, naive(t), v, e))
            e = v if e is None else alpha * v + (1 - alpha) * e
    return sorted(out)


@pytest.mark.parametrize("parts", [1, 4, 13])
def test_ewma_spikes_match_sequential_recurrence(spark, parts):
    rows = make_rows(11, 800)
    got = sorted(tuple(r) for r in
                 smoothing.ewma_spikes(canonical_df(spark, rows), partitions=parts).collect())
    exp = brute_ewma(rows)
    assert [g[:3] for g in got] == [e[:3] for e in exp]
    for g, e in zip(got, exp):
        assert g[3] == pytest.approx(e[3], abs=1e-9)
