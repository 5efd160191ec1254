"""Laws for the queries whose exact output is open: clusters, scores, forecasts,
lateness counts and the dashboard refresh."""

import pytest

from pyspark.sql import functions as F
from fleetlens.plans import feeds
from tests.rows import tables_in


@pytest.fixture(scope="module")
def d(data_root):
    return tables_in(data_root, "odd")


@pytest.mark.parametrize("block_lines", [7, 100_000])
def test_late_drop_counts_match_a_sequential_watermark(spark, d, block_lines):
    from collections import Counter

    from fleetlens.operators import lateness
    from fleetlens.operators.decode import decode_lines

    dec = decode_lines(feeds.live_lines(spark, d), keep=("seq", "received_at"))
    rows = sorted((r.seq, r.received_at, r.t) for r in
                  dec.select("seq", "received_at", F.unix_micros("timestamp").alias("t")).collect())
    expect, newest = Counter(), None
    for _, received, t in rows:
        hour = received.replace(minute=0, second=0, microsecond=0)
        for a in lateness.DEFAULT_ALLOWANCES:
            expect[(hour, a, "lines")] += 1
            expect[(hour, a, "dropped")] += int(
                t is not None and newest is not None and t < newest - a * 1_000_000)
        if t is not None:
            newest = t if newest is None else max(newest, t)
    got = Counter()
    for r in lateness.late_drop_counts(dec, block_lines=block_lines).collect():
        got[(r.hour, r.allowed_lateness_seconds, "lines")] += r.lines
        got[(r.hour, r.allowed_lateness_seconds, "dropped")] += r.dropped
    assert +got == +expect
