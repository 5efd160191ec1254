"""Two stores' differences are found from the days that differ alone."""

import random
from collections import Counter
from pathlib import Path

from fleetlens.sources.fingerprints import differences, unequal_days, write_marked
from tests.rows import canonical_df, utc


def made_up_rows(n=400):
    """Made-up readings over eight days, some repeated, some without a host, time or gauge."""
    draw = random.Random(3)
    one = lambda: (draw.choice(["busy", "busy", "a", "b", None]), draw.choice([utc(2025, 1, draw.randrange(1, 9), draw.randrange(24))] * 9 + [None]),
                   draw.choice([1.0, 2.0, None]), draw.choice([1.0, None]), None, None)
    return [one() for _ in range(n)]


def test_differences_match_a_plain_comparison(spark, scratch):
    left = made_up_rows()
    day = lambda r: r[1] and r[1].day
    # One row moves a value to another gauge, one is lost, one is repeated; a row without a time is lost.
    moved = next(r for r in left if day(r) == 2 and r[2] == 1.0 and r[3] is None)
    lost = next(r for r in left if day(r) == 5)
    timeless = next(r for r in left if r[1] is None)
    right = list(left)
    for r in (moved, lost, timeless):
        right.remove(r)
    right += [moved[:2] + (None, 1.0, None, None), next(r for r in left if day(r) == 7)]
    random.Random(4).shuffle(right)
    a, b = (write_marked(canonical_df(spark, rows), f"{scratch}/{name}") for name, rows in (("a", left), ("b", right)))

    days = unequal_days(spark, a, b)
    assert {d and d - 20088 for d in days} == {None, 2, 5, 7}  # 20089 days from 1970 to 2025-01-01
    for same in (1, 3, 4, 6, 8):
        for file in Path(f"{a}/rows/event_date=2025-01-0{same}").glob("*.parquet"):
            file.write_bytes(b"made unreadable, so that opening it fails")

    key = lambda r: (r[0], r[1] and int(r[1].timestamp()), *r[2:6])
    x, y = Counter(map(key, left)), Counter(map(key, right))
    got = {(r.host_id, r.t, r.temp_c, r.cpu_load, r.voltage, r.power_watts): (r.in_left, r.in_right)
           for r in differences(spark, a, b).selectExpr("*", "unix_seconds(timestamp) t").collect()}
    assert got == {k: (x[k], y[k]) for k in x | y if x[k] != y[k]}
    assert len(got) == 5 and differences(spark, a, a).count() == 0


def test_an_empty_store_differs_in_every_row(spark, scratch):
    rows = made_up_rows(30)
    a, b = write_marked(canonical_df(spark, rows), f"{scratch}/a"), write_marked(canonical_df(spark, []), f"{scratch}/b")
    assert sum(r.in_left for r in differences(spark, a, b).collect()) == len(rows)
    assert differences(spark, b, b).count() == 0
