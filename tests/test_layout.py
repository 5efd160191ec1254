"""Compacted files hold the same rows, and tell what they hold."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq

from fleetlens.plans.inputs import hot
from fleetlens.sources.layout import compact
from tests.rows import canonical_df, utc


def ranges(folder):
    """Least and greatest host and time of every file, from its footer."""
    for file in Path(folder).glob("*.parquet"):
        meta = pq.ParquetFile(file).metadata
        groups = [meta.row_group(i) for i in range(meta.num_row_groups)]
        host, at = ([g.column(k).statistics for g in groups] for k in (0, 1))
        if all(s.has_min_max for s in host + at):
            yield min(s.min for s in host), max(s.max for s in host), min(s.min for s in at), max(s.max for s in at)


def test_a_host_and_time_query_skips_most_files(spark, sf001, scratch):
    rows = hot(spark, sf001)
    folder = compact(rows, scratch, rows_per_file=rows.count() // 60)
    files = list(ranges(folder))
    assert len(files) >= 55
    known = rows.filter("host_id is not null and timestamp is not null").orderBy("timestamp", "host_id").collect()
    read = [sum(a <= r.host_id <= b and c.timestamp() <= r.timestamp.timestamp() <= d.timestamp() for a, b, c, d in files)
            for r in known[:: len(known) // 50]]
    assert min(read) >= 1
    assert sum(read) / len(read) < len(files) / 10


def test_compaction_keeps_every_row(spark, scratch):
    # Made up: repeats, nulls, and one host with most rows.
    rows = [("busy", utc(2025, 1, 1 + i % 9, i % 24), float(i % 7), None, None, None) for i in range(300)]
    rows += [(None, None, None, None, None, None)] * 3 + [("a", None, 1.0, 2.0, None, None), (None, utc(2025, 1, 1), 1.0, None, None, None)]
    folder = compact(canonical_df(spark, rows), scratch, rows_per_file=50)
    before = spark.conf.get("spark.sql.parquet.outputTimestampType")
    same = lambda df: Counter(map(tuple, df.selectExpr("host_id", "unix_micros(timestamp)", "temp_c", "cpu_load").collect()))
    assert same(spark.read.parquet(folder)) == same(canonical_df(spark, rows))
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == before
    assert compact(canonical_df(spark, []), scratch).endswith("v=1")
    assert spark.read.parquet(f"{scratch}/v=1").count() == 0
