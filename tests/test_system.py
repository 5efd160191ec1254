"""Both layers through one hot store, and jobs that set one layer against the other."""

import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import hosts, quality, smoothing
from fleetlens.operators.decode import decode_lines
from fleetlens.plans import history
from fleetlens.schema import CANONICAL_COLUMNS, CANONICAL_DDL
from fleetlens.sources.stores import derby_store, read_hot, write_hot
from tests.rows import utc
from tests.test_streaming import land, made_up_lines


def test_database_rows_are_read_in_even_parts_whatever_their_times(spark):
    rows = [("h", utc(9000 if i == 0 else 2025, 6, 1, 0, i % 60), float(i), None, None, None) for i in range(600)]
    store = derby_store()
    write_hot(spark.createDataFrame([*rows, ("h", None, 1.0, None, None, None)], CANONICAL_DDL), store)
    sizes = [r["count"] for r in read_hot(spark, store, 6).groupBy(F.spark_partition_id()).count().collect()]
    assert sorted(sizes) == [100] * 5 + [101]


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """Made-up lines as three files, and a history that they can be set against."""
    d = str(tmp_path_factory.mktemp("landed"))
    lines = land(spark, f"{d}/live_lines.parquet", made_up_lines(), files=3)
    decode_lines(lines).filter("seq % 3 = 0").select(*CANONICAL_COLUMNS).write.parquet(f"{d}/hot_metrics.parquet")
    return d


def test_far_future_times_keep_their_baseline(spark):
    df = spark.createDataFrame([("h", 0, 10.0), ("h", 1, 30.0)], "host_id string, late int, temp_c double")
    df = df.withColumn("timestamp", F.timestamp_seconds(F.col("late") * 1_740_000_000_000))
    got = smoothing.ewma_spikes(df).select(F.unix_seconds("timestamp"), "temp_c", "baseline").collect()
    assert [tuple(r) for r in got] == [(1_740_000_000_000, 30.0, 10.0)]


def test_aliases_group_spellings_of_one_machine(spark, sf001):
    got = {(r.machine, r.host_id, r.readings) for r in history.host_id_aliases(spark, sf001).collect()}
    counts = Counter(r.host_id for r in spark.read.parquet(f"{sf001}/hot_metrics.parquet").select("host_id").collect() if r.host_id is not None)
    machines = defaultdict(set)
    for host in counts:
        machines[unicodedata.normalize("NFKC", host).strip().lower()].add(host)
    assert got == {(m, h, counts[h]) for m, ids in machines.items() if len(ids) > 1 for h in ids}
    assert hosts.host_id_aliases(spark.createDataFrame([], CANONICAL_DDL)).isEmpty()


def test_drift_names_new_missing_and_mistyped_keys(spark):
    # Made-up lines: a quoted gauge, a null, an unknown nested key, and text after the object.
    lines = [(1, '{"host_id": "a", "timestamp": "t", "temp_c": "9", "cpu_load": null, "voltage": 1, "power_watts": 1}'),
             (2, '{"host_id": "a", "x\\u0079": {"z": [1]}}'), (3, '{"host_id": "a"} more')]
    got = {(r.key, r.kind): (r.lines, r.first_seq, r.expected) for r in quality.schema_drift(spark.createDataFrame(lines, "seq long, value string")).collect()}
    assert got[("host_id", "string")] == (2, 1, True)
    assert got[("temp_c", "string")] == (1, 1, False) and got[("cpu_load", "null")] == (1, 1, False)
    assert got[("xy", "object")] == (1, 2, False) and got[("voltage", "absent")] == (1, 2, False)
    assert len(got) == 12
