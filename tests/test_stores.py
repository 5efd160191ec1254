from pyspark.sql import functions as F

from fleetlens.operators.reconcile import merge_new_rows
from fleetlens.schema import CANONICAL_COLUMNS
from fleetlens.sources.stores import (
    HotStore,
    derby_store,
    prune_versions,
    read_archive,
    read_hot,
    read_version,
    version_names,
    write_archive,
    write_hot,
    write_version,
)
from tests.rows import canonical_df, utc

# Made-up rows with odd hosts, NULLs and a repeat.
ODD = [
    ("IND-SRV-7\t", utc(2025, 6, 1, 0, 0, 0, 123456), 85.0, None, None, None),
    (" DE-HPC-ß8 ", utc(2025, 6, 1), -273.2, None, None, 0.0),
    ("IND-SRV-１２", None, None, 28.999999999999996, None, None),
    (None, None, None, None, None, None),
    ("us-cloud-1", utc(2025, 6, 1), 37.8, 29.0, 12.05, None),
    ("us-cloud-1", utc(2025, 6, 1), 37.8, 29.0, 12.05, None),
]


def multiset(df):
    from collections import Counter
    return Counter(tuple(r) for r in df.select(*CANONICAL_COLUMNS).collect())


def test_archive_round_trip_keeps_all_columns(spark, scratch):
    df = canonical_df(spark, ODD)
    write_archive(df, f"{scratch}/archive", "2025-06-01_00-00-00")
    back = read_archive(spark, f"{scratch}/archive", "2025-06-01_00-00-00", kind="batch")
    assert back.columns == list(CANONICAL_COLUMNS)
    assert multiset(back) == multiset(df)


def test_archive_rewrite_of_a_run_replaces_it(spark, scratch):
    df = canonical_df(spark, ODD)
    for _ in range(2):
        write_archive(df, f"{scratch}/archive", "r1")
    assert read_archive(spark, f"{scratch}/archive", "r1", kind="batch").count() == len(ODD)


def test_file_hot_store_retry_is_idempotent(spark, scratch):
    store = HotStore(path=f"{scratch}/hot")
    df = canonical_df(spark, ODD)
    write_hot(df, store, run_id="stream_run_x", batch_id=0)
    write_hot(df, store, run_id="stream_run_x", batch_id=0)
    write_hot(df, store, run_id="stream_run_x", batch_id=1)
    assert read_hot(spark, store).count() == 2 * len(ODD)


def test_database_hot_store_round_trip_and_at_least_once(spark):
    store = derby_store()
    df = canonical_df(spark, ODD)
    write_hot(df, store)
    assert multiset(read_hot(spark, store)) == multiset(df)
    write_hot(df, store)
    assert read_hot(spark, store).count() == 2 * len(ODD)


def test_versions_and_pruning(spark, scratch):
    root = f"{scratch}/versions"
    df = canonical_df(spark, ODD[:2])
    for v in (0, 1, 2, 3):
        write_version(df.limit(v + 1), root, version=v)
    assert version_names(spark, root) == [0, 1, 2, 3]
    assert read_version(spark, root, before=3).count() == 2
    prune_versions(spark, root, keep=2)
    assert version_names(spark, root) == [2, 3]


def test_merge_is_idempotent_and_keeps_repeats(spark):
    hot = canonical_df(spark, ODD)
    incoming = canonical_df(spark, ODD[3:] + [("new", utc(2025, 6, 2), 1.0, None, None, None)] * 2)
    once = merge_new_rows(hot, incoming)
    assert once.count() == len(ODD) + 1
    twice = merge_new_rows(once, incoming)
    assert multiset(twice) == multiset(once)


def test_partitioned_rewrite_prunes_dates(spark, scratch):
    from fleetlens.functions.time import utc_date
    df = canonical_df(spark, ODD).withColumn("event_date", utc_date("timestamp"))
    path = f"{scratch}/by_date"
    df.write.mode("overwrite").partitionBy("event_date").parquet(path)
    back = spark.read.parquet(path)
    picked = back.filter(F.col("event_date") == F.lit("2025-06-01").cast("date"))
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan
    assert picked.count() == 4
    assert back.filter(F.col("event_date").isNull()).count() == 2


def test_batch_load_tries_both_sinks_then_fails(spark, scratch):
    import pytest


    from fleetlens.sources.stores import SinkErrors, load_batch

    blocker = f"{scratch}/archive"
    with open(blocker, "w") as f:
        f.write("a file where the archive folder should be")
    store = HotStore(path=f"{scratch}/hot")
    with pytest.raises(SinkErrors) as err:
        load_batch(canonical_df(spark, ODD), blocker, store, "2025-06-01_00-00-00")
    assert set(err.value.errors) == {"archive"}
    assert read_hot(spark, store).count() == len(ODD)


def test_batch_load_counts_rows_and_rerun_replaces_its_run(spark, scratch):
    from fleetlens.sources.stores import load_batch

    store = HotStore(path=f"{scratch}/hot")
    for _ in range(2):
        n = load_batch(canonical_df(spark, ODD), f"{scratch}/archive", store, "r")
        assert n == len(ODD)
    assert read_hot(spark, store).count() == len(ODD)
    assert read_archive(spark, f"{scratch}/archive", "r", kind="batch").count() == len(ODD)


def test_appends_without_a_run_id_keep_earlier_rows(spark, scratch):
    store = HotStore(path=f"{scratch}/hot")
    rows = spark.range(10).selectExpr("'h' AS host_id", "timestamp_seconds(id) AS timestamp", "1D AS temp_c",
                                      "1D AS cpu_load", "0D AS voltage", "0D AS power_watts")
    write_hot(rows, store)
    write_hot(rows, store)
    assert read_hot(spark, store).count() == 20
