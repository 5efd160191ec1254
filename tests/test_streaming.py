"""Streams over small landed files must end where a batch over the same lines ends."""

import uuid
from collections import Counter

from pyspark.sql import functions as F

from fleetlens.operators.decode import decode_lines
from fleetlens.streaming.ingest import ingest_result, run_ingest
from fleetlens.schema import CANONICAL_COLUMNS, LIVE_LINES_DDL
from fleetlens.sources.stores import HotStore, read_hot
from fleetlens.streaming import state
from fleetlens.streaming.recovery import recovery_drill
from fleetlens.streaming.sources import read_line_table
from tests.rows import utc


def made_up_lines(n=240):
    """Made-up live lines: out of time order, some redelivered, some malformed."""
    out = []
    for i in range(n):
        host = ["IND-SRV-7", "us-cloud-1", "DE-HPC-150", "IND-SRV-7"][i % 4]
        minute = (i * 37) % 180
        if i % 29 == 0:
            value = '{"host_id": "x", "timestamp": "2025'
        elif i % 31 == 0 and i:
            value = out[i - 5][2]
        else:
            value = ('{"host_id": "%s", "timestamp": "2025-06-28 %02d:%02d:%02d", "temp_c": %s, '
                     '"cpu_load": %d, "voltage": 0.0, "power_watts": 0.0}'
                     % (host, minute // 60, minute % 60, i % 60, 80 + i % 15, i % 100))
        out.append((i, utc(2025, 6, 28, 3, 0, i % 60), value))
    return out


def land(spark, path, lines, files=4):
    """Lands the lines as ``files`` files in seq order, one after another, as a feed would."""
    df = spark.createDataFrame(lines, LIVE_LINES_DDL)
    step = -(-len(lines) // files)
    for k in range(files):
        part = df.filter((F.col("seq") >= k * step) & (F.col("seq") < (k + 1) * step))
        part.coalesce(1).write.mode("append").parquet(path)
    return df


def rows_of(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_ingest_matches_batch_decode(spark, scratch):
    lines = land(spark, f"{scratch}/in", made_up_lines())
    q = run_ingest(spark, f"{scratch}/in", f"{scratch}/job", "r1", max_files_per_trigger=1)
    q.awaitTermination()
    cols = ("seq",) + CANONICAL_COLUMNS
    assert rows_of(ingest_result(spark, f"{scratch}/job", "r1"), cols) == rows_of(
        decode_lines(lines), cols)
    assert read_hot(spark, HotStore(path=f"{scratch}/job/hot_store")).count() == lines.count()


def test_restart_after_sink_failures_archives_each_line_once(spark, scratch):
    lines = land(spark, f"{scratch}/in", made_up_lines(), files=6)
    events = recovery_drill(spark, f"{scratch}/in", f"{scratch}/job", "r2")
    assert events[-1] == "drained after restart"
    cols = ("seq",) + CANONICAL_COLUMNS
    got = rows_of(ingest_result(spark, f"{scratch}/job", "r2"), cols)
    assert got == rows_of(decode_lines(lines), cols)
    assert read_hot(spark, HotStore(path=f"{scratch}/job/hot_store")).count() == lines.count()


def test_dedup_keeps_first_delivery(spark, scratch):
    lines = land(spark, f"{scratch}/in", made_up_lines())
    src = state.first_delivery_state(read_line_table(spark, f"{scratch}/in", max_files_per_trigger=1))
    (src.writeStream.outputMode("update").foreachBatch(state.dedup_sink(scratch, lines))
     .option("checkpointLocation", f"{scratch}/cp").trigger(availableNow=True).start()
     .awaitTermination())
    kept = spark.read.parquet(f"{scratch}/kept")
    first = lines.groupBy("value").agg(F.min("seq").alias("seq"))
    assert sorted(r.seq for r in kept.collect()) == sorted(r.seq for r in first.collect())


def test_archive_replays_as_a_stream(spark, scratch):
    from fleetlens.sources.stores import read_archive, write_archive
    from tests.rows import GOLDEN, canonical_df

    write_archive(canonical_df(spark, GOLDEN), f"{scratch}/archive", "a", kind="batch")
    write_archive(canonical_df(spark, GOLDEN[:3]), f"{scratch}/archive", "b", kind="batch")
    replay = read_archive(spark, f"{scratch}/archive", streaming=True)
    q = (replay.writeStream.format("memory").queryName("replayed_archive")
         .option("checkpointLocation", f"{scratch}/cp2").trigger(availableNow=True).start())
    q.awaitTermination()
    assert spark.table("replayed_archive").count() == len(GOLDEN) + 3
    assert spark.table("replayed_archive").columns == list(CANONICAL_COLUMNS)
