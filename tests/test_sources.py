"""The sites' native formats: CSV with a header, JSON lines, Parquet, and text line streams."""

import pytest
from pyspark.sql import functions as F

from fleetlens.operators.conform import GERMANY, INDIA, USA, conform, unify
from fleetlens.operators.decode import decode_lines
from fleetlens.sources.files import read_csv, read_feed, read_json
from fleetlens.streaming.sources import read_lines

# Made-up raw feed rows.
INDIA_ROWS = [("IND-SRV-0", "2024-01-01 17:30:00", 85, 95), ("IND-SRV-1\t", "", None, 90)]
USA_ROWS = [("us-cloud-0", "2024-01-01T12:00:00Z", 100, 0.29, 12.05),
            ("us-cloud-1", "n/a", 185, None, 11.8)]
GERMANY_ROWS = [("DE-HPC-0", 1704110400, 308, 400), ("DE-HPC-1", None, 358, 1200)]


def test_feeds_in_their_native_formats_conform_alike(spark, scratch):
    (spark.createDataFrame(INDIA_ROWS, INDIA.schema).write.option("header", "true")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(f"{scratch}/in"))
    spark.createDataFrame(USA_ROWS, USA.schema).write.json(f"{scratch}/us")
    spark.createDataFrame(GERMANY_ROWS, GERMANY.schema).write.parquet(f"{scratch}/de")
    native = unify(conform(read_feed(spark, INDIA, f"{scratch}/in"), INDIA),
                   conform(read_feed(spark, USA, f"{scratch}/us"), USA),
                   conform(read_feed(spark, GERMANY, f"{scratch}/de"), GERMANY))
    direct = unify(conform(spark.createDataFrame(INDIA_ROWS, INDIA.schema), INDIA),
                   conform(spark.createDataFrame(USA_ROWS, USA.schema), USA),
                   conform(spark.createDataFrame(GERMANY_ROWS, GERMANY.schema), GERMANY))
    def key(r):
        return tuple("" if v is None else str(v) for v in r)
    assert sorted(native.collect(), key=key) == sorted(direct.collect(), key=key)
    assert native.count() == 6


def test_csv_header_must_match_the_declared_schema(spark, scratch):
    swapped = spark.createDataFrame([(95, 85, "2024-01-01 17:30:00", "IND-SRV-0")],
                                    "cpu_usage_percent int, temp_celsius int, timestamp_ist string, server_code string")
    swapped.write.option("header", "true").csv(f"{scratch}/bad")
    with pytest.raises(Exception):
        read_csv(spark, f"{scratch}/bad", INDIA.schema).collect()


def test_inferred_scans_without_a_schema(spark, scratch):
    spark.createDataFrame(USA_ROWS, USA.schema).write.json(f"{scratch}/us")
    assert set(read_json(spark, f"{scratch}/us").columns) == {
        "instance_id", "time_utc", "temp_fahrenheit", "load_fraction", "voltage_v"}


def test_text_line_stream_decodes(spark, scratch):
    # Made-up live lines, one of them malformed.
    lines = ['{"host_id": "IND-SRV-1", "timestamp": "2025-06-28 00:00:08", "temp_c": 91.5}',
             "not json", '{"host_id": "us-cloud-2", "timestamp": "2025-06-28 00:00:09", "cpu_load": 95}']
    spark.createDataFrame([(v,) for v in lines], "value string").coalesce(1).write.text(f"{scratch}/lines")
    stream = decode_lines(read_lines(spark, "text", path=f"{scratch}/lines"), keep=())
    q = (stream.writeStream.format("memory").queryName("decoded_text_lines")
         .option("checkpointLocation", f"{scratch}/cp").trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.table("decoded_text_lines").orderBy(F.col("host_id").asc_nulls_last()).collect()
    assert [(r.host_id, r.temp_c, r.cpu_load) for r in got] == [
        ("IND-SRV-1", 91.5, None), ("us-cloud-2", None, 95.0), (None, None, None)]
