from pyspark.sql import functions as F

from fleetlens.operators.decode import decode_archive, decode_lines

# Made-up live lines, including malformed ones, for the decoder.
LINES = [
    (0, '{"host_id": "IND-SRV-1", "timestamp": "2025-06-28 00:00:08", "temp_c": 91.5, "cpu_load": 71, "voltage": 0.0, "power_watts": 0.0}'),
    (1, '{"host_id": "us-cloud-1", "timestamp": "2025-06-28 00:00:08", "temp_c": "NaN", "cpu_load": "71"}'),
    (2, '{"power_watts": 650.5, "cpu_load": 5, "temp_c": 95, "timestamp": "2025-06-28T00:00:08.250", "host_id": "DE-HPC-150", "fw": "1.2.3"}'),
    (3, '{"host_id": "IND-SRV-\\u0031", "timestamp": "30/06/2025 21:13", "temp_c": 60}'),
    (4, '{"host_id": 7, "timestamp": "", "temp_c": null}'),
    (5, '{"host_id": "x", "timestamp": "2025'),
    (6, ''),
    (7, '<html><body>503 Service Unavailable</body></html>'),
    (8, '{}'),
    (9, '[1, 2]'),
    (10, '{"host_id": "x"},"end"] junk'),
    (11, '{"host_id": "x"}] junk'),
]


def test_decode_keeps_one_row_per_line(spark):
    df = spark.createDataFrame(LINES, "seq bigint, value string")
    out = {r.seq: r for r in decode_lines(df, flag="not_json").collect()}
    assert len(out) == len(LINES)
    r = out[0]
    assert (r.host_id, r.temp_c, r.cpu_load, r.voltage, r.power_watts, r.not_json) == (
        "IND-SRV-1", 91.5, 71.0, 0.0, 0.0, False)
    assert (out[1].temp_c, out[1].cpu_load, out[1].voltage) == (None, None, None)
    assert (out[2].host_id, out[2].temp_c, out[2].power_watts) == ("DE-HPC-150", 95.0, 650.5)
    assert out[3].host_id == "IND-SRV-1" and out[3].timestamp is None and out[3].temp_c == 60.0
    assert out[4].host_id is None and out[4].timestamp is None and not out[4].not_json
    for seq in (5, 6, 7, 9, 10, 11):
        row = out[seq]
        assert row.not_json
        assert all(getattr(row, c) is None for c in
                   ("host_id", "timestamp", "temp_c", "cpu_load", "voltage", "power_watts"))
    assert not out[8].not_json and out[8].host_id is None


def test_decode_times_are_utc(spark):
    df = spark.createDataFrame(LINES[:3], "seq bigint, value string")
    got = {r[0]: r[1] for r in decode_lines(df).select("seq", F.unix_micros("timestamp")).collect()}
    base = 1751068808_000_000
    assert got == {0: base, 1: base, 2: base + 250_000}


def test_archive_lines_of_both_formats(spark):
    # Made-up archive lines: a batch-run line, a stream-run line, a separator and junk.
    rows = [
        ("batch_run_1", '{"host_id":"DE-HPC-1","timestamp":"2025-06-01T00:20:00.000Z","temp_c":84.9,"power_watts":427.0}'),
        ("stream_run_1", '{"host_id":"IND-SRV-5","timestamp":1751326669000,"temp_c":55.0,"cpu_load":null,"voltage":0.0,"power_watts":0.0}'),
        ("stream_run_1", ''),
        ("stream_run_1", 'not json'),
    ]
    df = spark.createDataFrame(rows, "run_id string, line string")
    out = decode_archive(df).select("run_id", "host_id", F.unix_micros("timestamp").alias("t"),
                                    "temp_c", "cpu_load", "voltage", "power_watts").collect()
    assert len(out) == 3
    assert tuple(out[0]) == ("batch_run_1", "DE-HPC-1", 1748737200_000_000, 84.9, None, None, 427.0)
    assert tuple(out[1]) == ("stream_run_1", "IND-SRV-5", 1751326669_000_000, 55.0, None, 0.0, 0.0)
    assert tuple(out[2]) == ("stream_run_1", None, None, None, None, None, None)


def test_encoded_lines_replay_to_the_same_rows(spark):
    from collections import Counter

    from fleetlens.operators.decode import encode_lines
    from fleetlens.schema import CANONICAL_COLUMNS
    from tests.rows import GOLDEN, canonical_df

    rows = canonical_df(spark, GOLDEN + [(None, None, None, None, None, None)])
    lines = encode_lines(rows, CANONICAL_COLUMNS).select(F.lit("r").alias("run_id"),
                                                         F.col("value").alias("line"))
    back = decode_archive(lines).select(*CANONICAL_COLUMNS)
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, rows.collect()))


def test_text_after_an_object_makes_the_line_undecodable(spark):
    from fleetlens.functions.payload import parse_object

    lines = ['{"a":1}', ' {"a":1} ', '{"a":1} x', '{"a":1}{"a":2}', '{"a":1},{"a":2}', '{"a":1}]', '[{"a":1}]', "", None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, value string")
    found = df.filter(parse_object("value").isNotNull()).select("i").collect()
    assert sorted(r.i for r in found) == [0, 1]


def test_only_objects_count_whatever_blanks_precede_them(spark):
    from fleetlens.functions.payload import parse_object

    lines = ['\r\n\t {"a":1}\n', "{}", '"{"', "null", "7", ' [{"a":1}]', ' {"a":1}', '\f{"a":1}', "{"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, value string")
    found = df.filter(parse_object("value").isNotNull()).select("i").collect()
    assert sorted(r.i for r in found) == [0, 1]
