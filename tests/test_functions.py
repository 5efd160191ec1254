from datetime import datetime

from pyspark.sql import functions as F

from fleetlens.functions.labels import one_decimal
from fleetlens.functions.region import region_of
from fleetlens.functions.time import parse_epoch_seconds, parse_iso_instant, parse_local, utc_date
from fleetlens.functions.units import fahrenheit_to_celsius, fraction_to_percent, kelvin_to_celsius
from fleetlens.operators.conform import GERMANY, INDIA, USA, conform


def micros(spark, col, rows, ddl):
    df = spark.createDataFrame(rows, ddl)
    return [r[0] for r in df.select(F.unix_micros(col)).collect()]


def test_india_local_time_is_kolkata(spark):
    got = micros(spark, parse_local("s", "Asia/Kolkata"),
                 [("2024-01-01 05:30:00",), ("2024-01-01T05:30:00.250",), ("01/01/2024 05:30",),
                  ("",), (None,), ("2024-01-01",), ("2024-1-1 5:30:00",)], "s string")
    midnight = 1704067200_000_000
    assert got == [midnight, midnight + 250_000, None, None, None, None, None]


def test_india_conform_does_not_depend_on_session_zone(spark):
    rows = [("IND-SRV-0", "2024-01-01 17:30:00", 85, 95)]
    df = spark.createDataFrame(rows, INDIA.schema)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        la = conform(df, INDIA).select(F.unix_micros("timestamp")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    utc = conform(df, INDIA).select(F.unix_micros("timestamp")).first()[0]
    assert la == utc == 1704110400_000_000


def test_iso_instants(spark):
    got = micros(spark, parse_iso_instant("s"),
                 [("2025-06-01T00:20:00Z",), ("2025-06-01T00:20:00.123Z",),
                  ("2025-06-01T05:50:00+05:30",), ("n/a",), (None,), ("2025-06-01 00:20:00",)],
                 "s string")
    base = 1748737200_000_000
    assert got == [base, base + 123_000, base, None, None, None]


def test_epoch_seconds_ignore_daylight_saving(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        got = micros(spark, parse_epoch_seconds("e"), [(1729989000,), (1729992600,)], "e bigint")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got[1] - got[0] == 3600 * 1_000_000


def test_epoch_in_milliseconds_is_still_seconds(spark):
    got = micros(spark, parse_epoch_seconds("e"), [(1750979700000,)], "e bigint")
    assert got == [1750979700000 * 1_000_000]


def test_unit_conversions(spark):
    df = spark.createDataFrame([(308, 100, 0.29), (358, 185, 0.9), (0, 32, None)],
                               "k bigint, f bigint, frac double")
    rows = df.select(kelvin_to_celsius("k"), fahrenheit_to_celsius("f"),
                     fraction_to_percent("frac")).collect()
    assert [tuple(r) for r in rows] == [(34.9, 37.8, 28.999999999999996), (84.9, 85.0, 90.0),
                                        (-273.2, 0.0, None)]


def test_region_rules_match_substrings_on_stored_text(spark):
    hosts = ["IND-SRV-1", "us-cloud-2", "DE-HPC-3", "DE-cluster-1", "IND-us-1", "US-1",
             "US-EAST-1", "Us-Cloud-1", "ind-srv-1", " IND-SRV-6 ", "DE-HPC-ß8", None]
    df = spark.createDataFrame([(h,) for h in hosts], "host_id string")
    got = [r[0] for r in df.select(region_of()).collect()]
    assert got == ["India Lab", "US Cloud", "Germany HPC", "US Cloud", "India Lab", "Other",
                   "Other", "Other", "Other", "India Lab", "Germany HPC", "Other"]


def test_one_decimal_labels_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(0.25,), (-0.25,), (68.45,), (1234567.0,), (None,)], "v double")
    got = [r[0] for r in df.select(one_decimal("v", " °C")).collect()]
    assert got == ["0.3 °C", "-0.3 °C", "68.5 °C", "1234567.0 °C", None]


def test_utc_date_of_instant(spark):
    df = spark.createDataFrame([(datetime(2025, 6, 1, 23, 59, 59),)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        day = df.select(utc_date("t")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert str(day) == "2025-06-01"


def test_usa_and_germany_conform_golden_rows(spark):
    us = spark.createDataFrame([("us-cloud-0", "2024-01-01T12:00:00Z", 100, 0.29, 12.05)], USA.schema)
    de = spark.createDataFrame([("DE-HPC-1", 1704110340, 358, 1200)], GERMANY.schema)
    u = conform(us, USA).first()
    g = conform(de, GERMANY).first()
    assert (u.host_id, u.temp_c, u.cpu_load, u.voltage, u.power_watts) == (
        "us-cloud-0", 37.8, 28.999999999999996, 12.05, None)
    assert (g.host_id, g.temp_c, g.cpu_load, g.voltage, g.power_watts) == (
        "DE-HPC-1", 84.9, None, None, 1200.0)
