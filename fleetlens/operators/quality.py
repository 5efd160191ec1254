"""Data-quality operators: repeats, conflicts, impossible values, bad and late lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.payload import parse_object
from fleetlens.functions.time import epoch_seconds, micros_between
from fleetlens.schema import CANONICAL_COLUMNS
from fleetlens.session import shared_dir

# Physically possible ranges (inclusive) of each gauge, and of event time in
# microseconds since the epoch: [2000-01-01, 2100-01-01) UTC.
GAUGE_BOUNDS = {
    "temp_c": (-20.0, 120.0),
    "cpu_load": (0.0, 100.0),
    "voltage": (0.0, 15.0),
    "power_watts": (0.0, 5000.0),
}
TIME_BOUNDS_MICROS = (946_684_800_000_000, 4_102_444_800_000_000)


def exact_duplicate_rows(df: DataFrame) -> DataFrame:
    """Groups of identical rows (NULL equal to NULL) with at least two members."""
    return (
        df.groupBy(*CANONICAL_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def dedup(df: DataFrame) -> DataFrame:
    """Each distinct row once; conflicting rows for one host and time all stay."""
    return df.select(*CANONICAL_COLUMNS).distinct()


def conflicting_readings(df: DataFrame) -> DataFrame:
    """(host, time) pairs reported with more than one distinct row.

    Two mergeable aggregations: distinct rows with their counts, then per
    (host, time) — no distinct-expansion of the raw rows.
    """
    variants = (
        df.filter(F.col("host_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy(*CANONICAL_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        variants.groupBy("host_id", "timestamp")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.sum("n").cast("bigint").alias("rows"),
            F.min("temp_c").alias("min_temp_c"),
            F.max("temp_c").alias("max_temp_c"),
        )
        .filter(F.col("variants") > 1)
    )


def out_of_range_readings(df: DataFrame) -> DataFrame:
    """One row per reading and impossible field, in a single pass over ``df``.

    For the time, ``value`` is seconds since the epoch. NULLs are never flagged.
    """
    checks = []
    for name, (lo, hi) in GAUGE_BOUNDS.items():
        c = F.col(name)
        checks.append(F.struct(F.lit(name).alias("field"), c.alias("value"),
                               ((c < F.lit(lo)) | (c > F.lit(hi))).alias("bad")))
    micros = F.unix_micros(F.col("timestamp"))
    lo_t, hi_t = TIME_BOUNDS_MICROS
    checks.append(F.struct(F.lit("timestamp").alias("field"),
                           epoch_seconds("timestamp").alias("value"),
                           ((micros < F.lit(lo_t)) | (micros >= F.lit(hi_t))).alias("bad")))
    flagged = F.filter(F.array(*checks), lambda x: F.coalesce(x["bad"], F.lit(False)))
    return df.select("host_id", "timestamp", F.inline(flagged)).select(
        "host_id", "timestamp", "field", F.col("value").cast("double").alias("value")
    )


def quarantine_reason(not_json: str = "not_json") -> F.Column:
    """Why a decoded line cannot be loaded, or NULL when it can."""
    return (
        F.when(F.col(not_json), "not_json")
        .when(F.col("host_id").isNull(), "no_host")
        .when(F.col("timestamp").isNull(), "bad_time")
    )


def late_lines(decoded: DataFrame, allowed_seconds: int = 60) -> DataFrame:
    """Decoded lines that arrived more than ``allowed_seconds`` after their event time."""
    lateness = micros_between("received_at", "timestamp")
    return decoded.filter(
        F.col("timestamp").isNotNull() & (lateness > F.lit(allowed_seconds * 1_000_000))
    ).select("seq", "host_id", "timestamp", "received_at",
             (lateness / F.lit(1e6)).alias("lateness_seconds"))


def redelivered_lines(lines: DataFrame) -> DataFrame:
    """Lines whose exact text was already delivered under a smaller seq.

    Texts are compared by their hashes. Only hashes that occur again are stored and
    joined back, which adaptive execution splits if one text (an error page, say)
    repeats very often; the texts themselves are only fetched for the result.
    """
    shared_dir(lines.sparkSession)
    nonempty = lines.filter(F.col("value") != "")
    keys = nonempty.select("seq", text_hash("value").alias("key"))
    first = keys.groupBy("key").agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n").checkpoint()
    again = keys.join(first, "key").filter(F.col("seq") > F.col("first_seq")).select("seq", "first_seq").checkpoint()
    return nonempty.select("seq", "value").join(again, "seq").select("seq", "first_seq", "value")


def text_hash(text: str) -> Column:
    """The SHA-256 of a text, as 32 bytes."""
    return F.unhex(F.sha2(F.col(text), 256))


def first_deliveries(lines: DataFrame) -> DataFrame:
    """Of all lines with the same text, only the one with the smallest seq."""
    return lines.groupBy("value").agg(
        F.min_by(F.struct(*[c for c in lines.columns if c != "value"]), F.col("seq")).alias("_r")
    ).select("_r.*", "value").select(*lines.columns)


#: The keys that every live line should have, with their kind.
LINE_FORMAT = {"host_id": "string", "timestamp": "string", "temp_c": "number", "cpu_load": "number",
               "voltage": "number", "power_watts": "number"}


def schema_drift(lines: DataFrame, expected: dict[str, str] | None = None) -> DataFrame:
    """Per top-level key and kind of value: how many lines have it, since when and until when.

    Lines without an expected key count for it as ``absent``. Lines that are not
    one JSON object are left out. ``lines`` has ``seq`` and ``value``.
    """
    expected = expected or LINE_FORMAT
    fields = F.variant_get(parse_object("value"), "$", "map<string,variant>")

    def kind(entry: Column) -> Column:
        t = F.coalesce(F.schema_of_variant(entry["value"]), F.lit("VOID"))
        name = (F.when(t == "STRING", "string").when(t == "BOOLEAN", "boolean").when(t == "VOID", "null")
                .when(t.startswith("OBJECT"), "object").when(t.startswith("ARRAY"), "array").otherwise("number"))
        return F.struct(entry["key"].alias("key"), name.alias("kind"))

    wanted = F.array(*[F.lit(k) for k in expected])
    absent = F.transform(F.array_except(wanted, F.map_keys("fields")),
                         lambda k: F.struct(k.alias("key"), F.lit("absent").alias("kind")))
    seen = F.transform(F.map_entries("fields"), kind)
    agreed = F.lit(False)
    for k, v in expected.items():
        agreed = agreed | ((F.col("key") == k) & (F.col("kind") == v))
    return lines.select("seq", fields.alias("fields")).select("seq", F.inline(F.concat(seen, absent))) \
        .groupBy("key", "kind").agg(F.count(F.lit(1)).alias("lines"), F.min("seq").alias("first_seq"),
                                    F.max("seq").alias("last_seq")).withColumn("expected", agreed)
