"""Find the rows in which two large stores differ, reading only the days that differ.

Each store keeps a small tree of fingerprints beside its dated rows: one per day, and
below it one per host. Days are compared first, then the hosts of unequal days, and
only what is left is compared row by row.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.time import utc_date
from fleetlens.schema import CANONICAL_COLUMNS, CANONICAL_DDL
from fleetlens.session import job_dir

DATED = CANONICAL_DDL + ", event_date date"
MARKS = "host_id string, copies bigint, mark decimal(38,0), event_date date"


def write_marked(df: DataFrame, path: str) -> str:
    """Write readings by UTC date under ``path``, which must be new, with their fingerprints; returns ``path``.

    A fingerprint is the sum of its rows' hashes, so order doesn't matter and repeats count.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = df.select(*CANONICAL_COLUMNS, utc_date("timestamp").alias("event_date"))
    rows.repartitionByRange(n, "event_date", "host_id", "timestamp").write.partitionBy("event_date").parquet(f"{path}/rows")
    # A null leaves Spark's hash as it is, so where the nulls are is hashed too.
    row = F.xxhash64(*CANONICAL_COLUMNS, *[F.col(c).isNull() for c in CANONICAL_COLUMNS])
    hosts = spark.read.schema(DATED).parquet(f"{path}/rows").groupBy("event_date", "host_id").agg(
        F.count(F.lit(1)).alias("copies"), F.sum(row.cast("decimal(20,0)")).cast("decimal(38,0)").alias("mark"))
    hosts.repartition("event_date").write.partitionBy("event_date").parquet(f"{path}/hosts")
    days = spark.read.schema(MARKS).parquet(f"{path}/hosts").groupBy("event_date").agg(F.sum("copies").alias("copies"), F.sum("mark").alias("mark"))
    days.write.parquet(f"{path}/days")
    return path


def _unequal(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Keys whose fingerprints differ, or that one side lacks."""
    other = right.select(*keys, (-F.col("copies")).alias("copies"), (-F.col("mark")).alias("mark"))
    both = left.select(*keys, "copies", "mark").unionByName(other)
    return both.groupBy(*keys).agg(F.sum("copies").alias("copies"), F.sum("mark").alias("mark")).filter("copies != 0 or mark != 0").select(*keys)


def unequal_days(spark: SparkSession, left: str, right: str) -> list[int | None]:
    """Days since 1970 on which two marked stores differ; None stands for rows without a time."""
    days = _unequal(*(spark.read.parquet(f"{path}/days") for path in (left, right)), "event_date")
    return [r[0] for r in days.select(F.unix_date("event_date")).collect()]


def of_days(spark: SparkSession, path: str, schema: str, days: list[int | None]) -> DataFrame:
    """Part of a dated table; other days' files are not opened."""
    known = F.col("event_date").isin([F.date_from_unix_date(F.lit(d)) for d in days if d is not None])
    return spark.read.schema(schema).parquet(path).filter(known | F.col("event_date").isNull() if None in days else known)


def differences(spark: SparkSession, left: str, right: str) -> DataFrame:
    """Rows that two marked stores hold unequally often, with ``in_left`` and ``in_right`` copies."""
    days = unequal_days(spark, left, right)
    hosts = _unequal(*(of_days(spark, f"{path}/hosts", MARKS, days) for path in (left, right)), "event_date", "host_id")
    # Stored, since Spark splits a busy host only if the join doesn't reuse this grouping.
    folder = job_dir(spark, "unequal_hosts", uuid4().hex)
    hosts.toDF("day", "host").write.parquet(folder)
    hosts = spark.read.schema("day date, host string").parquet(folder)
    found = [of_days(spark, f"{path}/rows", DATED, days).select("*", F.lit(a).alias("a"), F.lit(b).alias("b")) for path, a, b in ((left, 1, 0), (right, 0, 1))]
    same = F.col("event_date").eqNullSafe(F.col("day")) & F.col("host_id").eqNullSafe(F.col("host"))
    rows = found[0].unionByName(found[1]).join(hosts, same, "left_semi")
    return rows.groupBy(*CANONICAL_COLUMNS).agg(F.sum("a").alias("in_left"), F.sum("b").alias("in_right")).filter("in_left != in_right")
