"""File scans with declared schemas (no inference pass) and the named input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.schema import ARCHIVE_LINES_DDL, CANONICAL_DDL, LIVE_LINES_DDL, SourceSpec


def read_csv(spark: SparkSession, path: str, schema: str | None = None, **options: str) -> DataFrame:
    """CSV with a header. With a schema, the header is checked against it."""
    reader = spark.read.option("header", "true")
    if schema:
        reader = reader.schema(schema).option("enforceSchema", "false")
    else:
        reader = reader.option("inferSchema", "true")
    return reader.options(**options).csv(path)


def read_json(spark: SparkSession, path: str, schema: str | None = None, **options: str) -> DataFrame:
    """JSON lines."""
    reader = spark.read.options(**options)
    if schema:
        reader = reader.schema(schema)
    return reader.json(path)


def read_parquet(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_feed(spark: SparkSession, spec: SourceSpec, path: str) -> DataFrame:
    """A site feed in its own format, with its declared schema."""
    return spark.read.format(spec.format).schema(spec.schema).options(**spec.options).load(path)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spreads a scan that yields fewer partitions than the cluster has cores.

    A table written as one large row group is read by one task, however
    many cores are free; CPU-heavy work such as JSON decoding then runs on
    one core. Only such under-split scans are redistributed (round-robin);
    a scan that already has enough splits is returned unchanged, so large
    inputs never pay for an extra shuffle.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: str | None = None) -> DataFrame:
    """A named Parquet table in ``tables_dir``."""
    return read_parquet(spark, table_path(tables_dir, name), schema)


def read_hot_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "hot_metrics", CANONICAL_DDL)


def read_live_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "live_lines", LIVE_LINES_DDL)


def read_archive_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "archive_lines", ARCHIVE_LINES_DDL)
