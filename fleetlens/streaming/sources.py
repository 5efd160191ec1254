"""Unbounded line sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.schema import LIVE_LINES_DDL

#: Landed files in one micro-batch, so that a backlog is worked off in bounded steps.
FILES_PER_BATCH = 1000


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def read_line_table(spark: SparkSession, path: str, schema: str = LIVE_LINES_DDL,
                    max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """A landed table of lines (seq, received_at, value) read as a stream, file by file.

    A micro-batch takes at most ``max_files_per_trigger`` files.

    A file stream source needs a folder or a glob, so a single file is read
    through a one-file glob; its micro-batch is then spread over the cores,
    since one file would otherwise be decoded by one task. A folder of many
    files already yields one task per file split and is left as it is.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        lines = reader.parquet(f"{path[:-1]}[{path[-1]}]")
        return lines.repartition(spark.sparkContext.defaultParallelism)
    return reader.parquet(path)


def read_lines(spark: SparkSession, format: str = "text", **options: str) -> DataFrame:
    """Raw text lines as a streaming DataFrame with a string ``value``.

    ``text`` reads files landing in ``options['path']``; ``socket`` (host, port)
    and ``kafka`` (kafka.bootstrap.servers, subscribe) are passed through.
    """
    reader = spark.readStream.format(format).options(**options)
    df = reader.load()
    return df.select(F.col("value").cast("string").alias("value"), *[
        c for c in df.columns if c != "value"
    ])
