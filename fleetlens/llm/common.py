"""Where operators keep intermediate tables and files: always in the shared folder."""

from __future__ import annotations

import posixpath
from collections.abc import Iterable, Iterator
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import shared_dir


def new_dir(spark: SparkSession, name: str) -> str:
    """An unused folder under the cluster's shared folder for one run's files."""
    return f"{shared_dir(spark)}/fleetlens/llm/{name}-{uuid4().hex}"


def stored(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back: later steps survive lost executors."""
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def text_key(text: Column) -> Column:
    """Tells rows apart that repeat an id; a null text is an empty one."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def write_file(uri: str, parts: Iterable[bytes]) -> None:
    """Write one file completely or not at all, so that a repeated task may replace it."""
    fs, path = FileSystem.from_uri(uri)
    fs.create_dir(posixpath.dirname(path), recursive=True)
    unfinished = f"{path}.{uuid4().hex}.tmp"
    with fs.open_output_stream(unfinished) as out:
        for part in parts:
            out.write(part)
    fs.move(unfinished, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access."""
    fs, path = FileSystem.from_uri(uri)
    return fs.open_input_file(path)


def rows(batches: Iterable[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    """The named columns of Arrow batches, row by row, a bounded slice at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            yield from zip(*(part.column(c).to_pylist() for c in columns), strict=True)
