"""The hot store, the cold archive and versioned tables.

Hot store: append-only canonical rows, either a Parquet folder or a JDBC
table. The file store writes each (run, batch) into its own folder with
overwrite, so retrying a batch replaces its own output instead of adding to
it. A JDBC store appends in parallel batches: those of a stream count once (see
``database``), others at least once.

Archive: JSON lines under ``<root>/<kind>_run_<run_id>/``, Spark's format,
NULL fields omitted, times as ISO-8601 instants with microseconds. Always
read back with the canonical schema, so a column that is NULL in every row
still exists.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetlens.schema import CANONICAL_COLUMNS, CANONICAL_DDL
from fleetlens.sources import database

ARCHIVE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Version folders written by this process; only these may be pruned.
_WRITTEN_VERSIONS: set[str] = set()


@dataclass(frozen=True)
class HotStore:
    """Where canonical rows are served from: a Parquet folder or a JDBC table."""

    path: str | None = None
    url: str | None = None
    table: str = "server_metrics"
    properties: dict[str, str] = field(default_factory=dict)
    write_partitions: int = 8
    batch_size: int = 10_000

    @property
    def is_jdbc(self) -> bool:
        return self.url is not None


def derby_store(name: str | None = None) -> HotStore:
    """A hot store in an embedded, in-memory Derby database of this JVM."""
    db = name or f"fleetlens_{uuid.uuid4().hex[:12]}"
    return HotStore(
        url=f"jdbc:derby:memory:{db};create=true",
        table="SERVER_METRICS",
        properties={"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver",
                    "pushDownPredicate": "false"},
    )


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return fs.exists(p)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, p = _hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def _remove_written_version(spark: SparkSession, path: str) -> None:
    """Deletes a version folder this process wrote itself; any other path is left alone."""
    if path not in _WRITTEN_VERSIONS:
        return
    fs, p = _hadoop_fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
    _WRITTEN_VERSIONS.discard(path)


def write_hot(df: DataFrame, store: HotStore, run_id: str | None = None,
              batch_id: int | None = None) -> None:
    """Appends canonical rows to the hot store, creating it if absent.

    A file store replaces what the same run and batch wrote before, and a database
    table leaves out a batch that it holds already, so a retry counts once. Without
    a run id every call adds rows of its own.
    """
    rows = df.select(*CANONICAL_COLUMNS)
    if store.is_jdbc:
        if run_id is not None and batch_id is not None:
            database.append_once(rows, store, run_id, batch_id)
        else:
            database.write(rows, store, store.table, "append")
        return
    folder = f"{store.path}/run={run_id or f'adhoc-{uuid.uuid4().hex}'}"
    if batch_id is not None:
        folder += f"/batch={batch_id}"
    rows.write.mode("overwrite").parquet(folder)


def _minute_parts(partitions: int) -> list[str]:
    """Conditions that deal a table's rows by the minute within the hour of their time.

    The parts are even whatever range the times span. ``{fn ...}`` is JDBC's own
    notation, which each driver translates for its database.
    """
    n = max(1, min(partitions, 60))
    minute = '{fn MINUTE("timestamp")}'
    parts = [f"{minute} >= {60 * i // n} AND {minute} < {60 * (i + 1) // n}" for i in range(n)]
    return [f'{parts[0]} OR "timestamp" IS NULL', *parts[1:]]


def read_hot(spark: SparkSession, store: HotStore, partitions: int = 8, more: Sequence[str] = ()) -> DataFrame:
    """The hot store's canonical rows, read in parallel; a database's with ``more`` columns before them.

    A JDBC table is read in ``partitions`` parts, at most 60, over as many connections.
    """
    if store.is_jdbc:
        return spark.read.jdbc(store.url, store.table, predicates=_minute_parts(partitions),
                               properties=store.properties).select(*more, *CANONICAL_COLUMNS)
    if not path_exists(spark, store.path):
        return spark.createDataFrame([], CANONICAL_DDL)
    return (spark.read.schema(CANONICAL_DDL).option("recursiveFileLookup", "true")
            .parquet(store.path).select(*CANONICAL_COLUMNS))


def newest_rows(spark: SparkSession, store: HotStore, n: int) -> DataFrame:
    """Rows of the store that include its newest ``n``; a database picks them itself."""
    return database.newest_rows(spark, store, n) if store.is_jdbc else read_hot(spark, store)


def read_dated(spark: SparkSession, path: str, start: str | None = None,
               end: str | None = None) -> DataFrame:
    """Rows of a hot store partitioned by ``event_date``, for UTC dates in [start, end).

    The bounds filter the partition column, so only the matching date folders
    are listed and read (``PartitionFilters`` in the plan). Dates are
    ``yyyy-MM-dd`` text; either bound may be left open.
    """
    df = spark.read.schema(CANONICAL_DDL + ", event_date date").parquet(path)
    if start is not None:
        df = df.filter(F.col("event_date") >= F.lit(start).cast("date"))
    if end is not None:
        df = df.filter(F.col("event_date") < F.lit(end).cast("date"))
    return df


def archive_folder(root: str, kind: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/{kind}_run_{run_id}"


def write_archive(df: DataFrame, root: str, run_id: str, kind: str = "batch",
                  batch_id: int | None = None) -> str:
    """Writes canonical rows as JSON lines; rewriting the same run (or batch) replaces it."""
    path = archive_folder(root, kind, run_id)
    if batch_id is not None:
        path += f"/batch={batch_id}"
    (df.write.mode("overwrite").option("timestampFormat", ARCHIVE_TIME_FORMAT)
     .option("timeZone", "UTC").json(path))
    return path


def read_archive(spark: SparkSession, root: str, run_id: str | None = None, kind: str = "*",
                 streaming: bool = False, schema: str = CANONICAL_DDL) -> DataFrame:
    """Archived rows with the canonical schema; one run, or every run under ``root``."""
    path = archive_folder(root, kind, run_id) if run_id else f"{root.rstrip('/')}/{kind}_run_*"
    reader = spark.readStream if streaming else spark.read
    return (reader.schema(schema).option("timestampFormat", ARCHIVE_TIME_FORMAT)
            .option("timeZone", "UTC").option("recursiveFileLookup", "true").json(path))


def version_names(spark: SparkSession, root: str) -> list[int]:
    """Complete versions of a versioned table, oldest first."""
    out = []
    for name in list_children(spark, root):
        if name.startswith("v=") and path_exists(spark, f"{root}/{name}/_SUCCESS"):
            out.append(int(name[2:]))
    return sorted(out)


def write_version(df: DataFrame, root: str, version: int | None = None) -> str:
    """Writes ``df`` as a new version of the table at ``root`` and returns its folder.

    Without an explicit version number the next one after the newest is used.
    Rewriting an existing version number replaces it, so retries are idempotent.
    """
    spark = df.sparkSession
    if version is None:
        existing = version_names(spark, root)
        version = (existing[-1] + 1) if existing else 0
    path = f"{root}/v={version}"
    df.write.mode("overwrite").parquet(path)
    _WRITTEN_VERSIONS.add(path)
    return path


def read_version(spark: SparkSession, root: str, version: int | None = None,
                 before: int | None = None, schema: str | None = None) -> DataFrame | None:
    """One version (the newest by default, or the newest below ``before``), or None."""
    versions = version_names(spark, root)
    if before is not None:
        versions = [v for v in versions if v < before]
    if version is None:
        if not versions:
            return None
        version = versions[-1]
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{root}/v={version}")


def prune_versions(spark: SparkSession, root: str, keep: int = 2) -> None:
    """Removes versions this process wrote, all but the newest ``keep`` of the table."""
    for v in version_names(spark, root)[:-keep]:
        _remove_written_version(spark, f"{root}/v={v}")


class SinkErrors(RuntimeError):
    """One or more sinks failed; every sink was still tried."""

    def __init__(self, errors: dict[str, BaseException]):
        super().__init__("; ".join(f"{k}: {v!r}" for k, v in errors.items()))
        self.errors = errors


def load_batch(df: DataFrame, archive_root: str, store: HotStore, run_id: str) -> int | None:
    """Archives the rows under ``batch_run_<run_id>`` and appends them to the hot
    store; returns the rows loaded. Both sinks are tried; then any failure is raised.
    Rerunning with the same run id replaces that run's archive and file-store folders.

    The count is an observed metric of the archive write, so no extra pass is
    made, and nothing is cached: the hot-store write reads the sources again
    (their file lists were fixed when ``df`` was built), which at history
    scale is cheaper than caching every row between the two writes.
    """
    obs = Observation("batch_load")
    rows = df.select(*CANONICAL_COLUMNS)
    errors: dict[str, BaseException] = {}
    count = None
    try:
        write_archive(rows.observe(obs, F.count(F.lit(1)).alias("rows")), archive_root, run_id,
                      kind="batch")
        count = obs.get["rows"]
    except Exception as exc:  # every sink is tried before failing
        errors["archive"] = exc
    try:
        write_hot(rows, store, run_id=f"batch_run_{run_id}")
    except Exception as exc:
        errors["hot"] = exc
    if errors:
        raise SinkErrors(errors)
    return count
