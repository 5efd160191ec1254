"""Stateful micro-batch operators kept as versioned tables.

Each batch reads the newest version written *before* its own batch id and
writes its result as the version named by its batch id. A retried batch
therefore rebuilds from the same input and replaces its own version; it
never counts its rows twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.conform import canonical
from fleetlens.operators.decode import decode_lines
from fleetlens.operators.quality import text_hash
from fleetlens.operators.snapshot import SNAPSHOT_ROWS, latest
from fleetlens.schema import CANONICAL_DDL
from fleetlens.sources.stores import prune_versions, read_version, write_version
from fleetlens.streaming.sinks import start


def snapshot_sink(root: str, initial: DataFrame | None = None, n: int = SNAPSHOT_ROWS,
                  keep: int = 2) -> Callable[[DataFrame, int], None]:
    """Keeps the newest ``n`` canonical rows current; batches are decoded rows.

    The newest ``n`` of (previous snapshot ∪ batch) equals the newest ``n`` of
    everything so far, whatever the arrival order. ``initial`` seeds the
    snapshot (for example from the hot store) as version -1.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = read_version(spark, root, before=batch_id, schema=CANONICAL_DDL)
        if prev is None:
            prev = latest(initial, n) if initial is not None else spark.createDataFrame([], CANONICAL_DDL)
        merged = latest(prev.unionByName(canonical(batch)), n)
        write_version(merged, root, version=batch_id)
        prune_versions(spark, root, keep)

    return run


def start_snapshot(lines: DataFrame, root: str, seed: DataFrame | None = None,
                   n: int = SNAPSHOT_ROWS, trigger: dict | None = None):
    """Starts a query keeping ``<root>/versions`` at the newest ``n`` readings.

    ``lines`` is a stream of raw lines (with ``seq``); ``seed`` (for example the
    hot store) starts the snapshot. ``trigger`` paces it, for instance
    ``{"processingTime": "10 seconds"}``; by default it drains what is
    available and stops. Readers take the newest complete version.
    """
    if seed is not None:
        seed_snapshot(seed, f"{root}/versions", n)
    return start(decode_lines(lines), snapshot_sink(f"{root}/versions", n=n),
                 f"{root}/checkpoint", trigger or {"availableNow": True})


def seed_snapshot(initial: DataFrame, root: str, n: int = SNAPSHOT_ROWS) -> None:
    """Writes the starting snapshot as version -1 unless a version exists already."""
    if read_version(initial.sparkSession, root) is None:
        write_version(latest(initial, n), root, version=-1)


STATE_DDL = (
    "host_id string, seq bigint, timestamp timestamp, temp_c double, cpu_load double, "
    "voltage double, power_watts double"
)
STATE_DDL_COLUMNS = ("host_id", "seq", "timestamp", "temp_c", "cpu_load", "voltage", "power_watts")


def _newest_per_host(df: DataFrame) -> DataFrame:
    return df.groupBy("host_id").agg(
        F.max_by(F.struct(*[c for c in STATE_DDL_COLUMNS if c != "host_id"]),
                 F.struct("timestamp", "seq")).alias("_r")
    ).select("host_id", "_r.*")


def current_state_sink(root: str, keep: int = 2) -> Callable[[DataFrame, int], None]:
    """Upserts each batch's decoded rows into a per-host state table.

    A host keeps its reading with the latest timestamp, the largest seq among
    equal times, so a late reading never replaces a newer one. Rows without
    host or time are skipped. The state stays readable between batches.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.filter(F.col("host_id").isNotNull() & F.col("timestamp").isNotNull()) \
            .select(*STATE_DDL_COLUMNS)
        prev = read_version(spark, root, before=batch_id, schema=STATE_DDL)
        merged = _newest_per_host(rows if prev is None else prev.unionByName(rows))
        write_version(merged.select(*STATE_DDL_COLUMNS), root, version=batch_id)
        prune_versions(spark, root, keep)

    return run


def first_delivery_state(lines: DataFrame) -> DataFrame:
    """A streaming aggregate keyed by the SHA-256 of each line's text.

    The state store keeps, per text, its smallest seq and the times of the first
    and the latest micro-batch that carried it, but not the text itself;
    ``current_timestamp()`` is constant within a micro-batch and kept in the
    offset log, so a retried batch sees the same value (batches are assumed
    to start at distinct milliseconds). Run in update mode,
    a batch emits only the texts it carried; those whose first batch is this
    batch are first deliveries. The state grows with distinct texts, not
    lines, and each batch touches only its own keys.
    """
    stamped = lines.select("seq", text_hash("value").alias("key"), F.current_timestamp().alias("batch_time"))
    return stamped.groupBy("key").agg(
        F.min("seq").alias("seq"),
        F.min("batch_time").alias("first_batch"),
        F.max("batch_time").alias("last_batch"),
    )


def dedup_sink(root: str, landed: DataFrame) -> Callable[[DataFrame, int], None]:
    """Stores the first deliveries found in each micro-batch of ``first_delivery_state``
    under ``<root>/kept``, in the batch's own folder, replaced on retry.

    Their texts come from the ``landed`` lines, of which only the batch's range of
    ``seq`` is read. Batches must arrive in seq order, as the stream delivers them: a
    copy arriving after its text was kept is dropped, however late it comes.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        path = f"{root}/first/batch={batch_id}"
        batch.filter(F.col("first_batch") == F.col("last_batch")).select("seq").write.mode("overwrite").parquet(path)
        first = spark.read.schema("seq bigint").parquet(path)
        low, high = first.agg(F.min("seq"), F.max("seq")).first()
        if low is None:
            return
        (landed.filter(F.col("seq").between(low, high)).join(first, "seq", "left_semi")
         .write.mode("overwrite").parquet(f"{root}/kept/batch={batch_id}"))

    return run
