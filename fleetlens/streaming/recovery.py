"""A crash-and-restart drill for the live ingest.

Runs the ingest in small micro-batches, makes chosen sinks fail once at
chosen batches (after the other sink of that batch has written), restarts
from the same checkpoint and run id each time, and finally drains the
stream. The archive must then hold every line exactly once, because Spark
retries the failed batch with the same id and each file sink replaces its
own batch folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from fleetlens.schema import CANONICAL_COLUMNS
from fleetlens.sources.stores import HotStore
from fleetlens.streaming.ingest import run_ingest
from fleetlens.streaming.sinks import Sink, archive_sink, hot_sink

DEFAULT_FAILURES: tuple[tuple[int, str], ...] = ((1, "archive"), (3, "hot"))


class DrillFailure(RuntimeError):
    """The failure the drill injects into a sink."""


def _failing_once(sink: Sink, batch_id: int) -> Sink:
    def write(df: DataFrame, b: int) -> None:
        if b == batch_id:
            raise DrillFailure(f"drill failure at batch {b}")
        sink(df, b)
    return write


def recovery_drill(spark: SparkSession, source: str, root: str, run_id: str,
                   failures: Sequence[tuple[int, str]] = DEFAULT_FAILURES,
                   max_files_per_trigger: int = 1) -> list[str]:
    """Runs the ingest through the planned failures and restarts; returns what happened."""
    events = []
    for batch_id, failing in failures:
        hot = hot_sink(HotStore(path=f"{root}/hot_store"), run_id)
        arc = archive_sink(f"{root}/archive", run_id, ("seq",) + CANONICAL_COLUMNS)
        sinks = {"hot": hot, "archive": arc}
        sinks[failing] = _failing_once(sinks[failing], batch_id)
        q = run_ingest(spark, source, root, run_id, max_files_per_trigger=max_files_per_trigger,
                       replace_sinks=sinks)
        try:
            q.awaitTermination()
            events.append(f"drained before batch {batch_id}")
        except StreamingQueryException:
            events.append(f"stopped at batch {batch_id} by a failing {failing} sink")
    q = run_ingest(spark, source, root, run_id, max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    events.append("drained after restart")
    return events
