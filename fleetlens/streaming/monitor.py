"""The system as a job that keeps running: ingest until told to stop, and refresh the reports."""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetlens.sources.stores import HotStore
from fleetlens.streaming.ingest import run_ingest
from fleetlens.streaming.sinks import Sink

log = logging.getLogger(__name__)


class Stopped(RuntimeError):
    """A batch that came after the order to stop; the next start takes it up."""


class Monitor:
    """Ingests ``lines`` into ``store`` and calls ``refresh`` at an interval, until told to stop.

    ``rows`` counts the lines stored by this run. Starting again with the same
    ``root`` and ``run_id`` goes on after the last stored batch.
    """

    def __init__(self, spark: SparkSession, lines: str | DataFrame, store: HotStore, root: str, run_id: str,
                 refresh: Callable[[], None], interval: float = 1.0, files_per_batch: int = 1000):
        self.spark, self.lines, self.store, self.root, self.run_id = spark, lines, store, root, run_id
        self.refresh, self.interval, self.files_per_batch = refresh, interval, files_per_batch
        self.rows, self.batch = 0, -1
        self._storing, self._stopping = threading.Lock(), threading.Event()

    def _gate(self, sink: Sink) -> Sink:
        """Let no batch begin once the monitor stops."""

        def write(df: DataFrame, batch_id: int) -> None:
            with self._storing:
                if self._stopping.is_set():
                    raise Stopped(f"batch {batch_id} is left for the next start")
                sink(df, batch_id)
                self.batch = batch_id

        return write

    def _count(self, df: DataFrame, batch_id: int) -> None:
        self.rows += df.count()

    def run(self, told_to_stop: Callable[[], bool]) -> None:
        """Run until ``told_to_stop``, then finish the batch in hand, refresh once more and return.

        A refresh that fails on the way is logged and tried again at the next
        interval; a failed ingest ends the job.
        """
        query = run_ingest(self.spark, self.lines, self.root, self.run_id, store=self.store, max_files_per_trigger=self.files_per_batch,
                           trigger={"processingTime": "0 seconds"}, replace_sinks={"count": self._count}, gate=self._gate)
        try:
            while not told_to_stop():
                if not query.isActive:
                    query.awaitTermination()
                    break
                began = time.monotonic()
                try:
                    self.refresh()
                except Exception as error:  # the store may be changing under the report
                    log.warning("refresh failed: %r", error)
                time.sleep(max(0.0, began + self.interval - time.monotonic()))
        finally:
            self._end(query)
        self.refresh()

    def _end(self, query) -> None:
        with self._storing:  # waits for the batch in hand
            self._stopping.set()
        # Spark still has to note it as done; should that fail, the next start writes it again in place.
        for _ in range(100):
            done = query.lastProgress
            if not query.isActive or self.batch < 0 or (done and done["batchId"] >= self.batch):
                break
            time.sleep(0.1)
        query.stop()
