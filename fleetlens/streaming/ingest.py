"""The live ingest: decode every line and fan each micro-batch out to the hot
store and the run's archive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators.decode import decode_lines
from fleetlens.schema import CANONICAL_COLUMNS, CANONICAL_DDL, LIVE_LINES_DDL
from fleetlens.session import use_utc
from fleetlens.sources.stores import HotStore, read_archive
from fleetlens.streaming.sinks import Sink, archive_sink, fan_out, hot_sink, start
from fleetlens.streaming.sources import FILES_PER_BATCH, read_line_table

DRAIN = {"availableNow": True}
ARCHIVE_DDL = "seq bigint, " + CANONICAL_DDL


def run_ingest(spark: SparkSession, source: str | DataFrame, root: str, run_id: str,
               on_error: str = "raise", max_files_per_trigger: int = FILES_PER_BATCH,
               replace_sinks: dict | None = None, trigger: dict | None = None,
               store: HotStore | None = None, gate: Callable[[Sink], Sink] | None = None):
    """Starts the live ingest: decode each line, append each micro-batch to the hot
    store and archive it (with its seq, if it has one) under ``stream_run_<run_id>``.

    ``source`` is a landed line table, or any stream with a text column ``value``,
    such as ``read_lines`` gives for a socket or Kafka. ``store`` is a folder or a
    database table, by default ``<root>/hot_store``. The checkpoint is
    ``<root>/checkpoints/<run_id>``, outside the run folder; restarting with the
    same run id resumes from the first unprocessed line. ``trigger`` paces the
    stream; by default it ends once all lines are stored. ``gate`` may wrap what is
    done with each micro-batch.
    """
    use_utc(spark)
    if isinstance(source, str):
        source = read_line_table(spark, source, LIVE_LINES_DDL, max_files_per_trigger)
    keep = tuple(c for c in ("seq",) if c in source.columns)
    sinks = {
        "hot": hot_sink(store or HotStore(path=f"{root}/hot_store"), run_id),
        "archive": archive_sink(f"{root}/archive", run_id, keep + CANONICAL_COLUMNS),
    }
    sinks.update(replace_sinks or {})
    each = fan_out(sinks, on_error)
    return start(decode_lines(source, keep=keep), gate(each) if gate else each,
                 f"{root}/checkpoints/{run_id}", trigger or DRAIN)


def ingest_result(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    """A run's archive read back: seq and the six canonical columns."""
    return read_archive(spark, f"{root}/archive", run_id, kind="stream", schema=ARCHIVE_DDL)
