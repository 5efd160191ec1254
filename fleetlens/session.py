"""Session settings the jobs rely on, and where jobs keep their outputs."""

from __future__ import annotations

import tempfile
from datetime import datetime, timezone

from pyspark.sql import SparkSession

RUN_ID_FORMAT = "%Y-%m-%d_%H-%M-%S"


def use_utc(spark: SparkSession) -> None:
    """Render and parse zoneless values in UTC. Operators do not depend on it;
    it only makes displayed and collected times read as UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def new_run_id(now: datetime | None = None) -> str:
    """A run id: the start time in UTC as yyyy-MM-dd_HH-mm-ss."""
    return (now or datetime.now(timezone.utc)).strftime(RUN_ID_FORMAT)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Jobs keep checkpoints, versions and materialised intermediates under it.
    When it is unset and Spark runs in local mode, a new temporary folder is
    taken and set as the checkpoint folder; on a cluster it must be set.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="fleetlens-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's outputs under the shared folder."""
    return "/".join([shared_dir(spark), "fleetlens", *parts])
