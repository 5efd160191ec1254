"""The hourly fleet rollup, kept right while live lines arrive.

Readings are stored reduced to one row per hour and host and can be added up in any
order. A batch adds its own such rows and then works out the rollup of only those
hours that its lines fall in; all other hours stay as they are stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.time import utc_date
from fleetlens.operators import hosts

CELLS_DDL = "hour timestamp, region string, host_id string, n long, st double, nt long, mt double, sc double, nc long, mc double, na long"
ROLLUP_DDL = "hour timestamp, region string, readings bigint, avg_temp_c double, max_temp_c double, avg_cpu_load double, max_cpu_load double, anomaly_count bigint, hosts bigint"


def rollup_sink(root: str) -> Callable[[DataFrame, int], None]:
    """Bring the rollup under ``root`` up to date with each batch of canonical rows.

    The history goes in the same way as batch -1. A batch replaces only what it wrote
    itself, so a retried one counts once.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cells = hosts.hourly_host_cells(batch).withColumn("day", utc_date("hour"))
        cells.write.mode("overwrite").partitionBy("day").parquet(f"{root}/cells/batch={batch_id}")
        stored = spark.read.schema(f"{CELLS_DDL}, batch long, day date").parquet(f"{root}/cells").filter(F.col("batch") <= batch_id)
        mine = stored.filter(F.col("batch") == batch_id)
        days = [r.day for r in mine.select("day").distinct().collect()]  # a few numbers, to read only these days' files
        touched = mine.select("hour").distinct()
        rows = stored.filter(F.col("day").isin(days)).join(touched, "hour", "left_semi")
        hosts.rollup_of_cells(rows).write.mode("overwrite").parquet(f"{root}/rollup/batch={batch_id}")

    return run


def current_rollup(spark, root: str) -> DataFrame:
    """The stored rollup: each hour as the last batch that touched it left it."""
    stored = spark.read.schema(f"{ROLLUP_DDL}, batch long").parquet(f"{root}/rollup")
    newest = F.max("batch").over(Window.partitionBy("hour"))
    return stored.withColumn("_newest", newest).filter("batch = _newest").drop("batch", "_newest")
