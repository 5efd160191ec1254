"""Reconciling the hot store with the feeds and the archive.

Rows are compared on all six columns with NULL equal to NULL. The joins are
shuffle joins keyed on every column, so a busy host spreads over many tasks
(its rows differ in time and gauges); neither side is ever broadcast, because
both grow with the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.schema import CANONICAL_COLUMNS


def _same_row(left: DataFrame, right: DataFrame, columns=CANONICAL_COLUMNS) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def rows_not_in(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Distinct rows of ``incoming`` equal to no row of ``existing``."""
    inc = incoming.select(*CANONICAL_COLUMNS).distinct()
    ex = existing.select(*CANONICAL_COLUMNS)
    return inc.join(ex, _same_row(inc, ex), "left_anti")


def merge_new_rows(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """``existing`` unchanged, repeats kept, plus each new distinct row of ``incoming`` once.

    Idempotent: merging the same rows again adds nothing.
    """
    return existing.select(*CANONICAL_COLUMNS).unionByName(rows_not_in(incoming, existing))


def not_all_null(df: DataFrame) -> DataFrame:
    """Rows with at least one non-NULL column."""
    return df.filter(reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in CANONICAL_COLUMNS]))


def presence_counts(sources: DataFrame, existing: DataFrame, source: str = "source") -> DataFrame:
    """Per source: rows with host and time, how many equal some existing row, and the rest.

    The existing side is reduced to distinct rows first, so the left join
    never multiplies a source row.
    """
    src = sources.filter(F.col("host_id").isNotNull() & F.col("timestamp").isNotNull())
    ex = existing.filter(F.col("host_id").isNotNull() & F.col("timestamp").isNotNull()) \
        .select(*CANONICAL_COLUMNS).distinct().withColumn("_hit", F.lit(1))
    cond = (src["host_id"] == ex["host_id"]) & (src["timestamp"] == ex["timestamp"]) & \
        _same_row(src, ex, CANONICAL_COLUMNS[2:])
    joined = src.join(ex, cond, "left")
    return joined.groupBy(src[source]).agg(
        F.count(F.lit(1)).alias("rows"), F.count("_hit").alias("found")
    ).select(F.col(source), F.col("rows").cast("bigint").alias("rows"),
             F.col("found").cast("bigint").alias("found"),
             (F.col("rows") - F.col("found")).cast("bigint").alias("missing"))


def missing_from(archived: DataFrame, existing: DataFrame) -> DataFrame:
    """Archived rows (with host and time) whose exact (host, time) the store lacks."""
    arc = archived.filter(F.col("host_id").isNotNull() & F.col("timestamp").isNotNull())
    keys = existing.filter(F.col("host_id").isNotNull() & F.col("timestamp").isNotNull()) \
        .select("host_id", "timestamp")
    return arc.join(keys, ["host_id", "timestamp"], "left_anti")
