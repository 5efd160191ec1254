"""The newest-first order used by every snapshot report.

``timestamp`` descending, then ``host_id``, ``temp_c``, ``cpu_load``,
``voltage``, ``power_watts`` ascending, NULLs last in every key. Strings
compare by code point (Spark compares UTF-8 bytes, which agrees). Rows equal
in all six keys are identical, so the order is total up to interchangeable rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCENDING_KEYS = ("host_id", "temp_c", "cpu_load", "voltage", "power_watts")


def newest_first() -> list[Column]:
    """Sort expressions for ``orderBy`` (planned as a distributed top-k under a limit)."""
    return [F.col("timestamp").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in ASCENDING_KEYS
    ]


def newest_first_key() -> Column:
    """One orderable struct whose ascending order is newest-first.

    For ``min_by(value, newest_first_key())``: a mergeable aggregate that finds
    the first row in newest-first order with partial aggregation, no sort and
    no window. Each key is preceded by its NULL flag so NULLs sort last.
    """
    ts = F.col("timestamp")
    parts = [ts.isNull(), -F.unix_micros(ts)]
    for c in ASCENDING_KEYS:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.struct(*[p.alias(f"k{i}") for i, p in enumerate(parts)])
