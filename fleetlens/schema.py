"""Canonical and feed schemas, and the site specifications that conform feeds.

A site is data, not code: a :class:`SourceSpec` names the feed's format, its
declared schema and one column expression per canonical column it carries.
A canonical column that a spec omits is filled with a typed NULL.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampType

CANONICAL_COLUMNS = ("host_id", "timestamp", "temp_c", "cpu_load", "voltage", "power_watts")
GAUGE_COLUMNS = ("temp_c", "cpu_load", "voltage", "power_watts")

CANONICAL_SCHEMA = StructType(
    [
        StructField("host_id", StringType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("temp_c", DoubleType(), True),
        StructField("cpu_load", DoubleType(), True),
        StructField("voltage", DoubleType(), True),
        StructField("power_watts", DoubleType(), True),
    ]
)
CANONICAL_DDL = (
    "host_id string, timestamp timestamp, temp_c double, cpu_load double, "
    "voltage double, power_watts double"
)

# Declared schemas of the raw inputs, so no scan needs schema inference.
INDIA_DDL = "server_code string, timestamp_ist string, temp_celsius int, cpu_usage_percent int"
USA_DDL = (
    "instance_id string, time_utc string, temp_fahrenheit bigint, "
    "load_fraction double, voltage_v double"
)
GERMANY_DDL = "node_name string, epoch_time bigint, temp_kelvin bigint, power_watts bigint"
LIVE_LINES_DDL = "seq bigint, received_at timestamp, value string"
ARCHIVE_LINES_DDL = "run_id string, line string"


@dataclass(frozen=True)
class SourceSpec:
    """How one site's feed maps onto the canonical columns.

    ``columns`` maps a canonical column name to a function returning the
    Column that computes it from the feed's own columns. Functions (rather
    than Column objects) keep the spec importable without a running session.
    """

    name: str
    format: str
    schema: str
    columns: dict[str, Callable[[], Column]] = field(default_factory=dict)
    options: dict[str, str] = field(default_factory=dict)

    def with_format(self, fmt: str, **options: str) -> SourceSpec:
        """The same mapping over a feed stored in another file format."""
        return replace(self, format=fmt, options=dict(options))


def canonical_select(columns: dict[str, Column]) -> list[Column]:
    """The canonical projection: every column in order, cast, NULL when absent."""
    out = []
    for f in CANONICAL_SCHEMA.fields:
        expr = columns.get(f.name)
        if expr is None:
            expr = F.lit(None)
        out.append(expr.cast(f.dataType).alias(f.name))
    return out
