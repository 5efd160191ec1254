"""Conforming feeds to the canonical table, and combining them.

The three site specifications hold every unit and time rule; ``conform``
is one ``select`` per feed, so Catalyst prunes the scan to the columns used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.time import parse_epoch_seconds, parse_iso_instant, parse_local
from fleetlens.functions.units import fahrenheit_to_celsius, fraction_to_percent, kelvin_to_celsius
from fleetlens.schema import (
    CANONICAL_COLUMNS,
    GERMANY_DDL,
    INDIA_DDL,
    USA_DDL,
    SourceSpec,
    canonical_select,
)

INDIA_ZONE = "Asia/Kolkata"

INDIA = SourceSpec(
    name="india",
    format="csv",
    schema=INDIA_DDL,
    columns={
        "host_id": lambda: F.col("server_code"),
        "timestamp": lambda: parse_local("timestamp_ist", INDIA_ZONE),
        "temp_c": lambda: F.col("temp_celsius"),
        "cpu_load": lambda: F.col("cpu_usage_percent"),
    },
    # A declared CSV schema binds by position; enforceSchema=false checks the header names.
    # Host ids keep their spaces and tabs, so no whitespace is trimmed.
    options={"header": "true", "enforceSchema": "false", "mode": "PERMISSIVE",
             "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"},
)

USA = SourceSpec(
    name="usa",
    format="json",
    schema=USA_DDL,
    columns={
        "host_id": lambda: F.col("instance_id"),
        "timestamp": lambda: parse_iso_instant("time_utc"),
        "temp_c": lambda: fahrenheit_to_celsius("temp_fahrenheit"),
        "cpu_load": lambda: fraction_to_percent("load_fraction"),
        "voltage": lambda: F.col("voltage_v"),
    },
)

GERMANY = SourceSpec(
    name="germany",
    format="parquet",
    schema=GERMANY_DDL,
    columns={
        "host_id": lambda: F.col("node_name"),
        "timestamp": lambda: parse_epoch_seconds("epoch_time"),
        "temp_c": lambda: kelvin_to_celsius("temp_kelvin"),
        "power_watts": lambda: F.col("power_watts"),
    },
)

SITES = (INDIA, USA, GERMANY)


def conform(df: DataFrame, spec: SourceSpec) -> DataFrame:
    """The feed in the six canonical columns, one row per input row."""
    return df.select(*canonical_select({k: f() for k, f in spec.columns.items()}))


def unify(*dfs: DataFrame, allow_missing: bool = False) -> DataFrame:
    """UNION ALL by column name, keeping every repeat.

    With ``allow_missing`` a frame lacking some columns still unions; its
    missing columns are NULL. The result keeps the first frame's column order.
    """
    if not dfs:
        raise ValueError("unify needs at least one DataFrame")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=allow_missing), dfs)


def canonical(df: DataFrame) -> DataFrame:
    """Just the canonical columns, in order, with their types."""
    return df.select(*canonical_select({c: F.col(c) for c in CANONICAL_COLUMNS}))
