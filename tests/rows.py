"""Small canonical frames built inside tests."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest

from fleetlens.schema import CANONICAL_DDL


def utc(*args) -> datetime:
    return datetime(*args, tzinfo=timezone.utc)


def canonical_df(spark, rows):
    return spark.createDataFrame(rows, CANONICAL_DDL)


# Made up for the tests: two conformed readings per site and two live readings.
GOLDEN = [
    ("IND-SRV-0", utc(2024, 1, 1, 12, 0, 0), 85.0, 95.0, None, None),
    ("IND-SRV-1", utc(2024, 1, 1, 11, 59, 0), 35.0, 90.0, None, None),
    ("us-cloud-0", utc(2024, 1, 1, 12, 0, 0), 37.8, 0.29 * 100, 12.05, None),
    ("us-cloud-1", utc(2024, 1, 1, 11, 59, 0), 85.0, 90.0, 11.8, None),
    ("DE-HPC-0", utc(2024, 1, 1, 12, 0, 0), 34.9, None, None, 400.0),
    ("DE-HPC-1", utc(2024, 1, 1, 11, 59, 0), 84.9, None, None, 1200.0),
    ("DE-HPC-150", utc(2024, 1, 1, 12, 0, 1), 95.0, 5.0, 0.0, 650.5),
    ("IND-SRV-0", utc(2024, 1, 1, 12, 0, 0), 90.0, 99.0, 0.0, 0.0),
]


def tables_in(data_root: str, name: str) -> str:
    """The folder of one table set, skipping the test when it is not there."""
    path = f"{data_root}/{name}"
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables under {data_root}")
    return path
