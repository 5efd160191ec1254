"""Region labels derived from host ids.

A host is labelled by the first rule whose text occurs anywhere in its id,
case-sensitively, on the id exactly as stored. The default rules, in order
(substring, label):
    'IND' -> 'India Lab', 'us' -> 'US Cloud', 'DE' -> 'Germany HPC'.
A host matching none, or a NULL host, is 'Other'. Matching anywhere means
'DE-cluster-1' is 'US Cloud' (the 'us' in 'cluster').
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_RULES: tuple[tuple[str, str], ...] = (
    ("IND", "India Lab"),
    ("us", "US Cloud"),
    ("DE", "Germany HPC"),
)
OTHER = "Other"


def region_of(host: Column | str = "host_id", rules: Sequence[tuple[str, str]] = DEFAULT_RULES,
              default: str = OTHER) -> Column:
    """A native CASE expression; no Python runs per row."""
    host = F.col(host) if isinstance(host, str) else host
    expr = None
    for text, label in rules:
        cond = host.contains(text)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.lit(default) if expr is None else expr.otherwise(default)


def with_region(df: DataFrame, rules: Sequence[tuple[str, str]] = DEFAULT_RULES,
                host: str = "host_id", name: str = "region") -> DataFrame:
    return df.withColumn(name, region_of(host, rules))
