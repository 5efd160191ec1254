"""fleetlens: Spark-native analytics for server telemetry.

Historical feeds (CSV, JSON, Parquet) and a live JSON-lines stream are
conformed to one canonical six-column table, written to a hot store and a
replayable archive, and reported on with composable DataFrame operators.
"""

from fleetlens.schema import CANONICAL_COLUMNS, CANONICAL_SCHEMA

__all__ = ["CANONICAL_COLUMNS", "CANONICAL_SCHEMA"]
