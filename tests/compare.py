"""Comparing a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.compute as pc

TABLES = ("india_readings", "us_readings", "de_readings", "live_lines", "hot_metrics",
          "archive_lines")
SQL_DIR = Path(__file__).resolve().parent.parent / "fleetlens" / "plans" / "sql"


def duck(tables_dir: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _plain(table: pa.Table) -> list[tuple]:
    cols = []
    for col in table.columns:
        if pa.types.is_timestamp(col.type):
            col = pc.cast(pc.cast(col, pa.timestamp("us", tz="UTC")), pa.int64())
        elif pa.types.is_date(col.type):
            col = pc.cast(col, pa.int32())
        elif pa.types.is_decimal(col.type):
            col = pc.cast(col, pa.float64())
        cols.append(col.to_pylist())
    return list(zip(*cols))


def _norm(v, digits: int):
    if isinstance(v, float):
        if v != v:
            return "nan"
        return round(v, digits) + 0.0
    return v


def as_multiset(rows: list[tuple], digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def spark_rows(df) -> list[tuple]:
    return _plain(df.toArrow())


def sql_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    return _plain(rel.arrow().read_all().select(columns) if hasattr(rel.arrow(), "read_all")
                  else rel.arrow().select(columns))


def _close(x, y, tol: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=tol, abs_tol=tol)
    return x == y


def _pair_off(a: Counter, b: Counter, tol: float) -> tuple[Counter, Counter]:
    """Removes pairs of left-over rows that agree within ``tol`` in every float."""
    left, right = list(a.elements()), list(b.elements())
    unmatched = []
    for row in left:
        for i, other in enumerate(right):
            if len(row) == len(other) and all(_close(x, y, tol) for x, y in zip(row, other)):
                del right[i]
                break
        else:
            unmatched.append(row)
    return Counter(unmatched), Counter(right)


def diff(spark_df, con, sql: str, digits: int = 6, tol: float = 1e-9) -> tuple[Counter, Counter]:
    """(rows only Spark returned, rows only the SQL returned).

    Rows are compared as multisets with floats rounded to ``digits``; rows
    left over on both sides (a value on a rounding edge) are then paired if
    every float agrees within a relative ``tol``.
    """
    a = as_multiset(spark_rows(spark_df), 12)
    b = as_multiset(sql_rows(con, sql, spark_df.columns), 12)
    only_a, only_b = a - b, b - a
    if only_a and only_b:
        only_a, only_b = _pair_off(only_a, only_b, tol)
    return only_a, only_b
