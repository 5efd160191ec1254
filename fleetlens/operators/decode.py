"""Decoding raw JSON lines: the live stream and the cold archive.

Both are stateless projections that keep one output row per input line, so
they work unchanged on a batch or a streaming DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.payload import (
    integer_field,
    json_type,
    number_field,
    parse_object,
    string_field,
)
from fleetlens.functions.time import parse_epoch_millis, parse_iso_instant, parse_local
from fleetlens.schema import GAUGE_COLUMNS, canonical_select

_OBJ = "_payload"


def _decoded(time_expr: Column, extra: list[Column] | None = None) -> Column:
    """The canonical fields of the parsed payload, as rows of a one-row generator.

    Spark pushes a filter below a projection by inlining its expressions, which
    would parse each line again per use. Filters on a generator's output stay
    above it, so emitting the fields through ``inline`` parses every line once
    however the result is filtered later.
    """
    obj = F.col(_OBJ)
    cols = {"host_id": string_field(obj, "host_id"), "timestamp": time_expr}
    cols.update({g: number_field(obj, g) for g in GAUGE_COLUMNS})
    return F.inline(F.array(F.struct(*canonical_select(cols), *(extra or []))))


def decode_lines(lines: DataFrame, value: str = "value", keep: Sequence[str] = ("seq",),
                 zone: str = "UTC", keep_raw: bool = False, flag: str | None = None) -> DataFrame:
    """Live lines to canonical readings, one row per line; malformed lines give NULLs.

    ``timestamp`` is zoneless ``yyyy-MM-dd HH:mm:ss`` text (T separator and
    fractions accepted) on the producer's clock in ``zone``. Gauges must be
    JSON numbers; strings such as ``"NaN"`` or ``"91"`` give NULL. ``keep``
    columns pass through; ``keep_raw`` also keeps the line text; ``flag``
    names an extra boolean column that is true when the line is not one
    well-formed JSON object.
    """
    passthrough = list(keep) + ([value] if keep_raw else [])
    parsed = lines.select(*passthrough, parse_object(F.col(value)).alias(_OBJ))
    time_expr = parse_local(string_field(F.col(_OBJ), "timestamp"), zone)
    extra = [F.col(_OBJ).isNull().alias(flag)] if flag else []
    return parsed.select(*passthrough, _decoded(time_expr, extra))


def archive_time(obj: Column) -> Column:
    """An archived time: ISO-8601 text as an instant, or a number as epoch milliseconds."""
    kind = json_type(obj, "timestamp")
    return (
        F.when(kind == "STRING", parse_iso_instant(string_field(obj, "timestamp")))
        .when(kind.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL.*|FLOAT|DOUBLE)$"),
              parse_epoch_millis(integer_field(obj, "timestamp")))
    )


def decode_archive(lines: DataFrame, line: str = "line", keep: Sequence[str] = ("run_id",)) -> DataFrame:
    """Archive lines to canonical rows, whichever of the two archive formats wrote them.

    Empty lines (the separator after each stream micro-batch) give nothing; a
    line that is not a JSON object gives six NULLs.
    """
    parsed = lines.filter(F.col(line) != "").select(*keep, parse_object(F.col(line)).alias(_OBJ))
    return parsed.select(*keep, _decoded(archive_time(F.col(_OBJ))))


def encode_lines(df: DataFrame, columns: Sequence[str] | None = None,
                 value: str = "value") -> DataFrame:
    """Rows as JSON-object lines in one ``value`` column, NULL fields left out and
    times as ISO-8601 instants in UTC; ``decode_archive`` reads them back."""
    cols = list(columns or df.columns)
    opts = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC",
            "ignoreNullFields": "true"}
    return df.select(F.to_json(F.struct(*cols), opts).alias(value))
