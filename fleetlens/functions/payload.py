"""Typed access to JSON payloads.

Payloads are parsed once into a VARIANT with ``try_parse_json``; anything that
is not one well-formed JSON object becomes NULL. Fields are then read by their
JSON type, so a string is never mistaken for a number: ``"NaN"``, ``"91"`` and
``null`` all give NULL for a gauge, and a numeric host id gives a NULL host.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
_OPENS_OBJECT = r"^[ \t\n\r]*\{"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_object(text: Column | str) -> Column:
    """The payload as a VARIANT object, or NULL for text that isn't exactly one JSON object.

    The parser ignores what follows a complete value, so the text is parsed as
    the first element of a list whose second and last element marks the end. The
    mark is the text's own hash, which the text can't hold. A value that was
    parsed is an object exactly if its text opens with a brace.
    """
    mark = F.xxhash64(_col(text)).cast("string")
    v = F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(',"'), mark, F.lit('"]')))
    value = F.variant_get(v, "$[0]", "variant")
    alone = (F.try_variant_get(v, "$[1]", "string") == mark) & F.variant_get(v, "$[2]", "variant").isNull()
    return F.when(alone & _col(text).rlike(_OPENS_OBJECT), value)


def _path(key: str) -> str:
    return "$['" + key.replace("'", "\\'") + "']"


def json_type(obj: Column | str, key: str) -> Column:
    """The JSON type of ``obj[key]`` as Spark names it (STRING, BIGINT, DECIMAL(3,1), VOID...)."""
    return F.schema_of_variant(F.variant_get(_col(obj), _path(key), "variant"))


def string_field(obj: Column | str, key: str) -> Column:
    """``obj[key]`` if it is a JSON string (escapes resolved), else NULL."""
    obj = _col(obj)
    return F.when(json_type(obj, key) == "STRING", F.try_variant_get(obj, _path(key), "string"))


def number_field(obj: Column | str, key: str) -> Column:
    """``obj[key]`` as a double if it is a JSON number, else NULL."""
    obj = _col(obj)
    return F.when(
        json_type(obj, key).rlike(_NUMBER_TYPES), F.try_variant_get(obj, _path(key), "double")
    )


def integer_field(obj: Column | str, key: str) -> Column:
    """``obj[key]`` as a bigint if it is a JSON number, else NULL."""
    obj = _col(obj)
    return F.when(
        json_type(obj, key).rlike(_NUMBER_TYPES), F.try_variant_get(obj, _path(key), "bigint")
    )
