"""Where patterns match in texts, with Spark's own functions.

A span is a struct ``kind, start, end, text``; places count code points from 0,
the end exclusive. Matches of a kind don't overlap and are found from the left.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<kind:string,start:int,end:int,text:string>>"
#: Running sums are built in chunks, so that their cost grows in proportion to the matches.
CHUNK = 256


def running_sum(values: Column) -> Column:
    """Sums of an array's first one, two, three ... integers."""
    none = F.array().cast("array<int>")
    last = lambda xs: F.coalesce(F.try_element_at(xs, F.lit(-1)), F.lit(0))
    within = lambda c: F.aggregate(F.slice(values, c * CHUNK + 1, CHUNK), none, lambda sums, x: F.concat(sums, F.array(last(sums) + x)))
    chunks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / CHUNK).cast("int")), within)
    return F.when(F.size(values) > 0, F.aggregate(chunks, none, lambda sums, c: F.concat(sums, F.transform(c, lambda x: x + last(sums))))).otherwise(none)


def matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern as an array of strings."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def located(kind: str, text: Column, found: Column, pattern: str) -> Column:
    """The spans of ``found``, which ``matches`` has returned for the same text and pattern."""
    lengths = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), found, lambda gap, match: F.length(gap) + F.length(match))
    spans = F.zip_with(running_sum(lengths), found, lambda end, match: F.struct(F.lit(kind).alias("kind"), (end - F.length(match)).alias("start"), end.alias("end"), match.alias("text")))
    return F.when(F.size(found) > 0, spans).otherwise(F.array().cast(SPAN))


def ordered(spans: Column, kinds: Sequence[str]) -> Column:
    """Spans by start, then by the order of ``kinds``."""
    rank = lambda s: F.array_position(F.array(*map(F.lit, kinds)), s["kind"])
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("a"), rank(s).alias("b"), s["end"].alias("c"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda s: s["span"])


def written(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with each span, or run of overlapping spans, replaced by its first kind in brackets."""

    def step(done: Column, s: Column) -> Column:
        fresh = s["start"] >= done["at"]
        between = F.when(fresh, F.concat(F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit("["), s["kind"], F.lit("]"))).otherwise("")
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["text"], between).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))).otherwise(text)
