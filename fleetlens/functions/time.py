"""Time parsing and bucketing that does not depend on the session time zone.

Every result is an instant (``TimestampType``). Text is validated with a
strict pattern first, so forms Spark would otherwise accept leniently (a bare
date, one-digit fields) become NULL instead of a guess; rows are never dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, a space or T, HH:mm:ss, optional fractional seconds; no zone.
LOCAL_DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$"
# ISO-8601 instant: as above with a T, then Z or a numeric offset.
ISO_INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
# Largest |seconds| whose microseconds still fit a 64-bit timestamp.
_MAX_EPOCH_SECONDS = 9_223_372_036_854


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_local(c: Column | str, zone: str) -> Column:
    """Zoneless local date-time text, read as wall time in ``zone``, as an instant."""
    c = _col(c)
    return F.when(
        c.rlike(LOCAL_DATETIME_PATTERN), F.concat(c, F.lit(" " + zone)).try_cast("timestamp")
    )


def parse_utc(c: Column | str) -> Column:
    """Zoneless date-time text that is already UTC."""
    return parse_local(c, "UTC")


def parse_iso_instant(c: Column | str) -> Column:
    """ISO-8601 instant text with ``Z`` or a numeric offset; fractions kept."""
    c = _col(c)
    return F.when(c.rlike(ISO_INSTANT_PATTERN), c.try_cast("timestamp"))


def parse_epoch_seconds(c: Column | str) -> Column:
    """Whole seconds since 1970-01-01 UTC; values too large for a timestamp give NULL."""
    c = _col(c)
    return F.when(
        c.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), F.timestamp_seconds(c)
    )


def parse_epoch_millis(c: Column | str) -> Column:
    """Milliseconds since 1970-01-01 UTC."""
    c = _col(c)
    return F.when(
        c.between(-_MAX_EPOCH_SECONDS * 1000, _MAX_EPOCH_SECONDS * 1000),
        F.timestamp_millis(c),
    )


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 UTC as a double, microseconds kept."""
    return F.unix_micros(_col(ts)) / F.lit(float(MICROS_PER_SECOND))


def floor_seconds(ts: Column | str, width_seconds: int) -> Column:
    """The instant truncated to a multiple of ``width_seconds`` since the epoch (UTC)."""
    secs = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(F.floor(secs / F.lit(width_seconds)) * F.lit(width_seconds))


def utc_hour(ts: Column | str) -> Column:
    """The instant truncated to its UTC hour."""
    return floor_seconds(ts, SECONDS_PER_HOUR)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    days = F.floor(F.unix_seconds(_col(ts)) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def whole_seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in whole seconds, rounded down."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return F.floor(diff / F.lit(MICROS_PER_SECOND)).cast("bigint")


def micros_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in microseconds."""
    return F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
