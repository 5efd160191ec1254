"""Unit conversions for gauges.

Arithmetic is written in the order the conversions are defined, because
floating-point arithmetic is not associative. ``F.round`` rounds half away
from zero from the double's shortest decimal form (308 K gives 34.9 °C).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ABSOLUTE_ZERO_C = 273.15


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fahrenheit_to_celsius(c: Column | str, decimals: int = 1) -> Column:
    return F.round((_col(c) - F.lit(32)) * F.lit(5) / F.lit(9), decimals)


def kelvin_to_celsius(c: Column | str, decimals: int = 1) -> Column:
    return F.round(_col(c) - F.lit(ABSOLUTE_ZERO_C), decimals)


def fraction_to_percent(c: Column | str) -> Column:
    """A load fraction as percent, unrounded (0.29 gives 28.999999999999996)."""
    return _col(c) * F.lit(100)


def watts_to_kw(c: Column | str) -> Column:
    return _col(c) / F.lit(1000)


def nan_to_null(c: Column | str) -> Column:
    """NaN as NULL: Spark orders NaN above every number, so NaN > 90 would be true."""
    c = _col(c)
    return F.when(~F.isnan(c), c)
