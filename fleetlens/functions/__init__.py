"""Column functions: time parsing, units, payload access, regions, ordering, labels."""

from fleetlens.functions.labels import one_decimal
from fleetlens.functions.order import newest_first, newest_first_key
from fleetlens.functions.payload import number_field, parse_object, string_field
from fleetlens.functions.region import DEFAULT_RULES, region_of, with_region
from fleetlens.functions.time import (
    parse_epoch_millis,
    parse_epoch_seconds,
    parse_iso_instant,
    parse_local,
    parse_utc,
    utc_date,
    utc_hour,
)
from fleetlens.functions.units import (
    fahrenheit_to_celsius,
    fraction_to_percent,
    kelvin_to_celsius,
    nan_to_null,
    watts_to_kw,
)

__all__ = [
    "DEFAULT_RULES", "fahrenheit_to_celsius", "fraction_to_percent", "kelvin_to_celsius",
    "nan_to_null", "newest_first", "newest_first_key", "number_field", "one_decimal",
    "parse_epoch_millis", "parse_epoch_seconds", "parse_iso_instant", "parse_local",
    "parse_object", "parse_utc", "region_of", "string_field", "utc_date", "utc_hour",
    "watts_to_kw", "with_region",
]
