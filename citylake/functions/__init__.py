"""Column-level helpers: date keys, calendar parts, distance, AQI, exact rounding, formats."""

from citylake.functions.aqi import aqi_from_pm25
from citylake.functions.dates import (
    calendar_parts,
    date_key,
    date_key_text,
    date_key_to_date,
    date_key_year,
)
from citylake.functions.formatting import dollars, miles, percent
from citylake.functions.geo import haversine_km
from citylake.functions.json import json_path_get, nested_get
from citylake.functions.numeric import (
    round_ratio_half_away,
    round_ratio_half_even,
    round_units_half_away,
    to_units,
    units_to_double,
)

__all__ = [
    "aqi_from_pm25",
    "calendar_parts",
    "date_key",
    "date_key_text",
    "date_key_to_date",
    "date_key_year",
    "dollars",
    "haversine_km",
    "json_path_get",
    "miles",
    "nested_get",
    "percent",
    "round_ratio_half_away",
    "round_ratio_half_even",
    "round_units_half_away",
    "to_units",
    "units_to_double",
]
