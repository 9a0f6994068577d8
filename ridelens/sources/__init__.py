"""Readers for trip files and the small dimension inputs."""

from ridelens.sources.dimensions import (
    clean_zone_lookup,
    holiday_calendar,
    read_holidays,
    read_search_interest,
    read_weather,
    read_zone_lookup,
    read_zone_shapes,
    search_interest,
    shapes_table,
    weather_daily,
)
from ridelens.sources.stored import (
    CUBE_SCHEMA,
    ZONE_SUMMARY_SCHEMA,
    load_cube,
    load_zone_summary,
    store_cube,
    store_zone_summary,
)
from ridelens.sources.tables import Tables
from ridelens.sources.trips import TRIP_COLUMNS, TRIP_SCHEMA, clean_trips, read_trip_files, scan_trip_zones, scan_trips

__all__ = [
    "CUBE_SCHEMA",
    "ZONE_SUMMARY_SCHEMA",
    "load_cube",
    "load_zone_summary",
    "store_cube",
    "store_zone_summary",
    "TRIP_COLUMNS",
    "TRIP_SCHEMA",
    "Tables",
    "clean_trips",
    "clean_zone_lookup",
    "holiday_calendar",
    "read_holidays",
    "read_search_interest",
    "read_trip_files",
    "read_weather",
    "read_zone_lookup",
    "read_zone_shapes",
    "scan_trip_zones",
    "scan_trips",
    "search_interest",
    "shapes_table",
    "weather_daily",
]
