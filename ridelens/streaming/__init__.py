"""Structured Streaming jobs that keep the cube and the zone summary current."""

from ridelens.streaming.aggregates import stream_trip_cube, stream_zone_summary, trip_stream

__all__ = ["stream_trip_cube", "stream_zone_summary", "trip_stream"]
