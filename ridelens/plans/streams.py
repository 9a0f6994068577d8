"""Scheduled runs of the streaming aggregates over a tables folder.

Each run reads the trip table as a stream, catches up with everything present
and returns the stored table. The checkpoint and table live in a fresh folder
per run unless a location is given; passing the same location again resumes
from its checkpoint.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from ridelens.sources.tables import TRIPS, Tables
from ridelens.storage import run_location
from ridelens.streaming.aggregates import stream_trip_cube, stream_zone_summary


def _stream_source(tables: Tables) -> str:
    # A file stream watches a folder or a glob; the glob also matches a trip
    # table stored as one file rather than a folder of part files.
    return tables.path(TRIPS) + "*"


def streaming_trip_cube(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """The hourly cube maintained by a streaming query over the trip table."""
    t = Tables(spark, tables_dir)
    loc = location or run_location(spark, "streaming_trip_cube")
    table = posixpath.join(loc, "table")
    stream_trip_cube(spark, _stream_source(t), t.zones(), table, posixpath.join(loc, "checkpoint"))
    return spark.read.parquet(table)


def streaming_zone_summary(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """The zone summary maintained by a streaming query over the trip table."""
    t = Tables(spark, tables_dir)
    loc = location or run_location(spark, "streaming_zone_summary")
    table = posixpath.join(loc, "table")
    stream_zone_summary(spark, _stream_source(t), t.zones(), table, posixpath.join(loc, "checkpoint"))
    return spark.read.parquet(table)
