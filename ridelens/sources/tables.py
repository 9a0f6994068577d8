"""Named inputs inside one tables folder.

A tables folder holds one Parquet dataset per input, named as below. The
loader only builds lazy DataFrames; nothing is read until an action runs.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelens.sources import dimensions, trips

TRIPS = "fhvhv_trips"
ZONES = "taxi_zones"
SHAPES = "zone_shapes"
WEATHER = "weather_archive"
SEARCH = "search_trends"
HOLIDAYS = "holiday_dates"


# Output schemas of the optional feeds, used when a feed is absent.
WEATHER_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("precip_mm", T.DoubleType()),
        T.StructField("temp_c", T.DoubleType()),
        T.StructField("snow_cm", T.DoubleType()),
    ]
)
SEARCH_TABLE_SCHEMA = T.StructType(
    [T.StructField("week", T.DateType()), T.StructField("uber", T.IntegerType()), T.StructField("lyft", T.IntegerType())]
)
HOLIDAY_TABLE_SCHEMA = T.StructType([T.StructField("date", T.DateType()), T.StructField("name", T.StringType())])
SHAPES_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.LongType()),
        T.StructField("geometry_type", T.StringType()),
        T.StructField("geometry", T.StringType()),
    ]
)


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty DataFrame with ``schema``, built on the JVM side."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def _optional(spark: SparkSession, read: Callable[[], DataFrame], schema: T.StructType) -> DataFrame:
    """The feed read by ``read``, or an empty typed table when it is not there."""
    try:
        return read()
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e):
            return empty_frame(spark, schema)
        raise


@dataclass(frozen=True)
class Tables:
    """Lazy readers for the inputs stored under ``root`` (a local or cluster path)."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def _unnamed(self) -> bool:
        """Whether the trip files lack the name column, as published monthly files do; their own names then fill it."""
        return "source_file" not in self.spark.read.parquet(self.path(TRIPS)).columns

    def trip_files(self) -> dict[str, str] | None:
        """Name and path of every published trip file, or None if the trips are one table with a name column."""
        return trips.trip_files(self.spark, self.path(TRIPS)) if self._unnamed() else None

    def stored_trips(self) -> DataFrame:
        """Trip rows with every stored column, and the name of their file."""
        if not self._unnamed():
            return self.spark.read.parquet(self.path(TRIPS))
        published = self.spark.read.option("mergeSchema", True).parquet(self.path(TRIPS))
        return published.withColumn("source_file", trips.file_name())

    def raw_trips(self) -> DataFrame:
        """Trip rows as stored, NaN kept."""
        return trips.read_trip_files(self.spark, self.path(TRIPS), self._unnamed())

    def trips(self) -> DataFrame:
        """Trip rows with NaN read as NULL."""
        return trips.scan_trips(self.spark, self.path(TRIPS), self._unnamed())

    def trip_zones(self) -> DataFrame:
        """Licence and pickup zone of every trip row."""
        return trips.scan_trip_zones(self.spark, self.path(TRIPS))

    def trip_flows(self) -> DataFrame:
        """Licence, request time and pickup and drop-off zones of every trip row."""
        return trips.scan_trip_flows(self.spark, self.path(TRIPS))

    def trip_arrivals(self) -> DataFrame:
        """Licence, pickup zone and request, arrival and pickup times of every trip row."""
        return trips.scan_trip_arrivals(self.spark, self.path(TRIPS))

    def rides(self) -> DataFrame:
        """Licence, pickup zone and pickup and drop-off times of every trip row."""
        return trips.scan_rides(self.spark, self.path(TRIPS))

    def route_fares(self) -> DataFrame:
        """Licence, request time, both zones and base fare of every trip row."""
        return trips.scan_route_fares(self.spark, self.path(TRIPS))

    def zones(self) -> DataFrame:
        return dimensions.read_zone_lookup(self.spark, self.path(ZONES))

    # The feeds below are optional: an absent feed reads as an empty typed
    # table, so the reports built on it return no rows instead of failing.

    def shapes(self) -> DataFrame:
        return _optional(self.spark, lambda: dimensions.read_zone_shapes(self.spark, self.path(SHAPES)), SHAPES_TABLE_SCHEMA)

    def weather(self) -> DataFrame:
        return _optional(self.spark, lambda: dimensions.read_weather(self.spark, self.path(WEATHER)), WEATHER_TABLE_SCHEMA)

    def weather_responses(self) -> DataFrame:
        """The saved weather responses themselves, for their history."""
        schema = T.StructType([T.StructField("fetched_at", T.TimestampNTZType()), dimensions.WEATHER_RESPONSE_SCHEMA["daily"]])
        return _optional(self.spark, lambda: dimensions.read_weather_responses(self.spark, self.path(WEATHER)), schema)

    def search(self) -> DataFrame:
        return _optional(
            self.spark, lambda: dimensions.read_search_interest(self.spark, self.path(SEARCH)), SEARCH_TABLE_SCHEMA
        )

    def holidays(self) -> DataFrame:
        return _optional(self.spark, lambda: dimensions.read_holidays(self.spark, self.path(HOLIDAYS)), HOLIDAY_TABLE_SCHEMA)
