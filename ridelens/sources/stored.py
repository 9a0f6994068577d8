"""Typed readers for the stored aggregates (the cube and the zone summary)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CUBE_SCHEMA = T.StructType(
    [
        T.StructField("request_date", T.DateType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("request_hour", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("provider", T.StringType()),
        T.StructField("trip_count", T.LongType()),
        T.StructField("trip_miles_sum", T.DoubleType()),
        T.StructField("trip_time_sum", T.LongType()),
        T.StructField("wait_time_sum", T.DoubleType()),
        T.StructField("base_fare_sum", T.DoubleType()),
        T.StructField("driver_pay_sum", T.DoubleType()),
        T.StructField("tips_sum", T.DoubleType()),
        T.StructField("congestion_sum", T.DoubleType()),
        T.StructField("airport_trips", T.LongType()),
        T.StructField("shared_trips", T.LongType()),
    ]
)

ZONE_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("PULocationID", T.LongType()),
        T.StructField("provider", T.StringType()),
        T.StructField("trip_count", T.LongType()),
        T.StructField("LocationID", T.LongType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
    ]
)


def load_cube(spark: SparkSession, path: str) -> DataFrame:
    """The stored hourly cube with its declared types (request_date a DATE)."""
    return spark.read.schema(CUBE_SCHEMA).parquet(path)


def load_zone_summary(spark: SparkSession, path: str) -> DataFrame:
    """The stored zone summary with its declared types."""
    return spark.read.schema(ZONE_SUMMARY_SCHEMA).parquet(path)


def store_cube(cube: DataFrame, path: str) -> DataFrame:
    """Write the cube at ``path``, replacing the previous one, and read it back typed."""
    cube.select(*CUBE_SCHEMA.fieldNames()).write.mode("overwrite").parquet(path)
    return load_cube(cube.sparkSession, path)


def store_zone_summary(summary: DataFrame, path: str) -> DataFrame:
    """Write the zone summary at ``path``, replacing the previous one, and read it back typed."""
    summary.select(*ZONE_SUMMARY_SCHEMA.fieldNames()).write.mode("overwrite").parquet(path)
    return load_zone_summary(summary.sparkSession, path)
