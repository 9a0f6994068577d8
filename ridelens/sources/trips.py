"""Trip record scan.

Trip files are read with a declared schema rather than an inferred one, so a
file that lacks a column reads it as NULL, narrower integer columns widen to
``bigint``, and only the declared columns are decoded (column pruning happens
in the Parquet reader). NaN in a floating column is turned into NULL, since
Spark orders NaN above every number and ``NaN > 0`` would otherwise be true.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelens.functions.columns import nan_to_null

# The fifteen trip columns the jobs use, with their declared types, in source order.
TRIP_FIELDS = (
    ("hvfhs_license_num", T.StringType()),
    ("request_datetime", T.TimestampNTZType()),
    ("pickup_datetime", T.TimestampNTZType()),
    ("PULocationID", T.LongType()),
    ("trip_miles", T.DoubleType()),
    ("trip_time", T.LongType()),
    ("base_passenger_fare", T.DoubleType()),
    ("tolls", T.DoubleType()),
    ("bcf", T.DoubleType()),
    ("sales_tax", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("airport_fee", T.DoubleType()),
    ("tips", T.DoubleType()),
    ("driver_pay", T.DoubleType()),
    ("shared_match_flag", T.StringType()),
)
TRIP_COLUMNS = tuple(name for name, _ in TRIP_FIELDS)

# Declared read schema: the used columns plus the name of the file a row came in.
TRIP_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in TRIP_FIELDS]
    + [T.StructField("source_file", T.StringType(), True)]
)

# Columns of the zone job: licence and pickup zone only.
ZONE_SCAN_COLUMNS = ("hvfhs_license_num", "PULocationID")


def _paths(path: str | Sequence[str]) -> list[str]:
    return [path] if isinstance(path, str) else list(path)


def file_name(c: str = "_metadata.file_path"):
    """Base name of a file path column."""
    return F.substring_index(F.col(c), "/", -1)


def trip_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """Name and path of every Parquet file in ``folder``, in name order; only the folder is read."""
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(folder).select("path")
    return dict(sorted((r.path.rpartition("/")[2], r.path) for r in listed.collect()))


def missing_columns(spark: SparkSession, path: str) -> str:
    """The used trip columns that a file lacks, joined by commas; only the file's schema is read."""
    held = spark.read.parquet(path).columns
    return ",".join(c for c in TRIP_COLUMNS if c not in held)


def read_trip_files(spark: SparkSession, path: str | Sequence[str], name_from_path: bool = False) -> DataFrame:
    """Raw trip rows with the declared schema, values untouched (NaN kept).

    Files from the public feed carry no ``source_file`` column; with
    ``name_from_path`` the file's base name fills it. The fallback reads
    Spark's hidden file metadata, so it is off unless asked for.
    """
    raw = spark.read.schema(TRIP_SCHEMA).parquet(*_paths(path))
    if name_from_path:
        raw = raw.withColumn("source_file", F.coalesce(F.col("source_file"), file_name()))
    return raw


def clean_trips(raw: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every floating column of a trip frame."""
    return raw.select(
        *[
            nan_to_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
            for f in raw.schema.fields
        ]
    )


def scan_trips(spark: SparkSession, path: str | Sequence[str], name_from_path: bool = False) -> DataFrame:
    """All trip rows: the fifteen used columns and ``source_file``; NaN read as NULL.

    No row is filtered. Timestamps are wall-clock values (``timestamp_ntz``).
    """
    return clean_trips(read_trip_files(spark, path, name_from_path))


def scan_trip_zones(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Licence and pickup zone of every trip row: a two-column scan."""
    schema = T.StructType([TRIP_SCHEMA[c] for c in ZONE_SCAN_COLUMNS])
    return spark.read.schema(schema).parquet(*_paths(path))


def scan_trip_flows(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Licence, request time and pickup and drop-off zones of every trip row."""
    schema = T.StructType(
        [
            TRIP_SCHEMA["hvfhs_license_num"],
            TRIP_SCHEMA["request_datetime"],
            TRIP_SCHEMA["PULocationID"],
            T.StructField("DOLocationID", T.LongType(), True),
        ]
    )
    return spark.read.schema(schema).parquet(*_paths(path))


def scan_trip_arrivals(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Licence, pickup zone and the request, driver arrival and pickup times of every trip row."""
    schema = T.StructType(
        [
            TRIP_SCHEMA["hvfhs_license_num"],
            TRIP_SCHEMA["PULocationID"],
            TRIP_SCHEMA["request_datetime"],
            T.StructField("on_scene_datetime", T.TimestampNTZType(), True),
            TRIP_SCHEMA["pickup_datetime"],
        ]
    )
    return spark.read.schema(schema).parquet(*_paths(path))


def scan_rides(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Licence, pickup zone and pickup and drop-off times of every trip row."""
    schema = T.StructType(
        [
            TRIP_SCHEMA["hvfhs_license_num"],
            TRIP_SCHEMA["PULocationID"],
            TRIP_SCHEMA["pickup_datetime"],
            T.StructField("dropoff_datetime", T.TimestampNTZType(), True),
        ]
    )
    return spark.read.schema(schema).parquet(*_paths(path))


def scan_route_fares(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Licence, request time, pickup and drop-off zones and base fare of every trip row."""
    schema = T.StructType(
        [
            TRIP_SCHEMA["hvfhs_license_num"],
            TRIP_SCHEMA["request_datetime"],
            TRIP_SCHEMA["PULocationID"],
            T.StructField("DOLocationID", T.LongType(), True),
            TRIP_SCHEMA["base_passenger_fare"],
        ]
    )
    return spark.read.schema(schema).parquet(*_paths(path))
