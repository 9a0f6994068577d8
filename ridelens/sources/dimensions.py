"""Readers for the small dimension inputs: zones, shapes, weather, search interest, holidays.

Each input is small and fixed-size (it does not grow with trip volume), so the
operators join it by broadcast after checking its row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelens.functions.columns import nan_to_null, strip_ws

ZONE_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.LongType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

WEATHER_DAILY_SCHEMA = T.StructType(
    [
        T.StructField("time", T.ArrayType(T.StringType())),
        T.StructField("precipitation_sum", T.ArrayType(T.DoubleType())),
        T.StructField("temperature_2m_max", T.ArrayType(T.DoubleType())),
        T.StructField("snowfall_sum", T.ArrayType(T.DoubleType())),
    ]
)

WEATHER_RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("daily", WEATHER_DAILY_SCHEMA),
    ]
)

SEARCH_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("uber", T.IntegerType()),
        T.StructField("lyft", T.IntegerType()),
        T.StructField("isPartial", T.BooleanType()),
    ]
)

SHAPE_FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        # Kept as JSON text, so Polygon and MultiPolygon features share one column.
        T.StructField("geometry", T.StringType()),
    ]
)

HOLIDAY_SCHEMA = T.StructType([T.StructField("date", T.DateType()), T.StructField("name", T.StringType())])

_NA = "N/A"


def _is_text(path: str, *exts: str) -> bool:
    return path.lower().endswith(exts)


def clean_zone_lookup(raw: DataFrame) -> DataFrame:
    """Strip white space from Borough and read the literal 'N/A' as missing."""
    borough = strip_ws("Borough")
    return raw.select(
        F.col("LocationID").cast("bigint").alias("LocationID"),
        F.when(borough != _NA, borough).alias("Borough"),
        F.when(F.col("Zone") != _NA, F.col("Zone")).alias("Zone"),
        F.when(F.col("service_zone") != _NA, F.col("service_zone")).alias("service_zone"),
    )


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Zone lookup (LocationID, Borough, Zone, service_zone), cleaned.

    Reads the quoted CSV of the public feed or a Parquet copy of it.
    """
    if _is_text(path, ".csv"):
        raw = spark.read.csv(path, schema=ZONE_SCHEMA, header=True, quote='"')
    else:
        raw = spark.read.schema(ZONE_SCHEMA).parquet(path)
    return clean_zone_lookup(raw)


def shapes_table(features: DataFrame) -> DataFrame:
    """One row per zone feature: LocationID, geometry type and geometry JSON text."""
    return features.select(
        F.col("id").cast("bigint").alias("LocationID"),
        F.get_json_object("geometry", "$.type").alias("geometry_type"),
        F.col("geometry"),
    )


def read_zone_shapes(spark: SparkSession, path: str) -> DataFrame:
    """Zone boundaries as (LocationID, geometry_type, geometry).

    Accepts a GeoJSON FeatureCollection document or a table of features with
    ``id`` and ``geometry`` (JSON text) columns.
    """
    if _is_text(path, ".json", ".geojson"):
        doc_schema = T.StructType([T.StructField("features", T.ArrayType(SHAPE_FEATURE_SCHEMA))])
        doc = spark.read.schema(doc_schema).option("multiLine", True).json(path)
        features = doc.select(F.inline("features"))
    else:
        features = spark.read.parquet(path).select("id", "geometry")
    return shapes_table(features)


def weather_values(responses: DataFrame) -> DataFrame:
    """(fetched_at, date, v) of every date in every saved response; ``v`` holds precip_mm, temp_c and snow_cm.

    Element i of each list in ``daily`` belongs to ``time[i]``.
    """
    rows = responses.select(
        "fetched_at",
        F.inline(
            F.arrays_zip(
                F.col("daily.time").alias("time"),
                F.col("daily.precipitation_sum").alias("precipitation_sum"),
                F.col("daily.temperature_2m_max").alias("temperature_2m_max"),
                F.col("daily.snowfall_sum").alias("snowfall_sum"),
            )
        ),
    ).select(
        "fetched_at",
        F.to_date("time").alias("date"),
        F.struct(
            nan_to_null("precipitation_sum").alias("precip_mm"),
            nan_to_null("temperature_2m_max").alias("temp_c"),
            nan_to_null("snowfall_sum").alias("snow_cm"),
        ).alias("v"),
    )
    return rows.filter(F.col("date").isNotNull())


def weather_daily(responses: DataFrame) -> DataFrame:
    """Flatten saved daily weather responses to one row per date.

    A date found in several responses takes all three values from the latest ``fetched_at``.
    """
    latest = weather_values(responses).groupBy("date").agg(F.max_by("v", "fetched_at").alias("v"))
    return latest.select("date", "v.precip_mm", "v.temp_c", "v.snow_cm")


def read_weather_responses(spark: SparkSession, path: str, json_lines: bool = False) -> DataFrame:
    """(fetched_at, daily) of the saved responses, from the sources that :func:`read_weather` takes."""
    if not _is_text(path, ".json"):
        return spark.read.parquet(path).select("fetched_at", "daily")
    reader = spark.read.schema(WEATHER_RESPONSE_SCHEMA)
    if not json_lines:
        reader = reader.option("multiLine", True)
    saved = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    return reader.json(path).select(F.coalesce("fetched_at", saved).alias("fetched_at"), "daily")


def read_weather(
    spark: SparkSession, path: str, json_lines: bool = False, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Daily weather (date, precip_mm, temp_c, snow_cm) from saved responses.

    Accepts a Parquet archive of responses, or saved JSON responses: one
    document per file (a file, folder or glob ending in .json), or one per
    line with ``json_lines``. A response without ``fetched_at`` is dated by
    its file's modification time. ``start`` and ``end`` ('YYYY-MM-DD',
    inclusive) limit the dates returned.
    """
    responses = read_weather_responses(spark, path, json_lines)
    days = weather_daily(responses)
    if start is not None:
        days = days.filter(F.col("date") >= F.to_date(F.lit(start)))
    if end is not None:
        days = days.filter(F.col("date") <= F.to_date(F.lit(end)))
    return days


def search_interest(export: DataFrame) -> DataFrame:
    """(week, uber, lyft) from a search-interest export; the partial flag is dropped."""
    return export.select(F.col("date").alias("week"), "uber", "lyft")


def read_search_interest(spark: SparkSession, path: str) -> DataFrame:
    """Weekly search interest, from a CSV export or a Parquet table."""
    if _is_text(path, ".csv"):
        export = spark.read.csv(path, schema=SEARCH_SCHEMA, header=True)
    else:
        export = spark.read.schema(SEARCH_SCHEMA).parquet(path)
    return search_interest(export)


def holiday_calendar(holidays: DataFrame) -> DataFrame:
    """Distinct (date, name) rows; names keep their text as given."""
    return holidays.select("date", "name").distinct()


def read_holidays(spark: SparkSession, path: str) -> DataFrame:
    """Holiday and event calendar from a CSV or Parquet table of (date, name)."""
    if _is_text(path, ".csv"):
        raw = spark.read.csv(path, schema=HOLIDAY_SCHEMA, header=True)
    else:
        raw = spark.read.schema(HOLIDAY_SCHEMA).parquet(path)
    return holiday_calendar(raw)
