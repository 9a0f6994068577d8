"""Trip-level preparation: provider decode, calendar fields, wait, flags, borough."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens import constants as C


def provider_of(licence: Column, mapping: Mapping[str, str] = C.PROVIDERS) -> Column:
    """Provider name for an exactly matching licence code, else NULL."""
    out = None
    for code, name in mapping.items():
        out = (F.when(licence == code, F.lit(name))) if out is None else out.when(licence == code, F.lit(name))
    return out


def decode_providers(trips: DataFrame, mapping: Mapping[str, str] = C.PROVIDERS) -> DataFrame:
    """Keep rows whose licence is exactly one of ``mapping`` and name the provider.

    The membership filter is pushed to the Parquet scan.
    """
    lic = F.col("hvfhs_license_num")
    return trips.filter(lic.isin(*mapping)).withColumn("provider", provider_of(lic, mapping))


def wait_seconds(request: str = "request_datetime", pickup: str = "pickup_datetime") -> Column:
    """Pickup minus request in seconds, floored at 0; NULL when either is NULL.

    The difference of two wall-clock timestamps is a day-time interval, taken
    as seconds with microseconds; no time zone is involved, so a wait across a
    clock change is wall-clock time.
    """
    d = (F.col(pickup) - F.col(request)).cast("interval second").cast("decimal(20,6)").cast("double")
    return F.when(d < 0, F.lit(0.0)).otherwise(d)


def request_calendar(trips: DataFrame) -> DataFrame:
    """Wall-clock request date, hour and weekday (Monday 0)."""
    ts = F.col("request_datetime")
    return trips.withColumns(
        {
            "request_date": F.to_date(ts),
            "request_hour": F.hour(ts),
            "day_of_week": F.weekday(ts),
        }
    )


def trip_measures(trips: DataFrame) -> DataFrame:
    """Add ``wait_time_sec``, ``is_airport`` (fee > 0) and ``is_shared`` (flag exactly 'Y')."""
    return trips.withColumns(
        {
            "wait_time_sec": wait_seconds(),
            "is_airport": F.when(F.col("airport_fee") > 0, 1).otherwise(0),
            "is_shared": F.when(F.col("shared_match_flag") == "Y", 1).otherwise(0),
        }
    )


def attach_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Left-join the pickup zone's borough; unmatched or missing boroughs become 'Unknown'.

    The zone lookup is a fixed-size dimension; the optimizer broadcasts it by its size.
    """
    dim = zones.select(F.col("LocationID").alias("_zone_id"), F.col("Borough").alias("_borough"))
    joined = trips.join(dim, trips["PULocationID"] == dim["_zone_id"], "left")
    return joined.withColumn("Borough", F.coalesce(F.col("_borough"), F.lit(C.UNKNOWN))).drop("_zone_id", "_borough")


def kept_trips(trips: DataFrame, mapping: Mapping[str, str] = C.PROVIDERS) -> DataFrame:
    """Tracked-provider trips with a request time, calendar fields and measures."""
    kept = decode_providers(trips, mapping).filter(F.col("request_datetime").isNotNull())
    return trip_measures(request_calendar(kept))


def copies_together(rows: DataFrame) -> DataFrame:
    """``rows`` dealt out by all their columns, so that copies lie in one task before they are grouped.

    Grouping whole rows where they are read would hold almost all rows of a task in memory, however few are copies.
    """
    return rows.repartition(*rows.columns)
