"""The hourly trip cube and the zone summary: the two stored aggregates.

Both are plain ``GROUP BY`` reductions of raw trips. Spark runs them as a
partial aggregate inside the scan stage followed by one shuffle of partial
states, so a hot key (one pickup zone or one day holding a large share of all
rows) is combined map-side before it crosses the network.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens import constants as C
from ridelens.operators.prepare import attach_borough, decode_providers, kept_trips, wait_seconds


def _zsum(c: str | Column, zero=0) -> Column:
    """Sum that skips NULL and is 0 when every value is NULL."""
    return F.coalesce(F.sum(c), F.lit(zero))


def cube_aggs() -> list[Column]:
    """The ten additive cube measures over prepared trip rows."""
    return [
        F.count("trip_miles").alias("trip_count"),
        _zsum("trip_miles", 0.0).alias("trip_miles_sum"),
        _zsum("trip_time", 0).cast("bigint").alias("trip_time_sum"),
        _zsum("wait_time_sec", 0.0).alias("wait_time_sum"),
        _zsum("base_passenger_fare", 0.0).alias("base_fare_sum"),
        _zsum("driver_pay", 0.0).alias("driver_pay_sum"),
        _zsum("tips", 0.0).alias("tips_sum"),
        _zsum("congestion_surcharge", 0.0).alias("congestion_sum"),
        F.sum("is_airport").cast("bigint").alias("airport_trips"),
        F.sum("is_shared").cast("bigint").alias("shared_trips"),
    ]


def trip_cube(
    trips: DataFrame, zones: DataFrame, mapping: Mapping[str, str] = C.PROVIDERS, by: Sequence[str] = ()
) -> DataFrame:
    """Reduce trip rows (NaN already NULL) to the hourly cube.

    Keys: request_date, Borough, request_hour, day_of_week, provider, after any
    extra leading keys ``by`` (such as source_file for per-file partials). Rows
    with no request time are dropped; ``trip_count`` counts non-null miles.
    """
    prepared = attach_borough(kept_trips(trips, mapping), zones)
    return prepared.groupBy(*by, *C.CUBE_KEYS).agg(*cube_aggs())


def merge_partials(parts: Sequence[DataFrame] | DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union partial aggregates (skipping none) and add every other column per key.

    Measures keep their types; the union is by column name.
    """
    frames = [parts] if isinstance(parts, DataFrame) else list(parts)
    if not frames:
        raise ValueError("no partial aggregates to merge")
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    measures = [c for c in union.columns if c not in keys]
    return union.groupBy(*keys).agg(*[F.sum(m).cast(union.schema[m].dataType).alias(m) for m in measures])


def merge_cubes(cubes: DataFrame) -> DataFrame:
    """Collapse a union of partial cubes to one row per key by adding measures."""
    return merge_partials(cubes.select(*C.CUBE_KEYS, *C.CUBE_MEASURES), C.CUBE_KEYS)


def cube_totals(cube: DataFrame, focus: str = C.FOCUS, rival: str = C.RIVAL) -> DataFrame:
    """One-row load audit: focus and rival trip totals and the request date range."""
    p = F.col("provider")
    return cube.agg(
        _zsum(F.when(p == focus, F.col("trip_count")), 0).cast("bigint").alias("focus_trips"),
        _zsum(F.when(p == rival, F.col("trip_count")), 0).cast("bigint").alias("rival_trips"),
        F.min("request_date").alias("min_date"),
        F.max("request_date").alias("max_date"),
    )


def zone_counts(trip_zones: DataFrame, mapping: Mapping[str, str] = C.PROVIDERS, by: Sequence[str] = ()) -> DataFrame:
    """Rows per (PULocationID, provider), after extra keys ``by``, over tracked trips with a pickup zone."""
    kept = decode_providers(trip_zones.select(*by, "hvfhs_license_num", "PULocationID"), mapping)
    kept = kept.filter(F.col("PULocationID").isNotNull())
    return kept.groupBy(*by, *C.ZONE_KEYS).agg(F.count(F.lit(1)).alias("trip_count"))


def name_zones(counts: DataFrame, zones: DataFrame) -> DataFrame:
    """Attach LocationID, Borough and Zone to zone counts; missing names become 'Unknown'.

    The join runs above the aggregate, so only one row per zone and provider meets the lookup.
    """
    dim = zones.select(F.col("LocationID"), F.col("Borough").alias("_borough"), F.col("Zone").alias("_zone"))
    joined = counts.join(dim, counts["PULocationID"] == dim["LocationID"], "left")
    keys = (*C.ZONE_KEYS, "trip_count")
    extra = [c for c in counts.columns if c not in keys and c != "LocationID"]
    leading = [c for c in extra if counts.columns.index(c) < counts.columns.index("PULocationID")]
    trailing = [c for c in extra if c not in leading]
    return joined.select(
        *leading,
        "PULocationID",
        "provider",
        F.col("trip_count").cast("bigint").alias("trip_count"),
        "LocationID",
        F.coalesce("_borough", F.lit(C.UNKNOWN)).alias("Borough"),
        F.coalesce("_zone", F.lit(C.UNKNOWN)).alias("Zone"),
        *trailing,
    )


def zone_summary(trip_zones: DataFrame, zones: DataFrame, mapping: Mapping[str, str] = C.PROVIDERS) -> DataFrame:
    """Per pickup zone and provider trip counts with zone names."""
    return name_zones(zone_counts(trip_zones, mapping), zones)


def zone_totals(summary: DataFrame, focus: str = C.FOCUS, rival: str = C.RIVAL) -> DataFrame:
    """One-row audit of the zone summary: provider totals and distinct pickup zones."""
    p = F.col("provider")
    return summary.agg(
        _zsum(F.when(p == focus, F.col("trip_count")), 0).cast("bigint").alias("focus_trips"),
        _zsum(F.when(p == rival, F.col("trip_count")), 0).cast("bigint").alias("rival_trips"),
        F.count_distinct("PULocationID").alias("zones"),
    )


def zone_daily_cube(trips: DataFrame, mapping: Mapping[str, str] = C.PROVIDERS) -> DataFrame:
    """Daily trips and measures per pickup zone and provider (ids absent from the lookup stay)."""
    kept = decode_providers(trips, mapping).filter(
        F.col("request_datetime").isNotNull() & F.col("PULocationID").isNotNull()
    )
    kept = kept.withColumns({"request_date": F.to_date("request_datetime"), "wait": wait_seconds()})
    return kept.groupBy("request_date", "PULocationID", "provider").agg(
        F.count(F.lit(1)).alias("trips"),
        _zsum("base_passenger_fare", 0.0).alias("fare_sum"),
        _zsum("trip_miles", 0.0).alias("miles_sum"),
        _zsum("wait", 0.0).alias("wait_sum"),
        F.count_if(F.col("airport_fee") > 0).alias("airport_trips"),
    )
