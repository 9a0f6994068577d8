"""Load-quality reports and trip-level derived measures over raw trip rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens import constants as C
from ridelens.operators.prepare import attach_borough, copies_together, decode_providers, provider_of, wait_seconds
from ridelens.operators.quantiles import DEFAULT_ACCURACY, approx_quantiles, cap_column, exact_percentile

# Month of a trip file, from names ending in '_YYYY-MM.parquet'.
FILE_MONTH_PATTERN = r"_(\d{4}-\d{2})\.parquet$"


def file_load_report(raw_trips: DataFrame, mapping: Mapping[str, str] = C.PROVIDERS) -> DataFrame:
    """Per trip file: rows read, kept, lacking a request time, outside the file's month, counted.

    ``raw_trips`` keeps NaN; a NaN mile value is not counted, as in the cube.
    """
    lic = F.col("hvfhs_license_num")
    kept = lic.isin(*mapping) & lic.isNotNull()
    req = F.col("request_datetime")
    miles = F.col("trip_miles")
    file_month = F.regexp_extract("source_file", FILE_MONTH_PATTERN, 1)
    return raw_trips.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(kept).alias("kept_rows"),
        F.count_if(kept & req.isNull()).alias("null_request_rows"),
        F.count_if(kept & req.isNotNull() & (F.date_format(F.to_date(req), "yyyy-MM") != file_month)).alias("off_month_rows"),
        F.count_if(kept & req.isNotNull() & miles.isNotNull() & ~F.isnan(miles)).alias("cube_trips"),
    )


def late_row_report(trips: DataFrame, mapping: Mapping[str, str] = C.PROVIDERS) -> DataFrame:
    """Kept rows filed under a month other than their request month, per file and request month.

    ``months_off`` is the request month minus the file month (negative for
    late rows, which revise an earlier month of the stored cube when the file
    is applied). ``cube_trips`` counts those rows with miles, as the cube does.
    A file without a month in its name has no rows here.
    """
    kept = decode_providers(trips, mapping).filter(F.col("request_datetime").isNotNull())
    file_month = F.concat(F.regexp_extract("source_file", FILE_MONTH_PATTERN, 1), F.lit("-01")).try_cast("date")
    kept = kept.withColumns({"file_month": file_month, "request_month": F.trunc(F.to_date("request_datetime"), "month")})
    off = kept.filter(F.col("file_month") != F.col("request_month"))
    g = off.groupBy("source_file", "file_month", "request_month").agg(
        F.count(F.lit(1)).alias("rows"), F.count("trip_miles").alias("cube_trips")
    )
    months = (F.year("request_month") - F.year("file_month")) * 12 + F.month("request_month") - F.month("file_month")
    return g.withColumn("months_off", months.cast("int"))


def zone_hourly_wait(trips: DataFrame, mapping: Mapping[str, str] = C.PROVIDERS) -> DataFrame:
    """Average pickup wait per pickup zone, weekday (Monday 0), request hour and provider.

    Trips need a request time, a pickup time and a pickup zone; a negative
    wait counts as 0. One row per cell with trips; at most zones x 168 x providers rows.
    """
    kept = decode_providers(trips, mapping).filter(
        F.col("request_datetime").isNotNull() & F.col("pickup_datetime").isNotNull() & F.col("PULocationID").isNotNull()
    )
    ts = F.col("request_datetime")
    g = kept.groupBy(
        "PULocationID", F.weekday(ts).alias("day_of_week"), F.hour(ts).alias("request_hour"), "provider"
    ).agg(F.count(F.lit(1)).alias("trips"), F.sum(wait_seconds()).alias("wait_sum"))
    return g.withColumn("avg_wait_min", F.col("wait_sum") / F.col("trips") / 60.0)


def driver_arrival_wait(arrivals: DataFrame, zones: DataFrame, mapping: Mapping[str, str] = C.PROVIDERS) -> DataFrame:
    """Wait split into dispatch (request to driver arrival) and boarding (arrival to pickup).

    Per borough label, provider and request hour, over trips with all three
    times; each part is floored at 0 and averaged as a ratio of sums, in minutes.
    """
    kept = decode_providers(arrivals, mapping).filter(
        F.col("request_datetime").isNotNull() & F.col("on_scene_datetime").isNotNull() & F.col("pickup_datetime").isNotNull()
    )
    kept = kept.withColumns(
        {
            "_dispatch": wait_seconds("request_datetime", "on_scene_datetime"),
            "_boarding": wait_seconds("on_scene_datetime", "pickup_datetime"),
            "request_hour": F.hour("request_datetime"),
        }
    )
    g = attach_borough(kept, zones).groupBy("Borough", "provider", "request_hour").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("_dispatch").alias("dispatch_sum"), F.sum("_boarding").alias("boarding_sum")
    )
    return g.withColumns(
        {
            "dispatch_min": F.col("dispatch_sum") / F.col("trips") / 60.0,
            "boarding_min": F.col("boarding_sum") / F.col("trips") / 60.0,
        }
    )


QUARANTINE_COLUMNS = (
    "hvfhs_license_num",
    "request_datetime",
    "pickup_datetime",
    "PULocationID",
    "trip_miles",
    "base_passenger_fare",
    "source_file",
)


def trip_quarantine(raw_trips: DataFrame, mapping: Mapping[str, str] = C.PROVIDERS) -> DataFrame:
    """Every raw trip row the cube drops or does not count, with the first reason that applies."""
    lic = F.col("hvfhs_license_num")
    miles = F.col("trip_miles")
    reason = (
        F.when(lic.isNull() | ~lic.isin(*mapping), F.lit("licence"))
        .when(F.col("request_datetime").isNull(), F.lit("no_request_time"))
        .when(miles.isNull() | F.isnan(miles), F.lit("no_miles"))
    )
    return raw_trips.select(*QUARANTINE_COLUMNS, reason.alias("reason")).filter(F.col("reason").isNotNull())


def duplicate_report(all_columns: DataFrame) -> DataFrame:
    """Per trip file: rows, distinct rows and extra copies of exactly repeated rows.

    Rows are compared on every column; NULL equals NULL and NaN equals NaN. One
    scan and one shuffle of whole rows.
    """
    groups = copies_together(all_columns).groupBy(*all_columns.columns).agg(F.count(F.lit(1)).alias("_copies"))
    counts = groups.groupBy("source_file").agg(
        F.sum("_copies").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return counts.withColumn("extra_copies", F.col("rows") - F.col("distinct_rows"))


def raw_fare_per_mile(trips: DataFrame, min_miles: float = 0.1) -> DataFrame:
    """Add ``raw`` = fare / miles for trips longer than ``min_miles`` with a fare, else NULL."""
    miles = F.col("trip_miles")
    fare = F.col("base_passenger_fare")
    return trips.withColumn("raw", F.when((miles > min_miles) & fare.isNotNull(), fare / miles))


def fare_per_mile_caps(trips: DataFrame, q: float = 0.99, by: str = "source_file", accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Exact per-file ``q`` percentile of fare per mile over kept trips: (by, n, cap)."""
    vals = raw_fare_per_mile(decode_providers(trips))
    return exact_percentile(vals, [by], "raw", q, accuracy)


def fare_per_mile_capped(trips: DataFrame, q: float = 0.99, by: str = "source_file", accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Per kept trip, fare per mile capped at its file's exact ``q`` percentile.

    ``trips`` has NaN read as NULL. Rows of files with no fare-per-mile value keep NULL.
    """
    kept = raw_fare_per_mile(decode_providers(trips))
    caps = fare_per_mile_caps(trips, q, by, accuracy).select(by, F.col("cap").alias("_cap"))
    # One row per trip file, so the cap table is broadcast to the trip scan.
    j = kept.join(F.broadcast(caps), by, "left")
    return j.select(
        "source_file",
        "hvfhs_license_num",
        "request_datetime",
        "PULocationID",
        "trip_miles",
        "base_passenger_fare",
        cap_column(F.col("raw"), F.col("_cap")).alias("fare_per_mile"),
    )


def fare_per_mile_cap_approx(trips: DataFrame, q: float = 0.99, by: str = "source_file", accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Approximate per-file ``q`` percentile of fare per mile, one sketch pass, no sort."""
    vals = raw_fare_per_mile(decode_providers(trips))
    s = approx_quantiles(vals, [by], "raw", [q], accuracy)
    return s.select(by, F.col("n").alias("n_values"), F.col("_q")[0].alias("cap"))


def fare_per_mile_by_borough(trips: DataFrame, zones: DataFrame, q: float = 0.99, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Mean capped fare per mile per borough label, provider and request month.

    Values are capped at their file's exact ``q`` percentile first, so one
    file's outliers do not move a month's figure. Trips need a request time.
    """
    capped = fare_per_mile_capped(trips, q, "source_file", accuracy).filter(F.col("request_datetime").isNotNull())
    capped = attach_borough(capped.withColumn("provider", provider_of(F.col("hvfhs_license_num"))), zones)
    g = capped.groupBy("Borough", "provider", F.trunc(F.to_date("request_datetime"), "month").alias("month")).agg(
        F.count("fare_per_mile").alias("n"), F.avg("fare_per_mile").alias("avg_fare_per_mile")
    )
    return g.filter(F.col("n") > 0)


def wait_time_quantiles(
    trips: DataFrame, zones: DataFrame, probs: tuple[float, float] = (0.5, 0.9), accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """Approximate median and 90th-percentile pickup wait per borough label and provider."""
    kept = decode_providers(trips).filter(
        F.col("request_datetime").isNotNull() & F.col("pickup_datetime").isNotNull()
    )
    kept = attach_borough(kept.withColumn("wait", wait_seconds()), zones)
    s = approx_quantiles(kept, ["Borough", "provider"], "wait", list(probs), accuracy)
    return s.select("Borough", "provider", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
