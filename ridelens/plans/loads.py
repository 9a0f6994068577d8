"""Batch load jobs: source readers, the two stored aggregates, audits and
load-quality reports. Each job takes (spark, tables_dir) and returns a DataFrame;
jobs that store a table take its location as an optional argument.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators import cube as cube_ops
from ridelens.operators import quality, rides
from ridelens.sources.stored import store_cube, store_zone_summary
from ridelens.sources.tables import Tables
from ridelens.storage import store_table, table_location

log = logging.getLogger(__name__)


# ---- sources ---------------------------------------------------------------


def trip_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip row with the declared types of the used columns; NaN read as NULL."""
    return Tables(spark, tables_dir).trips()


def zone_lookup_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone lookup with borough labels stripped and 'N/A' read as missing."""
    return Tables(spark, tables_dir).zones()


def weather_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per date from the saved weather responses (latest response wins)."""
    return Tables(spark, tables_dir).weather()


def search_interest_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly search-interest export as (week, uber, lyft)."""
    return Tables(spark, tables_dir).search()


def holiday_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holiday and event calendar as distinct (date, name) rows."""
    return Tables(spark, tables_dir).holidays()


def zone_shapes_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone boundaries as (LocationID, geometry_type, geometry JSON text)."""
    return Tables(spark, tables_dir).shapes()


# ---- stored aggregates -------------------------------------------------------


def _report(name: str, audit: DataFrame) -> None:
    row = audit.first()
    log.info("%s: %s", name, row.asDict() if row else {})


def build_trip_cube(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Reduce all raw trips to the hourly cube, store it (replacing the previous one) and audit it.

    The audit (provider totals and request date range) is logged and stored
    next to the cube as ``<out>_audit``.
    """
    t = Tables(spark, tables_dir)
    out = out or table_location(spark, tables_dir, "trip_cube")
    cube = store_cube(cube_ops.trip_cube(t.trips(), t.zones()), out)
    audit = store_table(cube_ops.cube_totals(cube), out.rstrip("/") + "_audit")
    _report("trip cube", audit)
    return cube


def build_zone_summary(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Count tracked trips per pickup zone from a two-column scan, name the zones and store the summary."""
    t = Tables(spark, tables_dir)
    out = out or table_location(spark, tables_dir, "zone_summary")
    summary = store_zone_summary(cube_ops.zone_summary(t.trip_zones(), t.zones()), out)
    audit = store_table(cube_ops.zone_totals(summary), out.rstrip("/") + "_audit")
    _report("zone summary", audit)
    return summary


def cube_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider totals and the first and last request date of the cube."""
    t = Tables(spark, tables_dir)
    return cube_ops.cube_totals(cube_ops.trip_cube(t.trips(), t.zones()))


def zone_summary_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider totals and the exact number of distinct pickup zones of the zone summary."""
    t = Tables(spark, tables_dir)
    return cube_ops.zone_totals(cube_ops.zone_summary(t.trip_zones(), t.zones()))


# ---- load quality ------------------------------------------------------------


def file_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trip file: rows read, kept, without request time, off-month and counted."""
    return quality.file_load_report(Tables(spark, tables_dir).raw_trips())


def trip_quarantine(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Store every trip row the cube leaves out or does not count, with its reason."""
    out = out or table_location(spark, tables_dir, "trip_quarantine")
    return store_table(quality.trip_quarantine(Tables(spark, tables_dir).raw_trips()), out)


def duplicate_trip_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trip file: rows that exactly repeat another row of the trip table."""
    # Every stored column takes part in the comparison, not only the declared ones.
    return quality.duplicate_report(Tables(spark, tables_dir).stored_trips())


def fare_per_mile_capped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per kept trip, fare per mile capped at its file's exact 99th percentile."""
    return quality.fare_per_mile_capped(Tables(spark, tables_dir).trips())


def fare_per_mile_cap_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate per-file 99th percentile of fare per mile."""
    return quality.fare_per_mile_cap_approx(Tables(spark, tables_dir).trips())


def wait_time_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile wait per borough label and provider."""
    t = Tables(spark, tables_dir)
    return quality.wait_time_quantiles(t.trips(), t.zones())



def late_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept rows filed under another month than their request month, per file and request month."""
    return quality.late_row_report(Tables(spark, tables_dir).trips())


def zone_hourly_wait(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average pickup wait per pickup zone, weekday, hour and provider."""
    return quality.zone_hourly_wait(Tables(spark, tables_dir).trips())


def fare_per_mile_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean fare per mile, capped per file at the exact 99th percentile, per borough, provider and month."""
    t = Tables(spark, tables_dir)
    return quality.fare_per_mile_by_borough(t.trips(), t.zones())


def driver_arrival_wait(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wait split into dispatch and boarding minutes per borough label, provider and request hour."""
    t = Tables(spark, tables_dir)
    return quality.driver_arrival_wait(t.trip_arrivals(), t.zones())


def peak_rides_in_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's peak of simultaneous rides per pickup borough and provider, for sizing the fleet."""
    t = Tables(spark, tables_dir)
    return rides.peak_rides(t.rides(), t.zones())


def pooling_potential(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rides could have been paired with another on the same route at the same time."""
    t = Tables(spark, tables_dir)
    # Repeated rows are told by every stored column, not only the declared ones.
    return rides.pooling_potential(spark.read.parquet(t.path("fhvhv_trips")), t.zones())


def fare_surge_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far fares rise above the usual fare of their route, per borough, provider, weekday and hour."""
    t = Tables(spark, tables_dir)
    return rides.fare_surge(t.route_fares(), t.zones())
