"""Scheduled dashboard refresh and display labels.

``dashboard_refresh`` builds the cube and the zone summary once, stores them,
and recomputes every report from the stored copies, writing each report as
its own table. ``report_labels`` renders display text for report values with
Spark's formatting functions.
"""

from __future__ import annotations

import posixpath
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.operators import demand, market, operations
from ridelens.plans import reports
from ridelens.plans.loads import build_trip_cube, build_zone_summary
from ridelens.plans.workspace import Workspace
from ridelens.storage import run_location

# Reports recomputed by a refresh run, by output table name.
REFRESH_REPORTS = {
    "reporting_period": reports.reporting_period,
    "kpi_change": reports.kpi_change,
    "weekly_volume_trend": reports.weekly_volume_trend,
    "weekly_forecast": reports.weekly_forecast,
    "weekly_precipitation": reports.weekly_precipitation,
    "demand_heatmap": reports.demand_heatmap,
    "borough_change": reports.borough_change,
    "weekday_comparison": reports.weekday_comparison,
    "zone_volume_map": reports.zone_volume_map,
    "provider_share": reports.provider_share,
    "share_change": reports.share_change,
    "weekly_share": reports.weekly_share,
    "latest_weekly_share": reports.latest_weekly_share,
    "zone_share_map": reports.zone_share_map,
    "borough_provider_share": reports.borough_provider_share,
    "wait_gap": reports.wait_gap,
    "fare_wait_by_borough": reports.fare_wait_by_borough,
    "monthly_borough_share": reports.monthly_borough_share,
    "trip_profile": reports.trip_profile,
    "daily_weather_rides": reports.daily_weather_rides,
    "temperature_effect": reports.temperature_effect,
    "temperature_trend_line": reports.temperature_trend_line,
    "rain_effect": reports.rain_effect,
    "weekday_baseline": reports.weekday_baseline,
    "holiday_impact": reports.holiday_impact,
    "monthly_volume": reports.monthly_volume,
    "weekday_distribution": reports.weekday_distribution,
    "snow_impact": reports.snow_impact,
    "monthly_operations": reports.monthly_operations,
    "airport_rate_by_borough": reports.airport_rate_by_borough,
    "shared_rate_by_borough": reports.shared_rate_by_borough,
    "segment_mix": reports.segment_mix,
    "weekly_search_rides": reports.weekly_search_rides,
    "search_effect": reports.search_effect,
}


def dashboard_refresh(spark: SparkSession, tables_dir: str, out: str | None = None, parallelism: int = 8) -> DataFrame:
    """Rebuild the stored aggregates, every report and the display labels; return (report, rows, path) per table.

    The raw trips are reduced once (cube and zone summary); the reports then
    read only the stored aggregates. Report jobs are small and independent, so
    up to ``parallelism`` of them are submitted at once to keep the cluster busy.
    """
    out = out or run_location(spark, "dashboard_refresh")
    jobs = {**REFRESH_REPORTS, "report_labels": report_labels}
    cube = build_trip_cube(spark, tables_dir, posixpath.join(out, "trip_cube"))
    summary = build_zone_summary(spark, tables_dir, posixpath.join(out, "zone_summary"))
    ws = Workspace(spark, tables_dir, cube=cube, zone_summary=summary)
    # Build the shared period plan once, before the report threads start.
    ws.period()

    def write(name: str):
        path = posixpath.join(out, "reports", name)
        df = jobs[name](spark, tables_dir, ws)
        df.write.mode("overwrite").parquet(path)
        return name, path, df.schema

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        written = list(pool.map(write, jobs))
    parts = [
        spark.read.schema(schema)
        .parquet(path)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("report"), "rows", F.lit(path).alias("path"))
        for name, path, schema in written
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# ---- display labels -----------------------------------------------------------


def signed(x: Column, digits: int, suffix: str = "") -> Column:
    """'+1.2' style text with an explicit sign for values >= 0; NULL stays NULL."""
    body = F.format_string(f"%.{digits}f", x)
    return F.when(x.isNotNull(), F.concat(F.when(x >= 0, F.lit("+")).otherwise(F.lit("")), body, F.lit(suffix)))


def thousands(x: Column) -> Column:
    """Grouped thousands with no decimals, e.g. '12,345'."""
    return F.when(x.isNotNull(), F.format_number(x.cast("double"), 0))


def fixed(x: Column, digits: int, prefix: str = "", suffix: str = "") -> Column:
    return F.when(x.isNotNull(), F.concat(F.lit(prefix), F.format_string(f"%.{digits}f", x), F.lit(suffix)))


def _label_rows(df: DataFrame, report: str, item: Column, value: Column, label: Column) -> DataFrame:
    return df.select(
        F.lit(report).alias("report"),
        item.cast("string").alias("item"),
        value.cast("double").alias("value"),
        label.alias("label"),
    )


def report_labels(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Display text for report values: (report, item, value, label).

    Covers KPI values and their change labels, market shares and point
    changes, borough changes, rates, driver pay ratios, the reporting dates and
    one summary sentence per holiday.
    """
    ws = ws or Workspace(spark, tables_dir)
    period = ws.period()
    kpi = operations.kpi_change(ws.scope(), period)
    metric = F.col("metric")
    kpi_value = (
        F.when(metric == "rides", thousands(F.col("cur")))
        .when(metric == "avg_fare", fixed(F.col("cur"), 2, prefix="$"))
        .when(metric == "avg_wait_min", fixed(F.col("cur"), 1, suffix=" min"))
        .otherwise(fixed(F.col("cur"), 1, suffix=" mi"))
    )
    parts = [
        _label_rows(kpi, "kpi_value", metric, F.col("cur"), kpi_value),
        _label_rows(kpi, "kpi_change", metric, F.col("pct"), F.col("label")),
    ]
    share = market.provider_share(ws.scope(provider=None))
    parts.append(_label_rows(share, "provider_share", F.col("provider"), F.col("share"), fixed(F.col("share"), 1, suffix="%")))
    parts.append(_label_rows(share, "provider_rides", F.col("provider"), F.col("trips"), thousands(F.col("trips"))))
    change = market.share_change(ws.scope(provider=None), period)
    parts.append(
        _label_rows(change, "share_change", F.lit("focus"), F.col("focus_delta_pp"), signed(F.col("focus_delta_pp"), 2, " pp this week"))
    )
    parts.append(
        _label_rows(change, "share_change", F.lit("rival"), F.col("rival_delta_pp"), signed(F.col("rival_delta_pp"), 2, " pp this week"))
    )
    bc = operations.borough_change(ws.scope(), period)
    parts.append(
        _label_rows(bc, "borough_change", F.concat_ws(":", "metric", "Borough"), F.col("wow"), signed(F.col("wow"), 1, "%"))
    )
    for name, frame, col in (
        ("airport_rate", operations.airport_rate_by_borough(ws.scope()), "airport_pct"),
        ("shared_rate", operations.shared_rate_by_borough(ws.scope()), "shared_pct"),
    ):
        parts.append(_label_rows(frame, name, F.col("Borough"), F.col(col), fixed(F.col(col), 1, suffix="%")))
    ops = operations.monthly_operations(ws.scope(boroughs=None))
    parts.append(
        _label_rows(ops, "driver_ratio", F.col("month_str"), F.col("driver_ratio"), fixed(F.col("driver_ratio"), 0, suffix="%"))
    )
    dates = period.select(F.inline(F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).alias("d")) for c in period.columns])))
    parts.append(_label_rows(dates, "period", F.col("k"), F.lit(None), F.date_format("d", "MMM dd, yyyy")))
    daily = demand.daily_rides(ws.scope(boroughs=None))
    holidays = ws.tables.holidays()
    hi = demand.holiday_impact(daily, holidays, demand.weekday_baseline(daily, holidays))
    sentence = F.concat(
        F.col("name"),
        F.lit(" ("),
        F.col("dow"),
        F.lit("): "),
        thousands(F.col("actual")),
        F.lit(" rides, "),
        signed(F.col("pct"), 1, "%"),
        F.lit(" vs typical "),
        F.col("dow"),
    )
    parts.append(_label_rows(hi, "holiday", F.concat_ws(" ", F.col("date").cast("string"), F.col("name")), F.col("pct"), sentence))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
