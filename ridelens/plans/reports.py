"""Runnable report jobs: each takes (spark, tables_dir) and returns a DataFrame.

Scopes, as the dashboard applies them:
    five boroughs, focus provider     operations reports
    five boroughs, both providers     market-share reports
    every borough label, focus        demand-driver reports (EWR and Unknown included)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens import constants as C
from ridelens.operators import breaks, demand, forecast, market, operations, smoothing, summaries, trend, weather_history
from ridelens.operators.cube import zone_daily_cube as zone_daily_cube_op
from ridelens.operators.period import period_row
from ridelens.plans.workspace import Workspace
from ridelens.storage import store_table, table_location

ALL = None  # every borough label


def _ws(spark: SparkSession, tables_dir: str, ws: Workspace | None) -> Workspace:
    """The given workspace (shared by a refresh run) or a new one over ``tables_dir``."""
    return ws if ws is not None else Workspace(spark, tables_dir)


# ---- reporting period -------------------------------------------------------


def reporting_period(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """First and last usable day and the two trailing seven-day windows."""
    return _ws(spark, tables_dir, ws).period()


# ---- operations: five boroughs, focus provider --------------------------------


def daily_metrics(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Daily focus rides, sums and per-trip averages in the five boroughs."""
    return operations.daily_metrics(_ws(spark, tables_dir, ws).scope()).select(
        "request_date",
        F.col("trips").cast("bigint").alias("trips"),
        "fare_sum",
        "wait_sum",
        "miles_sum",
        "avg_fare",
        "avg_wait_min",
        "avg_miles",
    )


def weekly_metrics(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Weekly focus rides and sums in the five boroughs, Monday weeks, with average fare."""
    w = operations.weekly_metrics(_ws(spark, tables_dir, ws).scope())
    return w.select("week", F.col("trips").cast("bigint").alias("trips"), "fare_sum", "wait_sum", "miles_sum", "avg_fare")


def kpi_change(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Rides, fare, wait and miles over the last seven days against the seven before."""
    ws = _ws(spark, tables_dir, ws)
    return operations.kpi_change(ws.scope(), ws.period())


def kpi_change_by_borough(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """kpi_change for each of the five boroughs."""
    ws = _ws(spark, tables_dir, ws)
    return operations.kpi_change_by_borough(ws.scope(), ws.period())


def demand_heatmap(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Average focus rides per weekday-hour cell in the five boroughs."""
    ws = _ws(spark, tables_dir, ws)
    return operations.demand_heatmap(ws.scope(), ws.period())


def demand_heatmap_by_borough(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """demand_heatmap for each of the five boroughs (840 rows)."""
    ws = _ws(spark, tables_dir, ws)
    return operations.demand_heatmap(ws.scope(), ws.period(), boroughs=C.BOROUGHS)


def weekday_comparison(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Focus rides per weekday, current against previous window."""
    ws = _ws(spark, tables_dir, ws)
    return operations.weekday_comparison(ws.scope(), ws.period())


def borough_change(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Per borough rides, fare and wait, current against previous window, ranked."""
    ws = _ws(spark, tables_dir, ws)
    return operations.borough_change(ws.scope(), ws.period())


def airport_rate_by_borough(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Focus airport trips as a percent of rides per borough, ascending."""
    return operations.airport_rate_by_borough(_ws(spark, tables_dir, ws).scope(C.BOROUGHS))


def shared_rate_by_borough(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Focus shared trips as a percent of rides per borough, ascending."""
    return operations.shared_rate_by_borough(_ws(spark, tables_dir, ws).scope(C.BOROUGHS))


def weekly_volume_trend(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Weekly focus rides with a four-week rolling mean, short final week dropped."""
    ws = _ws(spark, tables_dir, ws)
    return _volume_trend(ws.scope(), ws.period(), ()).select("week", "trips", "rolling4")


def _volume_trend(scope: DataFrame, period: DataFrame, by: tuple[str, ...]) -> DataFrame:
    w = operations.weekly_metrics(scope, by).select(*by, "week", F.col("trips").cast("bigint").alias("trips"))
    w = trend.drop_partial_week(w, period, by)
    return trend.rolling_mean(w, by=by)


def weekly_forecast(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Four-week straight-line forecast of weekly focus rides with a constant band."""
    ws = _ws(spark, tables_dir, ws)
    return trend.weekly_forecast(_volume_trend(ws.scope(), ws.period(), ()))


def rolling_volume_by_borough(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Weekly rides with a rolling mean per borough and provider series."""
    ws = _ws(spark, tables_dir, ws)
    by = ("Borough", "provider")
    return _volume_trend(ws.scope(provider=None), ws.period(), by).select(*by, "week", "trips", "rolling4")


def weekly_forecast_by_borough(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Four-week forecast per borough and provider series."""
    ws = _ws(spark, tables_dir, ws)
    by = ("Borough", "provider")
    return trend.weekly_forecast(_volume_trend(ws.scope(provider=None), ws.period(), by), by=by)


def trip_speed_by_hour(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Average trip speed per borough, provider, weekday and hour, five boroughs."""
    return operations.trip_speed_by_hour(_ws(spark, tables_dir, ws).scope(provider=None))


def tips_congestion_monthly(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Monthly tips and congestion surcharges per borough and provider, five boroughs."""
    return operations.tips_congestion_monthly(_ws(spark, tables_dir, ws).scope(provider=None))


def driver_pay_per_hour(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Monthly driver pay per trip and per trip hour per borough and provider, five boroughs."""
    return operations.driver_pay_per_hour(_ws(spark, tables_dir, ws).scope(provider=None))


def segment_wait_by_borough(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Average wait and fare per borough, provider and time-of-day segment, five boroughs."""
    return operations.segment_wait_by_borough(_ws(spark, tables_dir, ws).scope(provider=None))


def monthly_volume(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Focus rides per calendar month over every borough label."""
    return operations.monthly_volume(_ws(spark, tables_dir, ws).scope(boroughs=ALL))


def monthly_operations(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Monthly focus operating sums and ratios over every borough label."""
    return operations.monthly_operations(_ws(spark, tables_dir, ws).scope(boroughs=ALL))


def segment_mix(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Monthly focus rides per time-of-day segment and their share of the month."""
    return operations.segment_mix(_ws(spark, tables_dir, ws).scope(boroughs=ALL))


def daily_metrics_by_borough(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Daily rides and averages for every borough label and provider series."""
    d = operations.daily_metrics(_ws(spark, tables_dir, ws).cube(), by=("Borough", "provider"))
    return d.withColumn("trips", F.col("trips").cast("bigint"))


def zone_daily_cube(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Daily trips and measures per pickup zone and provider."""
    return zone_daily_cube_op(_ws(spark, tables_dir, ws).tables.trips())


# ---- market share: five boroughs, both providers -------------------------------


def provider_share(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Whole-period rides and percent share of the two providers."""
    return market.provider_share(_ws(spark, tables_dir, ws).scope(provider=None))


def share_change(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Focus share in the current window against the previous one, in points."""
    ws = _ws(spark, tables_dir, ws)
    return market.share_change(ws.scope(provider=None), ws.period())


def weekly_share(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Providers' rides per Monday week with the focus share."""
    return market.weekly_share(_ws(spark, tables_dir, ws).scope(provider=None))


def latest_weekly_share(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """The most recent week's focus share."""
    return market.latest_share(market.weekly_share(_ws(spark, tables_dir, ws).scope(provider=None)))


def borough_provider_share(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Each provider's percent of its borough's rides."""
    return market.borough_share(_ws(spark, tables_dir, ws).scope(provider=None))


def wait_gap(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Focus minus rival average wait per weekday-hour cell."""
    return market.wait_gap(_ws(spark, tables_dir, ws).scope(provider=None))


def fare_wait_by_borough(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Average fare and wait per borough and provider."""
    return market.fare_wait_by_borough(_ws(spark, tables_dir, ws).scope(provider=None))


def monthly_borough_share(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Focus percent of rides per month and borough."""
    return market.monthly_borough_share(_ws(spark, tables_dir, ws).scope(provider=None))


def trip_profile(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Distance, driver pay ratio and airport share per borough and provider."""
    return market.trip_profile(_ws(spark, tables_dir, ws).scope(provider=None))


def zone_share(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Providers' rides per pickup zone with the focus share."""
    return market.zone_share(_ws(spark, tables_dir, ws).zone_summary())


def zone_share_map(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """zone_share rows with their zone boundary geometry."""
    ws = _ws(spark, tables_dir, ws)
    return market.attach_zone_shapes(market.zone_share(ws.zone_summary()), ws.tables.shapes(), "PULocationID")


def zone_volume(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Focus rides per pickup zone in the five boroughs."""
    return market.zone_volume(_ws(spark, tables_dir, ws).zone_summary())


def zone_volume_map(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """zone_volume rows with their zone boundary geometry."""
    ws = _ws(spark, tables_dir, ws)
    return market.attach_zone_shapes(market.zone_volume(ws.zone_summary()), ws.tables.shapes(), "LocationID")


def top_zones_by_borough(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """The ten busiest pickup zones of each borough."""
    return market.top_zones(_ws(spark, tables_dir, ws).zone_summary())


def zone_weekly_share(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Focus share of trips per pickup zone and Monday week."""
    return market.zone_weekly_share(_ws(spark, tables_dir, ws).tables.trips())


def airport_trip_share_by_zone(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Airport-fee trips as a percent of rides per pickup zone and provider."""
    ws = _ws(spark, tables_dir, ws)
    return market.zone_airport_share(ws.tables.trips(), ws.tables.zones())


def borough_flows(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Monthly trips between pickup and drop-off boroughs per provider, with each flow's share of pickups."""
    ws = _ws(spark, tables_dir, ws)
    return market.borough_flows(ws.tables.trip_flows(), ws.tables.zones())


def dropoff_zone_volume(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Rides per drop-off zone and provider over the whole period, with zone names."""
    ws = _ws(spark, tables_dir, ws)
    return market.dropoff_zone_volume(ws.tables.trip_flows(), ws.tables.zones())


def congestion_trip_share(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Percent of trips charged a congestion surcharge per request month, pickup zone and provider."""
    return market.congestion_trip_share(_ws(spark, tables_dir, ws).tables.trips())


def zone_change(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Trips per pickup zone and provider, current against previous window."""
    ws = _ws(spark, tables_dir, ws)
    return market.zone_change(ws.tables.trips(), ws.period())


def share_breaks(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """When the focus share of a pickup zone's rides moved to a lasting new level, and by how much."""
    found = breaks.level_breaks(zone_weekly_share(spark, tables_dir, ws), "PULocationID", "focus_pct")
    return found.withColumnsRenamed({"mean": "mean_pct", "change": "change_pp"})


def unusual_zone_days(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Days on which a pickup zone had far more or fewer focus rides than its recent level and weekly rhythm foretold."""
    ws = _ws(spark, tables_dir, ws)
    return smoothing.unusual_days(market.zone_daily_rides(ws.tables.trip_flows()), ws.period(), "PULocationID")


# ---- demand drivers: every borough label, focus provider ------------------------


def _daily(ws: Workspace) -> DataFrame:
    return demand.daily_rides(ws.scope(boroughs=ALL))


def _rides_weather(ws: Workspace) -> DataFrame:
    return demand.daily_weather_rides(_daily(ws), ws.tables.weather(), ws.period())


def daily_weather_rides(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Daily focus rides with the day's weather and its classes."""
    return _rides_weather(_ws(spark, tables_dir, ws))


def weather_effect_history(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """The weather findings as they stood each time weather was saved."""
    ws = _ws(spark, tables_dir, ws)
    return weather_history.effect_history(_daily(ws), ws.tables.weather_responses(), ws.period())


def weather_gaps(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Reporting days whose weather is missing or incomplete."""
    ws = _ws(spark, tables_dir, ws)
    return demand.weather_gaps(ws.tables.weather(), ws.period())


def temperature_effect(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Daily rides against maximum temperature, with a verdict."""
    return demand.temperature_effect(_rides_weather(_ws(spark, tables_dir, ws)))


def temperature_trend_line(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """One hundred points on the temperature fit, for drawing."""
    return demand.trend_line(demand.temperature_effect(_rides_weather(_ws(spark, tables_dir, ws))))


def rain_effect(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Daily rides against precipitation, with the sign as verdict."""
    return demand.rain_effect(_rides_weather(_ws(spark, tables_dir, ws)))


def snow_impact(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Mean daily rides on snow days against other days."""
    return demand.snow_impact(_rides_weather(_ws(spark, tables_dir, ws)))


def weekly_precipitation(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Weekly total precipitation over the reporting span."""
    ws = _ws(spark, tables_dir, ws)
    return demand.weekly_precipitation(ws.tables.weather(), ws.period())


def weekday_baseline(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Median daily focus rides per weekday over non-holiday days."""
    ws = _ws(spark, tables_dir, ws)
    return demand.weekday_baseline(_daily(ws), ws.tables.holidays())


def holiday_impact(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Each holiday's rides against its weekday baseline."""
    ws = _ws(spark, tables_dir, ws)
    daily, holidays = _daily(ws), ws.tables.holidays()
    return demand.holiday_impact(daily, holidays, demand.weekday_baseline(daily, holidays))


def weekday_distribution(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Box-plot statistics of daily focus rides per weekday."""
    return demand.weekday_distribution(_daily(_ws(spark, tables_dir, ws)))


def weekly_search_rides(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Weekly focus rides matched with the weekly search index."""
    ws = _ws(spark, tables_dir, ws)
    return demand.weekly_search_rides(demand.weekly_rides(ws.scope(boroughs=ALL)), ws.tables.search())


def search_effect(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Weekly focus rides against the search index when enough weeks match."""
    ws = _ws(spark, tables_dir, ws)
    return demand.search_effect(demand.weekly_search_rides(demand.weekly_rides(ws.scope(boroughs=ALL)), ws.tables.search()))


def rolling_fares_and_routes(spark: SparkSession, tables_dir: str, ws: Workspace | None = None, out: str | None = None) -> DataFrame:
    """Median fare, high fare and routes over the four weeks that end on each date, per borough and provider.

    The daily summaries are stored first (at ``out``), and answer for any other run of days as well.
    """
    ws = _ws(spark, tables_dir, ws)
    daily = summaries.daily_summaries(ws.tables.route_fares(), ws.tables.zones())
    stored = store_table(daily, out or table_location(spark, tables_dir, "daily_summaries"))
    p = period_row(ws.period())
    found = summaries.rolling(stored).filter(F.col("date").between(F.date_add(p["min_date"], 27), p["max_date"]))
    return summaries.fares_and_routes(found)


def hourly_demand_forecast(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Focus rides forecast per borough and hour for the next seven days, and for the last seven as a test."""
    ws = _ws(spark, tables_dir, ws)
    return forecast.hourly_forecast(ws.cube(), ws.period(), ws.tables.weather(), ws.tables.holidays())


def demand_driver_model(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """What drives daily focus rides: weather, holidays and weekday, each with the others held equal."""
    ws = _ws(spark, tables_dir, ws)
    return demand.driver_model(_rides_weather(ws), ws.tables.holidays())


def forecast_backtest(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """How far the four-week forecasts were off in past weeks, per borough, provider and step."""
    ws = _ws(spark, tables_dir, ws)
    by = ("Borough", "provider")
    return trend.forecast_backtest(_volume_trend(ws.scope(C.BOROUGHS, None), ws.period(), by), by=by)


def borough_selection_report(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Headline figures for every choice of boroughs, or for the one that the workspace is set to."""
    ws = _ws(spark, tables_dir, ws)
    report = market.selection_report(ws.cube(), ws.period())
    if ws.boroughs is None:
        return report
    return report.filter(F.col("boroughs") == ", ".join(b for b in C.BOROUGHS if b in ws.boroughs))
