"""Reports over a tables folder that holds only trips and the zone lookup."""

from __future__ import annotations

import os

from ridelens.plans import reports
from ridelens.plans.workspace import Workspace
from tests.conftest import tables


def test_absent_feeds_give_empty_reports(spark, scratch):
    folder = os.path.join(scratch, "tables")
    os.makedirs(folder)
    for name in ("fhvhv_trips", "taxi_zones"):
        os.symlink(os.path.join(tables("sf0.001"), f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    ws = Workspace(spark, folder)
    for name in ("daily_weather_rides", "temperature_effect", "temperature_trend_line", "rain_effect", "snow_impact",
                 "weekly_precipitation", "weekly_search_rides", "search_effect", "zone_share_map", "zone_volume_map"):
        assert getattr(reports, name)(spark, folder, ws).count() == 0, name
    # Without a calendar every day is ordinary, and no holiday is reported.
    assert reports.holiday_impact(spark, folder, ws).count() == 0
    assert reports.weekday_baseline(spark, folder, ws).count() == 7
    # Every reporting day lacks weather.
    period = ws.period().first()
    gaps = reports.weather_gaps(spark, folder, ws)
    assert gaps.count() == (period.max_date - period.min_date).days + 1
    assert gaps.filter("has_row").count() == 0
