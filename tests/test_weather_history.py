"""Past weather findings against the single reports over the responses saved until then."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ridelens.operators import demand
from ridelens.plans import reports
from ridelens.plans.workspace import Workspace
from ridelens.sources.dimensions import weather_daily
from tests.conftest import tables


def test_history_equals_reports_over_earlier_responses(spark):
    ws = Workspace(spark, tables("sf0.01"))
    history = {r.saved_at: r for r in reports.weather_effect_history(spark, "", ws).collect()}
    responses = ws.tables.weather_responses().cache()
    saves = sorted(r.fetched_at for r in responses.select("fetched_at").distinct().collect())
    assert sorted(history) == saves and sum(r.revised_dates for r in history.values()) > 0
    daily, period = demand.daily_rides(ws.scope(boroughs=None)), ws.period()

    def known(at):
        return {r.date: tuple(r) for r in weather_daily(responses.filter(F.col("fetched_at") <= F.lit(at))).collect()}

    for i in {0, len(saves) // 2, len(saves) - 1, max(range(len(saves)), key=lambda i: history[saves[i]].revised_dates)}:
        got, at = history[saves[i]], saves[i]
        joined = demand.daily_weather_rides(daily, weather_daily(responses.filter(F.col("fetched_at") <= F.lit(at))), period).cache()
        temperature, rain, snow = demand.temperature_effect(joined).first(), demand.rain_effect(joined).first(), demand.snow_impact(joined).first()
        assert got.days == temperature.n
        assert (got.temp_slope, got.temp_r2, got.rain_slope) == pytest.approx((temperature.slope, temperature.r2, rain.slope))
        assert got.snow_impact_pct == (None if snow is None or snow.impact_pct is None else pytest.approx(snow.impact_pct))
        before = known(saves[i - 1]) if i else {}
        assert got.revised_dates == sum(now != before[d] for d, now in known(at).items() if d in before)
