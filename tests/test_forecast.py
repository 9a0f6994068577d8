"""The hourly forecast on a cube made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelens.operators.forecast import hourly_forecast

START, DAYS = dt.date(2025, 1, 6), 140
BOROUGHS = ("Bronx", "Queens")
WEATHER = "date date, precip_mm double, temp_c double, snow_cm double"


@pytest.fixture(scope="module")
def inputs(spark):
    """Rides that rise by the week, follow the hour and double on holidays; the last day is day DAYS - 1."""
    rng = np.random.default_rng(2)
    holidays = {30, 61, 95, DAYS - 3, DAYS + 2}
    rows = []
    for day in range(DAYS):
        for hour in range(24):
            for i, borough in enumerate(BOROUGHS):
                level = (2 + i) * (1 + day / 200) * (1 + hour % 12) * (2 if day in holidays else 1)
                rows.append((START + dt.timedelta(day), hour, borough, "Uber", int(rng.poisson(level))))
    cube = spark.createDataFrame(rows, "request_date date, request_hour int, Borough string, provider string, trip_count long")
    last = START + dt.timedelta(DAYS - 1)
    period = spark.createDataFrame([(START, last, last - dt.timedelta(6))], "min_date date, max_date date, cur_start date")
    calendar = spark.createDataFrame([(START + dt.timedelta(d), "Fair") for d in holidays], "date date, name string")
    return cube.cache(), period, spark.createDataFrame([], WEATHER), calendar


def forecast(cube, period, weather, calendar):
    found = hourly_forecast(cube, period, weather, calendar, boroughs=BOROUGHS).collect()
    return {(r.request_date, r.request_hour, r.Borough): r for r in found}


def test_forecast_beats_the_plain_mean_and_learns_holidays(inputs):
    got = forecast(*inputs)
    assert len(got) == 14 * 24 * 2
    test = [r for r in got.values() if r.window == "test"]
    assert len(test) == 7 * 24 * 2
    missed = lambda c: sum((getattr(r, c) - r.actual) ** 2 for r in test)
    assert missed("forecast") < 0.7 * missed("typical")
    fair = START + dt.timedelta(DAYS + 2)
    assert sum(r.forecast for r in got.values() if r.request_date == fair) > 1.5 * sum(r.typical for r in got.values() if r.request_date == fair)
    actual = {(r.request_date, r.request_hour, r.Borough): r.trip_count for r in inputs[0].collect()}
    for (date, hour, borough), r in got.items():
        first = START + dt.timedelta(DAYS - 7 if r.window == "test" else DAYS)
        weeks = [date - dt.timedelta(7 * k) for k in range(1, 6)]
        assert r.typical == sum(actual[d, hour, borough] for d in [d for d in weeks if d < first][:4]) / 4
        assert r.actual == (actual[date, hour, borough] if r.window == "test" else None)


def test_later_trips_change_no_forecast(inputs):
    cube, *rest = inputs
    first = START + dt.timedelta(DAYS - 7)
    changed = cube.withColumn("trip_count", F.when(F.col("request_date") >= F.lit(first), F.col("trip_count") * 5 + 3).otherwise(F.col("trip_count")))
    old, new = forecast(*inputs), forecast(changed, *rest)
    for key, r in old.items():
        if r.window == "test":
            assert (r.forecast, r.typical) == (new[key].forecast, new[key].typical)


def test_short_history(inputs):
    """With a fortnight of trips there is nothing to learn from, but still a forecast."""
    cube, period, *rest = inputs
    start = START + dt.timedelta(DAYS - 14)
    got = forecast(cube.filter(F.col("request_date") >= F.lit(start)), period.withColumn("min_date", F.lit(start)), *rest)
    assert len(got) == 14 * 24 * 2 and all(r.forecast >= 0 and np.isfinite(r.forecast) for r in got.values())
