"""Reports over single rides and borough choices, against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from ridelens import constants as C
from ridelens.__main__ import main
from ridelens.operators import demand, rides, trend
from ridelens.plans import loads, reports
from ridelens.plans.workspace import Workspace
from ridelens.sources.tables import Tables
from tests.conftest import tables

FOLDERS = ("sf0.001", "odd")
TS = dt.datetime


@pytest.fixture(scope="module")
def cube_ws(spark):
    ws = Workspace(spark, tables("sf0.01"))
    ws.cube()
    return ws


def _rows(spark, folder):
    """All trip rows of tracked providers, and the borough of each zone."""
    t = Tables(spark, tables(folder))
    boroughs = {r.LocationID: r.Borough for r in t.zones().collect()}
    raw = spark.read.parquet(t.path("fhvhv_trips")).filter("hvfhs_license_num in ('HV0003', 'HV0005')")
    return raw.collect(), lambda zone: boroughs.get(zone) or C.UNKNOWN


@pytest.mark.parametrize("folder", FOLDERS)
def test_peak_rides(spark, folder):
    rows, borough = _rows(spark, folder)
    parts = defaultdict(list)
    for r in rows:
        start, end = r.pickup_datetime, r.dropoff_datetime
        while start and end and start < end:
            midnight = TS.combine(start.date() + dt.timedelta(days=1), dt.time())
            parts[start.date(), borough(r.PULocationID), C.PROVIDERS[r.hvfhs_license_num]].append((start, min(end, midnight)))
            start = midnight
    got = {(r.date, r.Borough, r.provider): r for r in loads.peak_rides_in_progress(spark, tables(folder)).collect()}
    assert got.keys() == parts.keys()
    for key, spans in parts.items():
        counts = {s: sum(a <= s < b for a, b in spans) for s, _ in spans}
        peak = max(counts.values())
        assert (got[key].peak, got[key].peak_at) == (peak, min(s for s, n in counts.items() if n == peak))
        assert got[key].ride_hours == pytest.approx(sum((b - a).total_seconds() for a, b in spans) / 3600)


def _most_pairs(times, reach=dt.timedelta(minutes=5)):
    """Pair each ride with the next one when it is near enough."""
    pairs, waiting = 0, None
    for t in sorted(times):
        if waiting is not None and t - waiting <= reach:
            pairs, waiting = pairs + 1, None
        else:
            waiting = t
    return pairs


@pytest.mark.parametrize("folder", FOLDERS)
def test_pooling_potential(spark, folder):
    rows, borough = _rows(spark, folder)
    routes = defaultdict(list)
    seen = {repr(r): r for r in rows if None not in (r.request_datetime, r.PULocationID, r.DOLocationID)}
    want = defaultdict(lambda: [0, 0, 0])
    for r in seen.values():
        key = borough(r.PULocationID), C.PROVIDERS[r.hvfhs_license_num]
        routes[key, r.PULocationID, r.DOLocationID].append(r.request_datetime)
        want[key][0] += 1
        want[key][1] += r.shared_match_flag == "Y"
    for (key, *_), times in routes.items():
        want[key][2] += _most_pairs(times)
    got = loads.pooling_potential(spark, tables(folder)).collect()
    assert {(r.Borough, r.provider): [r.rides, r.shared_rides, r.pairs] for r in got} == dict(want)


def test_pairs_across_hours(spark):
    """Made-up requests on one route: runs cross full hours and midnight, and equal times pair."""
    zones = spark.createDataFrame([(1, "Queens", "Z")], "LocationID long, Borough string, Zone string")
    schema = "id long, hvfhs_license_num string, request_datetime timestamp_ntz, PULocationID long, DOLocationID long, shared_match_flag string"
    rng = np.random.default_rng(5)
    for minutes, pairs in (([0, 4, 8, 20], 1), ([0, 4, 8, 12, 20], 2), ([58, 62, 66, 67], 2), ([7, 7, 7], 1), (rng.integers(0, 3000, 600), None)):
        times = [TS(2025, 5, 1, 22) + dt.timedelta(minutes=int(m)) for m in minutes]
        rows = [(i, "HV0003", t, 1, 2, None) for i, t in enumerate(times)]
        got = rides.pooling_potential(spark.createDataFrame(rows + rows[:1], schema), zones).first()
        assert (got.rides, got.pairs) == (len(times), _most_pairs(times) if pairs is None else pairs)


@pytest.mark.parametrize("folder", FOLDERS)
def test_fare_surge(spark, folder):
    rows, borough = _rows(spark, folder)
    routes = defaultdict(list)
    for r in rows:
        fare = r.base_passenger_fare
        if None not in (r.request_datetime, r.PULocationID, r.DOLocationID, fare) and np.isfinite(fare):
            routes[r.hvfhs_license_num, r.PULocationID, r.DOLocationID].append((fare, r.request_datetime))
    cells = defaultdict(list)
    for (licence, zone, _), trips in routes.items():
        usual = np.median([f for f, _ in trips])
        for fare, at in trips if usual > 0 else ():
            cells[borough(zone), C.PROVIDERS[licence], at.weekday(), at.hour].append(fare / usual)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in loads.fare_surge_profile(spark, tables(folder)).collect()}
    assert got.keys() == cells.keys()
    for key, ratios in cells.items():
        assert got[key] == pytest.approx((len(ratios), *np.quantile(ratios, [0.5, 0.9])))


def test_backtest_repeats_the_forecast(spark):
    """Made-up weeks, one of them missing: each past forecast equals the one made from the weeks up to then."""
    rng = np.random.default_rng(3)
    weeks = [(dt.date(2025, 1, 6) + dt.timedelta(weeks=i), int(v)) for i, v in enumerate(rng.integers(50, 90, 18)) if i != 14]
    trips, misses = dict(weeks), defaultdict(list)
    for i in range(11, len(weeks)):
        past = spark.createDataFrame(weeks[: i + 1], "week date, trips long")
        for f in trend.weekly_forecast(past).collect():
            if f.week in trips:
                y = trips[f.week]
                misses[f.step].append((abs(f.yhat - y), f.yhat - y, abs(weeks[i][1] - y), 100 * (f.lower - 1e-6 <= y <= f.upper + 1e-6)))
    got = trend.forecast_backtest(spark.createDataFrame(weeks, "week date, trips long")).collect()
    assert {r.step for r in got} == set(misses)
    for r in got:
        assert tuple(r)[1:] == pytest.approx((len(misses[r.step]), *np.mean(misses[r.step], axis=0)))


def test_backtest_needs_a_later_week(spark):
    weeks = [(dt.date(2025, 1, 6) + dt.timedelta(weeks=i), i) for i in range(12)]
    assert trend.forecast_backtest(spark.createDataFrame(weeks, "week date, trips long")).count() == 0


def test_driver_model_finds_known_effects(spark):
    """Made-up days whose rides follow a known rule exactly."""
    rng = np.random.default_rng(1)
    days, holidays = [], []
    for i in range(60):
        day, (temp, rain, snow) = dt.date(2025, 1, 6) + dt.timedelta(days=i), rng.integers(0, 9, 3).astype(float).tolist()
        if i % 13 == 0:
            holidays += [(day, "One"), (day, "Two")]
        days.append((day, day.strftime("%a"), int(100 + 2 * temp - 3 * rain + snow - 20 * (i % 13 == 0) + 7 * (day.weekday() == 5)), rain, temp, snow))
    schema = "request_date date, dow string, trips long, precip_mm double, temp_c double, snow_cm double"
    calendar = spark.createDataFrame(holidays, "date date, name string")
    got = {r.factor: r for r in demand.driver_model(spark.createDataFrame(days, schema), calendar).collect()}
    want = dict.fromkeys(("intercept", *demand.DRIVERS), 0) | {"intercept": 100, "temp_c": 2, "precip_mm": -3, "snow_cm": 1, "holiday": -20, "Sat": 7}
    assert {k: r.coefficient for k, r in got.items()} == pytest.approx(want, abs=1e-8)
    assert got["temp_c"].days == 60 and got["temp_c"].r2 == pytest.approx(1)
    # Without a holiday, or with too few days, the factors can't be told apart.
    assert demand.driver_model(spark.createDataFrame(days, schema), calendar.limit(0)).count() == 0
    assert demand.driver_model(spark.createDataFrame(days[:11], schema), calendar).count() == 0


def test_selection_agrees_with_single_reports(spark, cube_ws):
    got = {r.boroughs: r for r in reports.borough_selection_report(spark, "", ws=cube_ws).collect()}
    assert len(got) == 31
    for chosen in (C.BOROUGHS, ("Brooklyn", "Bronx"), ("Staten Island",)):
        ws = Workspace(spark, cube_ws.tables_dir, cube=cube_ws.cube(), boroughs=chosen[::-1])
        row = got[", ".join(chosen)]
        assert [row] == reports.borough_selection_report(spark, "", ws=ws).collect()
        kpis = {r.metric: (r.cur, r.prev) for r in reports.kpi_change(spark, "", ws=ws).collect()}
        assert {m: (row[m], row[f"prev_{m}"]) for m in kpis} == {m: pytest.approx(v) for m, v in kpis.items()}
        assert row.focus_share == pytest.approx(reports.provider_share(spark, "", ws=ws).filter("provider = 'Uber'").first().share)
        assert row.focus_delta_pp == pytest.approx(reports.share_change(spark, "", ws=ws).first().focus_delta_pp)


def test_command_line_reads_a_stored_cube(spark, cube_ws, scratch):
    cube_ws.cube().write.parquet(f"{scratch}/cube")
    # The tables folder does not exist, so a read of the trips would fail.
    main(["kpi_change", f"{scratch}/none", "--cube", f"{scratch}/cube", "--boroughs", "Queens, Bronx", "--out", f"{scratch}/out"])
    ws = Workspace(spark, "", cube=cube_ws.cube(), boroughs=["Queens", "Bronx"])
    assert sorted(spark.read.parquet(f"{scratch}/out").collect()) == sorted(reports.kpi_change(spark, "", ws=ws).collect())
