"""Invariants between reports: totals agree across grains, shares sum to 100, splits do not matter."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridelens import constants as C
from ridelens.operators import cube as cube_ops
from ridelens.plans import loads, reports
from ridelens.plans.workspace import Workspace
from ridelens.sources.tables import Tables
from tests.compare import diff
from tests.conftest import tables

FOLDER = tables("sf0.001")


@pytest.fixture(scope="module")
def ws(spark):
    return Workspace(spark, FOLDER)


def _total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_daily_weekly_monthly_totals_agree(spark, ws):
    daily = reports.daily_metrics(spark, FOLDER, ws)
    weekly = reports.weekly_metrics(spark, FOLDER, ws)
    assert _total(daily, "trips") == _total(weekly, "trips") == _total(ws.scope(), "trip_count")
    monthly = reports.monthly_volume(spark, FOLDER, ws)
    assert _total(monthly, "trips") == _total(ws.scope(boroughs=None), "trip_count")


def test_shares_sum_to_100(spark, ws):
    assert _total(reports.provider_share(spark, FOLDER, ws), "share") == pytest.approx(100.0)
    per_borough = reports.borough_provider_share(spark, FOLDER, ws).groupBy("Borough").agg(F.sum("share").alias("s"))
    assert all(r.s == pytest.approx(100.0) for r in per_borough.collect())
    mix = reports.segment_mix(spark, FOLDER, ws).groupBy("month").agg(F.sum("share_pct").alias("s"))
    assert all(r.s == pytest.approx(100.0) for r in mix.collect())


def test_by_borough_reports_sum_to_totals(spark, ws):
    heat = {(r.day_of_week, r.request_hour): r.avg_rides for r in reports.demand_heatmap(spark, FOLDER, ws).collect()}
    by_b = reports.demand_heatmap_by_borough(spark, FOLDER, ws).groupBy("day_of_week", "request_hour").agg(
        F.sum("avg_rides").alias("s")
    )
    assert all(r.s == pytest.approx(heat[(r.day_of_week, r.request_hour)]) for r in by_b.collect())
    kpi = {r.metric: r for r in reports.kpi_change(spark, FOLDER, ws).collect()}
    kb = reports.kpi_change_by_borough(spark, FOLDER, ws).filter("metric = 'rides'")
    assert _total(kb, "cur") == kpi["rides"].cur and _total(kb, "prev") == kpi["rides"].prev
    dm = reports.daily_metrics_by_borough(spark, FOLDER, ws).filter(
        (F.col("provider") == C.FOCUS) & F.col("Borough").isin(*C.BOROUGHS)
    )
    assert _total(dm, "trips") == _total(reports.daily_metrics(spark, FOLDER, ws), "trips")


def test_monthly_pay_and_tip_reports_agree_with_the_profile(spark, ws):
    profile = reports.trip_profile(spark, FOLDER, ws)
    tips = reports.tips_congestion_monthly(spark, FOLDER, ws)
    pay = reports.driver_pay_per_hour(spark, FOLDER, ws)
    assert _total(tips, "trips") == _total(pay, "trips") == _total(profile, "trips")
    assert _total(pay, "driver_pay_sum") == pytest.approx(_total(profile, "driver_pay_sum"))
    assert _total(tips, "tips_sum") == pytest.approx(_total(ws.scope(provider=None), "tips_sum"))
    # Every per-trip tip is the ratio of its own row's sums.
    bad = tips.filter(F.abs(F.col("avg_tip") * F.col("trips") - F.col("tips_sum")) > 1e-6).count()
    assert bad == 0


def test_load_counts_agree_with_the_aggregates(spark, ws):
    flr = loads.file_load_report(spark, FOLDER)
    assert _total(flr, "cube_trips") == _total(ws.cube(), "trip_count")
    summary = ws.zone_summary()
    t = Tables(spark, FOLDER)
    kept = t.trip_zones().filter(F.col("hvfhs_license_num").isin(*C.PROVIDERS) & F.col("PULocationID").isNotNull())
    assert _total(summary, "trip_count") == kept.count()
    zd = reports.zone_daily_cube(spark, FOLDER, ws).groupBy("PULocationID", "provider").agg(F.sum("trips").alias("t"))
    counts = {(r.PULocationID, r.provider): r.trip_count for r in summary.collect()}
    assert all(r.t <= counts[(r.PULocationID, r.provider)] for r in zd.collect())


@settings(max_examples=4, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=3), min_size=14, max_size=14))
def test_splitting_files_leaves_the_cube_unchanged(spark, parts):
    t = Tables(spark, FOLDER)
    trips, zones = t.trips(), t.zones()
    names = sorted(r.source_file for r in trips.select("source_file").distinct().collect())
    groups = {}
    for name, g in zip(names, parts * 2):
        groups.setdefault(g, []).append(name)
    cubes = [cube_ops.trip_cube(trips.filter(F.col("source_file").isin(*fs)), zones) for fs in groups.values()]
    merged = cube_ops.merge_partials(cubes, C.CUBE_KEYS)
    whole = cube_ops.trip_cube(trips, zones).select(*merged.columns)
    assert diff([tuple(r) for r in merged.collect()], [tuple(r) for r in whole.collect()]) is None
