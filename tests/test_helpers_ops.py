"""Grid, ordering, calendar, merge and stored-table helpers on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import os

from ridelens import constants as C
from ridelens.operators import cube as cube_ops
from ridelens.operators.demand import join_weather
from ridelens.operators.operations import calendar_buckets, order_report, weekday_hour_grid
from ridelens.sources.stored import load_cube
from ridelens.sources.tables import Tables
from tests.compare import diff
from tests.conftest import tables


def test_weekday_hour_grid_long_and_wide(spark):
    cells = spark.createDataFrame([(0, 8, 5.0), (6, 23, 1.5)], "day_of_week int, request_hour int, avg_rides double")
    long = weekday_hour_grid(cells, "avg_rides").collect()
    assert len(long) == 168 and sum(r.avg_rides for r in long) == 6.5
    wide = weekday_hour_grid(cells, "avg_rides", wide=True).orderBy("day_of_week").collect()
    assert len(wide) == 7 and [r.dow for r in wide] == list(C.DOW_LABELS)
    assert wide[0]["8"] == 5.0 and wide[6]["23"] == 1.5 and wide[3]["12"] == 0.0


def test_order_report_by_category_list(spark):
    df = spark.createDataFrame([("Bronx", 3), ("Manhattan", 1), ("Queens", 2)], "Borough string, n int")
    got = [r.Borough for r in order_report(df, ["Borough"], {"Borough": C.BOROUGHS}).orderBy("position").collect()]
    assert got == ["Manhattan", "Queens", "Bronx"]
    by_n = [r.n for r in order_report(df, ["n"]).orderBy("position").collect()]
    assert by_n == [1, 2, 3]


def test_calendar_buckets(spark):
    df = spark.createDataFrame([(dt.date(2025, 3, 9),)], "request_date date")
    r = calendar_buckets(df).first()
    assert (r.week, r.month, r.month_str, r.day_of_week, r.dow) == (
        dt.date(2025, 3, 3), dt.date(2025, 3, 1), "Mar 2025", 6, "Sun")


def test_merge_partials_adds_measures(spark):
    a = spark.createDataFrame([("x", 1, 2.0), ("y", 1, 1.0)], "k string, n long, s double")
    b = spark.createDataFrame([("x", 2, 0.5)], "k string, n long, s double")
    got = {r.k: (r.n, r.s) for r in cube_ops.merge_partials([a, b], ["k"]).collect()}
    assert got == {"x": (3, 2.5), "y": (1, 1.0)}


def test_join_weather_requires_values(spark):
    daily = spark.createDataFrame([(dt.date(2025, 3, 1), 5), (dt.date(2025, 3, 2), 6)], "request_date date, trips long")
    weather = spark.createDataFrame(
        [(dt.date(2025, 3, 1), 1.0, None, 0.0), (dt.date(2025, 3, 2), 0.0, 4.0, None)],
        "date date, precip_mm double, temp_c double, snow_cm double",
    )
    assert [r.request_date for r in join_weather(daily, weather).collect()] == [dt.date(2025, 3, 2)]
    assert [r.request_date for r in join_weather(daily, weather, ["snow_cm"]).collect()] == [dt.date(2025, 3, 1)]


def test_stored_cube_round_trip(spark, scratch):
    t = Tables(spark, tables("sf0.001"))
    cube = cube_ops.trip_cube(t.trips(), t.zones())
    path = os.path.join(scratch, "cube")
    cube.write.parquet(path)
    back = load_cube(spark, path)
    assert dict(back.dtypes)["request_date"] == "date"
    assert diff([tuple(r) for r in back.collect()], [tuple(r) for r in cube.select(*back.columns).collect()]) is None


def test_line_fit_per_series(spark):
    from ridelens.operators.demand import line_fit

    df = spark.createDataFrame(
        [("a", 0.0, 1.0), ("a", 1.0, 3.0), ("a", 2.0, 5.0), ("b", 0.0, 2.0), ("b", 1.0, 1.0), ("c", 0.0, 1.0)],
        "s string, x double, y double",
    )
    got = {r.s: (r.n, r.slope, r.intercept) for r in line_fit(df, "x", "y", by=["s"]).collect()}
    assert got == {"a": (3, 2.0, 1.0), "b": (2, -1.0, 2.0)}


def test_command_line_runner(spark, scratch, capsys):
    from ridelens.__main__ import main

    out = os.path.join(scratch, "kpi")
    main(["kpi_change", tables("sf0.001"), "--out", out, "--show", "4"])
    assert spark.read.parquet(out).count() == 4
    assert "% WoW" in capsys.readouterr().out


def test_reports_over_a_stored_cube(spark, scratch):
    from ridelens.plans import reports
    from ridelens.plans.workspace import Workspace
    from ridelens.sources.stored import store_cube

    folder = tables("sf0.001")
    t = Tables(spark, folder)
    stored = store_cube(cube_ops.trip_cube(t.trips(), t.zones()), os.path.join(scratch, "cube"))
    from_stored = reports.kpi_change(spark, folder, Workspace(spark, folder, cube=stored))
    from_raw = reports.kpi_change(spark, folder)
    assert diff([tuple(r) for r in from_stored.collect()], [tuple(r) for r in from_raw.collect()]) is None
