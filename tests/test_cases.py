"""Hand-worked cases: small inputs whose results were worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelens.functions.columns import change_label, change_tone, segment_of_hour
from ridelens.operators import cube as cube_ops
from ridelens.operators import demand, market, trend
from ridelens.operators.period import reporting_period
from ridelens.operators.quality import fare_per_mile_capped
from ridelens.sources.dimensions import clean_zone_lookup, weather_daily
from ridelens.sources.trips import TRIP_SCHEMA, clean_trips

D = dt.date
TS = dt.datetime


def _trip(file, lic, req, pick, zone, miles, fare, airport, shared):
    row = dict.fromkeys(TRIP_SCHEMA.fieldNames())
    row.update(
        hvfhs_license_num=lic,
        request_datetime=req,
        pickup_datetime=pick,
        PULocationID=zone,
        trip_miles=miles,
        base_passenger_fare=fare,
        airport_fee=airport,
        shared_match_flag=shared,
        source_file=file,
    )
    return tuple(row[c] for c in TRIP_SCHEMA.fieldNames())


@pytest.fixture
def nine(spark):
    """Nine made-up trips covering nulls, negative waits, unknown zones and a third licence."""
    rows = [
        _trip("a", "HV0003", TS(2025, 3, 3, 8, 10), TS(2025, 3, 3, 8, 15), 161, 2.0, 20.0, 0.0, "N"),
        _trip("a", "HV0003", TS(2025, 3, 3, 8, 40), TS(2025, 3, 3, 8, 39), 161, 0.1, 10.0, None, "Y"),
        _trip("a", "HV0003", TS(2025, 3, 3, 8, 50), None, 161, None, 30.0, 2.5, None),
        _trip("b", "HV0003", TS(2025, 3, 3, 8, 59), TS(2025, 3, 3, 9, 1), 161, 4.0, 40.0, 0.0, "N"),
        _trip("a", "HV0005", TS(2025, 3, 9, 1, 58), TS(2025, 3, 9, 3, 2), 265, 10.0, 50.0, 0.0, "N"),
        _trip("a", "HV0005", None, TS(2025, 3, 4, 10, 0), 132, 1.0, 100.0, 2.5, "N"),
        _trip("a", "HV0004", TS(2025, 3, 4, 10, 0), TS(2025, 3, 4, 10, 5), 132, 1.0, 500.0, 0.0, "N"),
        _trip("a", "HV0003", TS(2025, 3, 4, 22, 0), TS(2025, 3, 4, 22, 4), 1, 5.0, None, 0.0, "N"),
        _trip("a", "HV0003", TS(2025, 3, 4, 22, 0), TS(2025, 3, 4, 22, 1), 999, 3.0, 15.0, 0.0, "N"),
    ]
    trips = clean_trips(spark.createDataFrame(rows, TRIP_SCHEMA))
    zones = clean_zone_lookup(
        spark.createDataFrame(
            [
                (1, "EWR", "Newark Airport", "EWR"),
                (132, "Queens ", "JFK Airport", "Airports"),
                (161, "Manhattan", "Midtown Center", "Yellow Zone"),
                (265, "N/A", "Outside of NYC", "N/A"),
            ],
            "LocationID long, Borough string, Zone string, service_zone string",
        )
    )
    return trips, zones


def test_cube_of_nine_trips(nine):
    trips, zones = nine
    got = {
        tuple(r)
        for r in cube_ops.trip_cube(trips, zones)
        .select(*cube_ops.C.CUBE_KEYS, "trip_count", "trip_miles_sum", "wait_time_sum", "base_fare_sum", "airport_trips", "shared_trips")
        .collect()
    }
    assert got == {
        (D(2025, 3, 3), "Manhattan", 8, 0, "Uber", 3, 6.1, 420.0, 100.0, 1, 1),
        (D(2025, 3, 4), "EWR", 22, 1, "Uber", 1, 5.0, 240.0, 0.0, 0, 0),
        (D(2025, 3, 4), "Unknown", 22, 1, "Uber", 1, 3.0, 60.0, 15.0, 0, 0),
        (D(2025, 3, 9), "Unknown", 1, 6, "Lyft", 1, 10.0, 3840.0, 50.0, 0, 0),
    }


def test_zone_summary_of_nine_trips(nine):
    trips, zones = nine
    got = {tuple(r) for r in cube_ops.zone_summary(trips, zones).collect()}
    assert got == {
        (161, "Uber", 4, 161, "Manhattan", "Midtown Center"),
        (1, "Uber", 1, 1, "EWR", "Newark Airport"),
        (999, "Uber", 1, None, "Unknown", "Unknown"),
        (132, "Lyft", 1, 132, "Queens", "JFK Airport"),
        (265, "Lyft", 1, 265, "Unknown", "Outside of NYC"),
    }


def test_fare_per_mile_cap_of_nine_trips(nine):
    trips, _ = nine
    rows = fare_per_mile_capped(trips).select("source_file", "base_passenger_fare", "trip_miles", "fare_per_mile").collect()
    by_fare = {(r.source_file, r.base_passenger_fare, r.trip_miles): r.fare_per_mile for r in rows}
    assert len(rows) == 8
    assert by_fare[("a", 100.0, 1.0)] == pytest.approx(97.3)
    assert by_fare[("a", 20.0, 2.0)] == pytest.approx(10.0)
    assert by_fare[("a", 10.0, 0.1)] is None
    assert by_fare[("a", 30.0, None)] is None
    assert by_fare[("a", None, 5.0)] is None
    assert by_fare[("b", 40.0, 4.0)] == pytest.approx(10.0)


def _daily(spark, values, start=D(2026, 3, 28)):
    rows = [(start + dt.timedelta(days=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "request_date date, trip_count long")


@pytest.mark.parametrize("last, moved", [(9, True), (10, False)])
def test_thin_last_day_moves_max_date(spark, last, moved):
    p = reporting_period(_daily(spark, [100, 100, 100, last])).first()
    assert p.max_date == (D(2026, 3, 30) if moved else D(2026, 3, 31))
    assert p.cur_start == p.max_date - dt.timedelta(days=6)
    assert p.prv_end == p.max_date - dt.timedelta(days=7)
    assert p.prv_start == p.max_date - dt.timedelta(days=13)


@pytest.mark.parametrize("max_date, kept", [(D(2026, 4, 1), False), (D(2026, 4, 2), True)])
def test_short_last_week_is_dropped(spark, max_date, kept):
    weekly = spark.createDataFrame([(D(2026, 3, 23), 10), (D(2026, 3, 30), 5)], "week date, trips long")
    period = spark.createDataFrame([(max_date,)], "max_date date")
    weeks = {r.week for r in trend.drop_partial_week(weekly, period).collect()}
    assert (D(2026, 3, 30) in weeks) is kept


def _weeks(spark, values):
    rows = [(D(2025, 3, 3) + dt.timedelta(weeks=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "week date, trips long")


def test_rolling_mean(spark):
    got = [r.rolling4 for r in trend.rolling_mean(_weeks(spark, [10, 14, 12, 20])).orderBy("week").collect()]
    assert got == [None, 12.0, 12.0, 14.0]


def test_forecast_line_and_band(spark):
    rows = trend.weekly_forecast(_weeks(spark, [10, 14, 12, 20])).orderBy("step").collect()
    assert [r.yhat for r in rows] == pytest.approx([21.0, 23.8, 26.6, 29.4])
    assert [r.upper - r.yhat for r in rows] == pytest.approx([2.049390] * 4, abs=1e-6)
    assert rows[0].week == D(2025, 3, 31)


def test_forecast_needs_two_weeks(spark):
    assert trend.weekly_forecast(_weeks(spark, [10])).count() == 0


def test_change_labels(spark):
    df = spark.createDataFrame([(110.0, 100.0, False), (110.0, 100.0, True), (5.0, 0.0, False)], "cur double, prev double, inv boolean")
    pct = F.try_divide(F.col("cur") - F.col("prev"), F.abs("prev")) * 100
    got = df.select(change_label(pct).alias("l"), change_tone(pct, F.col("inv")).alias("t")).collect()
    assert [(r.l, r.t) for r in got] == [("+10.0% WoW", "normal"), ("+10.0% WoW", "inverse"), ("N/A", "off")]


def test_time_segments(spark):
    df = spark.createDataFrame([(h,) for h in (2, 3, 9, 15, 19, 20, 22)], "h int")
    got = [r.s for r in df.select(segment_of_hour("h").alias("s")).collect()]
    assert got == [
        "Late Night (10pm–2am)",
        "Early/Overnight",
        "AM Rush (7–9am)",
        "Midday (10am–3pm)",
        "PM Rush (4–7pm)",
        "Early/Overnight",
        "Late Night (10pm–2am)",
    ]


def test_zone_share_fallback(spark):
    summary = spark.createDataFrame(
        [
            (1, "Uber", 3, "A", "Manhattan"),
            (1, "Lyft", 1, "A", "Manhattan"),
            (2, "Lyft", 2, "B", "Bronx"),
            (3, "Uber", 0, "C", "Queens"),
        ],
        "PULocationID long, provider string, trip_count long, Zone string, Borough string",
    )
    got = {r.PULocationID: r.focus_pct for r in market.zone_share(summary).collect()}
    assert got == {1: 75.0, 2: 0.0, 3: 50.0}


def test_wait_gap_cells(spark):
    cube = spark.createDataFrame(
        [(0, 8, "Uber", 2, 600.0), (0, 8, "Lyft", 1, 180.0), (1, 9, "Uber", 1, 60.0)],
        "day_of_week int, request_hour int, provider string, trip_count long, wait_time_sum double",
    )
    rows = market.wait_gap(cube).collect()
    assert len(rows) == 168
    cells = {(r.day_of_week, r.request_hour): r for r in rows}
    assert cells[(0, 8)].gap == pytest.approx(2.0)
    assert cells[(1, 9)].gap == 0.0
    assert cells[(1, 9)].rival_wait is None
    assert all(r.abs_max == pytest.approx(2.0) for r in rows)


def test_holiday_against_weekday_median(spark):
    daily = spark.createDataFrame(
        [(D(2025, 3, 3), 100), (D(2025, 3, 10), 120), (D(2025, 3, 17), 55)], "request_date date, trips long"
    )
    holidays = spark.createDataFrame([(D(2025, 3, 17), "Made-up Day")], "date date, name string")
    base = demand.weekday_baseline(daily, holidays)
    assert [(r.day_of_week, r.baseline, r.days) for r in base.collect()] == [(0, 110.0, 2)]
    row = demand.holiday_impact(daily, holidays, base).first()
    assert (row.actual, row.baseline, row.dow, row.position) == (55, 110.0, "Mon", 1)
    assert row.pct == pytest.approx(-50.0)


def test_snow_impact(spark):
    rw = spark.createDataFrame([(0.0, 100), (0.5, 120), (0.6, 55), (None, 999)], "snow_cm double, trips long")
    r = demand.snow_impact(rw).first()
    assert (r.avg_snow, r.avg_no_snow, r.snow_days) == (55.0, 110.0, 1)
    assert r.impact_pct == pytest.approx(-50.0)


def test_weekday_distribution_quartiles(spark):
    daily = spark.createDataFrame(
        [(D(2025, 3, 3) + dt.timedelta(weeks=i), v) for i, v in enumerate([1, 2, 4, 9])], "request_date date, trips long"
    )
    r = demand.weekday_distribution(daily).first()
    assert (r.q1, r.median, r.q3) == (1.5, 3.0, 6.5)
    assert (r.n, r.min, r.max, r.whisker_low, r.whisker_high, r.n_outliers) == (4, 1, 9, 1, 9, 0)


def test_temperature_fit(spark):
    rw = spark.createDataFrame([(0.0, 0.0, 30), (10.0, 0.0, 20), (20.0, 0.0, 10)], "temp_c double, precip_mm double, trips long")
    r = demand.temperature_effect(rw).first()
    assert r.slope == pytest.approx(-1.0)
    assert r.r == pytest.approx(-1.0)
    assert r.verdict == "negative"
    line = demand.trend_line(demand.temperature_effect(rw)).orderBy("i").collect()
    assert len(line) == 100 and line[0].x == 0.0 and line[-1].x == pytest.approx(20.0)
    assert line[-1].y == pytest.approx(10.0)


def test_constant_rides_give_no_verdict(spark):
    rw = spark.createDataFrame([(0.0, 1.0, 5), (10.0, 0.0, 5)], "temp_c double, precip_mm double, trips long")
    r = demand.temperature_effect(rw).first()
    assert r.r is None and r.verdict is None


@pytest.mark.parametrize("weeks, rows", [(5, 0), (6, 1)])
def test_search_fit_needs_six_weeks(spark, weeks, rows):
    sr = spark.createDataFrame([(i, 10 * i + (i % 2)) for i in range(weeks)], "interest int, trips long")
    assert demand.search_effect(sr).count() == rows


def test_search_week_alignment(spark):
    weekly = spark.createDataFrame([(D(2025, 3, 3), 7)], "week date, trips long")
    search = spark.createDataFrame([(D(2025, 3, 2), 50, 10), (D(2025, 3, 10), None, 11)], "week date, uber int, lyft int")
    got = demand.weekly_search_rides(weekly, search).collect()
    assert [(r.week, r.interest, r.trips) for r in got] == [(D(2025, 3, 3), 50, 7)]


def test_weather_latest_response_wins(spark):
    schema = T.StructType(
        [
            T.StructField("fetched_at", T.TimestampNTZType()),
            T.StructField(
                "daily",
                T.StructType(
                    [
                        T.StructField("time", T.ArrayType(T.StringType())),
                        T.StructField("precipitation_sum", T.ArrayType(T.DoubleType())),
                        T.StructField("temperature_2m_max", T.ArrayType(T.DoubleType())),
                        T.StructField("snowfall_sum", T.ArrayType(T.DoubleType())),
                    ]
                ),
            ),
        ]
    )
    responses = spark.createDataFrame(
        [
            (TS(2026, 1, 1), (["2025-12-01", "2025-12-02"], [1.0, 2.0], [5.0, 6.0], [0.0, 0.0])),
            (TS(2026, 2, 1), (["2025-12-02"], [None], [7.0], [float("nan")])),
        ],
        schema,
    )
    got = {r.date: (r.precip_mm, r.temp_c, r.snow_cm) for r in weather_daily(responses).collect()}
    assert got == {D(2025, 12, 1): (1.0, 5.0, 0.0), D(2025, 12, 2): (None, 7.0, None)}


def test_cube_ignores_the_session_time_zone(spark, nine):
    trips, zones = nine
    want = {tuple(r) for r in cube_ops.trip_cube(trips, zones).collect()}
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = {tuple(r) for r in cube_ops.trip_cube(trips, zones).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == want
    # The wait across the spring clock change is wall-clock time (64 minutes).
    assert any(r[3] == 6 and r[8] == 3840.0 for r in got)


def test_congestion_share_and_dropoff_zones(spark):
    # Made-up trips: NaN and NULL surcharges, a NULL zone, an untracked licence, a zone not in the lookup.
    zones = spark.createDataFrame(
        [(1, "Manhattan", "Midtown"), (2, "Queens", None)], "LocationID bigint, Borough string, Zone string"
    )
    rows = [
        ("HV0003", TS(2025, 3, 1, 8), 1, 2, 2.75),
        ("HV0003", TS(2025, 3, 9, 9), 1, 2, 0.0),
        ("HV0003", TS(2025, 3, 30, 23), 1, 1, float("nan")),
        ("HV0003", TS(2025, 4, 1, 0), 1, 99, 2.75),
        ("HV0005", TS(2025, 3, 2, 7), 1, None, None),
        ("HV0005", None, 1, 2, 2.75),
        ("HV0005", TS(2025, 3, 3, 7), None, 2, 2.75),
        ("HV0004", TS(2025, 3, 4, 7), 1, 2, 2.75),
    ]
    schema = "hvfhs_license_num string, request_datetime timestamp_ntz, PULocationID bigint, DOLocationID bigint, congestion_surcharge double"
    trips = clean_trips(spark.createDataFrame(rows, schema))

    share = {
        (r.month, r.PULocationID, r.provider): (r.trips, r.congestion_trips, r.congestion_pct)
        for r in market.congestion_trip_share(trips).collect()
    }
    third = pytest.approx(100.0 / 3)
    assert share == {
        (D(2025, 3, 1), 1, "Uber"): (3, 1, third),
        (D(2025, 4, 1), 1, "Uber"): (1, 1, 100.0),
        (D(2025, 3, 1), 1, "Lyft"): (1, 0, 0.0),
    }

    drop = {(r.DOLocationID, r.provider): (r.trip_count, r.Borough, r.Zone) for r in market.dropoff_zone_volume(trips, zones).collect()}
    assert drop == {
        (2, "Uber"): (2, "Queens", "Unknown"),
        (1, "Uber"): (1, "Manhattan", "Midtown"),
        (99, "Uber"): (1, "Unknown", "Unknown"),
        (2, "Lyft"): (2, "Queens", "Unknown"),
    }
