"""Readers: declared schemas, NaN as NULL, and the text formats of the public feeds (round trips)."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from ridelens.sources.dimensions import read_holidays, read_search_interest, read_weather, read_zone_lookup, read_zone_shapes
from ridelens.sources.tables import Tables
from ridelens.sources.trips import TRIP_COLUMNS, scan_trips
from tests.conftest import tables


def test_trip_scan_declares_types_and_nulls_nan(spark):
    t = Tables(spark, tables("odd"))
    df = t.trips()
    assert df.columns == [*TRIP_COLUMNS, "source_file"]
    assert dict(df.dtypes)["request_datetime"] == "timestamp_ntz"
    assert df.filter(F.isnan("trip_miles") | F.isnan("airport_fee")).count() == 0
    raw = spark.read.parquet(t.path("fhvhv_trips"))
    assert df.count() == raw.count()
    assert raw.filter(F.isnan("trip_miles")).count() > 0


def test_missing_column_reads_as_null(spark, scratch):
    # A made-up trip file without most columns and without source_file.
    path = os.path.join(scratch, "fhvhv_tripdata_2030-01.parquet")
    spark.createDataFrame([("HV0003", 7)], "hvfhs_license_num string, PULocationID int").write.parquet(path)
    row = scan_trips(spark, path, name_from_path=True).first()
    assert row.PULocationID == 7 and row.trip_miles is None and row.airport_fee is None
    assert row.source_file.startswith("part-")


def test_zone_lookup_csv(spark, scratch):
    path = os.path.join(scratch, "zones.csv")
    # Made-up lookup rows in the quoted CSV layout of the public file, with padded labels.
    with open(path, "w", newline="") as f:
        f.write('"LocationID","Borough","Zone","service_zone"\r\n')
        f.write('1,"EWR","Newark Airport","EWR"\r\n')
        f.write('2," Queens\t","Jamaica Bay","Boro Zone"\r\n')
        f.write('3,"N/A","Outside of NYC","N/A"\r\n')
    got = {r.LocationID: (r.Borough, r.Zone, r.service_zone) for r in read_zone_lookup(spark, path).collect()}
    assert got == {1: ("EWR", "Newark Airport", "EWR"), 2: ("Queens", "Jamaica Bay", "Boro Zone"), 3: (None, "Outside of NYC", None)}


def test_zone_shapes_geojson_round_trip(spark, scratch):
    shapes = spark.read.parquet(Tables(spark, tables("sf0.001")).path("zone_shapes")).limit(5).collect()
    doc = {
        "type": "FeatureCollection",
        "features": [{"type": "Feature", "id": r.id, "geometry": json.loads(r.geometry), "properties": {}} for r in shapes],
    }
    path = os.path.join(scratch, "zones.geojson")
    with open(path, "w") as f:
        json.dump(doc, f)
    got = {r.LocationID: r for r in read_zone_shapes(spark, path).collect()}
    for r in shapes:
        g = got[int(r.id)]
        assert json.loads(g.geometry) == json.loads(r.geometry)
        assert g.geometry_type == json.loads(r.geometry)["type"]


def test_weather_json_responses(spark, scratch):
    # Two made-up saved responses; the later one revises one day.
    first = {"fetched_at": "2026-04-01T06:00:00", "daily": {"time": ["2026-03-01", "2026-03-02"],
             "precipitation_sum": [0.0, 1.5], "temperature_2m_max": [3.0, None], "snowfall_sum": [0.0, 0.6]}}
    second = {"fetched_at": "2026-04-02T06:00:00", "daily": {"time": ["2026-03-02"],
              "precipitation_sum": [2.5], "temperature_2m_max": [4.0], "snowfall_sum": [0.0]}}
    want = {"2026-03-01": (0.0, 3.0, 0.0), "2026-03-02": (2.5, 4.0, 0.0)}
    folder = os.path.join(scratch, "responses")
    os.makedirs(folder)
    for i, doc in enumerate((first, second)):
        with open(os.path.join(folder, f"r{i}.json"), "w") as f:
            json.dump(doc, f, indent=2)
    got = {str(r.date): (r.precip_mm, r.temp_c, r.snow_cm) for r in read_weather(spark, os.path.join(folder, "*.json")).collect()}
    assert got == want
    lines = os.path.join(scratch, "weather.json")
    with open(lines, "w") as f:
        f.write(json.dumps(first) + "\n" + json.dumps(second) + "\n")
    got = {str(r.date): (r.precip_mm, r.temp_c, r.snow_cm) for r in read_weather(spark, lines, json_lines=True).collect()}
    assert got == want


def test_search_csv_and_holidays_csv(spark, scratch):
    s = os.path.join(scratch, "search.csv")
    with open(s, "w") as f:
        f.write("date,uber,lyft,isPartial\n2025-03-02,70,20,False\n2025-03-09,71,,True\n")
    rows = read_search_interest(spark, s).orderBy("week").collect()
    assert [tuple(r) for r in rows][1][2] is None and rows[0].uber == 70
    h = os.path.join(scratch, "holidays.csv")
    with open(h, "w") as f:
        f.write("date,name\n2025-07-04,Made-up Day \n2025-07-04,Made-up Day \n")
    assert [tuple(r) for r in read_holidays(spark, h).collect()] == [(dt.date(2025, 7, 4), "Made-up Day ")]


def test_weather_date_range(spark):
    from ridelens.sources.tables import Tables

    path = Tables(spark, tables("sf0.001")).path("weather_archive")
    got = read_weather(spark, path, start="2025-06-01", end="2025-06-30")
    assert got.count() == 30
    assert {str(r.date)[:7] for r in got.collect()} == {"2025-06"}
