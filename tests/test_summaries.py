"""Rolling fares and routes from stored daily sketches, against the trips themselves."""

from __future__ import annotations

import bisect
import datetime as dt
import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from ridelens.operators import summaries
from ridelens.plans import reports
from tests.conftest import tables

PROVIDERS = {"HV0003": "Uber", "HV0005": "Lyft"}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_answers_stay_within_their_bounds(spark, name, scratch):
    folder = tables(name)
    boroughs = {}
    for zone in pq.read_table(os.path.join(folder, "taxi_zones.parquet")).to_pylist():
        label = zone["Borough"].strip()
        boroughs[zone["LocationID"]] = "Unknown" if label == "N/A" else label
    days = defaultdict(list)
    columns = ["hvfhs_license_num", "request_datetime", "PULocationID", "DOLocationID", "base_passenger_fare"]
    for r in pq.read_table(os.path.join(folder, "fhvhv_trips.parquet"), columns=columns).to_pylist():
        if r["hvfhs_license_num"] in PROVIDERS and r["request_datetime"] is not None:
            key = boroughs.get(r["PULocationID"], "Unknown"), PROVIDERS[r["hvfhs_license_num"]]
            days[r["request_datetime"].date(), *key].append((r["base_passenger_fare"], r["PULocationID"], r["DOLocationID"]))
    (span,) = reports.reporting_period(spark, folder).collect()
    wanted = {}
    for i in range((span.max_date - span.min_date).days - 26):
        date = span.min_date + dt.timedelta(27 + i)
        for key in {k[1:] for k in days}:
            rows = [r for back in range(28) for r in days.get((date - dt.timedelta(back), *key), ())]
            if rows:
                wanted[date, *key] = rows
    got = {(r.date, r.Borough, r.provider): r for r in reports.rolling_fares_and_routes(spark, folder, out=f"{scratch}/daily").collect()}
    assert set(got) == set(wanted)
    for key, rows in wanted.items():
        r = got[key]
        assert r.trips == len(rows)
        fares = sorted(f for f, *_ in rows if f is not None and math.isfinite(f))
        for p, value in ((0.5, r.fare_p50), (0.9, r.fare_p90)):
            if not fares:
                assert value is None
                continue
            low, high = bisect.bisect_left(fares, value), bisect.bisect_right(fares, value) - 1
            rank, room = p * (len(fares) - 1), max(0.02 * len(fares), 1)
            assert low <= high and low - room <= rank <= high + room
        routes = len({(a, b) for _, a, b in rows if a is not None and b is not None})
        assert abs(r.routes - routes) <= max(0.05 * routes, 1)


def test_any_days_and_boroughs_from_the_stored_rows(spark):
    """Two days of two boroughs, merged into one answer; the trips are made up for the test."""
    day = dt.datetime(2025, 3, 1, 9)
    rows = [("HV0003", day, 1, 1 + i % 50, float(i)) for i in range(1000)] + [("HV0003", day + dt.timedelta(1), 2, 7, None)]
    schema = "hvfhs_license_num string, request_datetime timestamp_ntz, PULocationID long, DOLocationID long, base_passenger_fare double"
    zones = spark.createDataFrame([(1, "Queens"), (2, "Bronx")], "LocationID long, Borough string")
    daily = summaries.daily_summaries(spark.createDataFrame(rows, schema), zones)
    (both,) = summaries.fares_and_routes(summaries.merged(daily, ["provider"])).collect()
    assert (both.trips, both.routes) == (1001, 51) and abs(both.fare_p90 - 899) <= 20
    empty = summaries.fares_and_routes(daily.filter("Borough = 'Bronx'")).first()
    assert (empty.fare_p50, empty.routes) == (None, 1)
