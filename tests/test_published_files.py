"""Monthly trip files as published: one file per month, without a column for the file's name."""

from __future__ import annotations

import os
import shutil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from ridelens.plans import incremental, loads
from ridelens.plans.published import PublishedStore
from ridelens.sources.tables import Tables
from tests.compare import diff
from tests.conftest import tables


@pytest.fixture(scope="module")
def published(tmp_path_factory):
    """Two months of the test trips, each in a file of its own."""
    folder = str(tmp_path_factory.mktemp("published"))
    trips = pq.read_table(os.path.join(tables("sf0.001"), "fhvhv_trips.parquet"))
    os.makedirs(f"{folder}/fhvhv_trips.parquet")
    for month in ("2025-05", "2025-06"):
        name = f"fhvhv_tripdata_{month}.parquet"
        own = trips.filter(pc.equal(trips["source_file"], name)).drop_columns(["source_file"])
        pq.write_table(own, f"{folder}/fhvhv_trips.parquet/{name}")
    shutil.copy(os.path.join(tables("sf0.001"), "taxi_zones.parquet"), folder)
    return folder


def test_upserts_equal_full_builds(spark, published):
    for upsert, build in (
        (incremental.cube_monthly_upsert, loads.build_trip_cube),
        (incremental.zone_summary_upsert, loads.build_zone_summary),
    ):
        full = build(spark, published)
        got = upsert(spark, published).select(*full.columns).collect()
        assert got
        assert diff([tuple(r) for r in got], [tuple(r) for r in full.collect()]) is None


def test_each_file_reports_its_own_rows(spark, published):
    names = [r.source_file for r in loads.file_load_report(spark, published).orderBy("source_file").collect()]
    assert names == ["fhvhv_tripdata_2025-05.parquet", "fhvhv_tripdata_2025-06.parquet"]


def test_file_names_are_cut_without_a_search(spark, published):
    """A pattern would be tried at every character of the path, for every trip."""
    trips = Tables(spark, published).trips().select("source_file")
    assert "regexp" not in trips._jdf.queryExecution().optimizedPlan().toString()
    assert {r.source_file for r in trips.distinct().collect()} == {"fhvhv_tripdata_2025-05.parquet", "fhvhv_tripdata_2025-06.parquet"}


def test_duplicates_of_published_files(spark, published):
    whole = {r.source_file: tuple(r) for r in loads.duplicate_trip_report(spark, tables("sf0.001")).collect()}
    got = loads.duplicate_trip_report(spark, published).collect()
    assert len(got) == 2 and all(tuple(r) == whole[r.source_file] for r in got)


def test_refresh_reads_only_new_files(spark, tmp_path):
    """Files that were applied are overwritten with text, which a second read would stumble over."""
    trips = pq.read_table(os.path.join(tables("sf0.001"), "fhvhv_trips.parquet"))
    names = sorted(set(trips["source_file"].to_pylist()))[:4]
    folder, store = tmp_path / "trips", PublishedStore(spark, str(tmp_path / "store"))
    folder.mkdir()

    def publish(name):
        own = trips.filter(pc.equal(trips["source_file"], name)).drop_columns(["source_file"])
        if not pc.count(own["airport_fee"]).as_py():
            own = own.drop_columns(["airport_fee"])
        pq.write_table(own, folder / name)

    zones = Tables(spark, tables("sf0.001")).zones()
    for name in names[:3]:
        publish(name)
    assert store.refresh(str(folder), zones) == 3
    for name in names[:3]:
        (folder / name).write_text("applied")
    publish(names[3])
    assert store.refresh(str(folder), zones) == 1
    (folder / names[3]).write_text("applied")
    assert store.refresh(str(folder), zones) == 0

    files = {r.source_file: r for r in store.files().collect()}
    assert [files[n].run for n in names] == [1, 1, 1, 2]
    assert [files[n].missing_columns for n in names] == ["airport_fee", "", "", ""]
    own = trips.filter(pc.is_in(trips["source_file"], pa.array(names)))
    for name in names:
        rows = own.filter(pc.equal(own["source_file"], name)).to_pylist()
        kept = [r for r in rows if r["hvfhs_license_num"] in ("HV0003", "HV0005")]
        assert (files[name].rows, files[name].kept_rows) == (len(rows), len(kept))
        assert files[name].zone_trips == sum(r["PULocationID"] is not None for r in kept)
        per_mile = [r["base_passenger_fare"] / r["trip_miles"] for r in kept if (r["trip_miles"] or 0) > 0.1 and r["base_passenger_fare"] is not None]
        assert files[name].fare_cap == pytest.approx(np.percentile(per_mile, 99))

    os.makedirs(tmp_path / "whole")
    pq.write_table(own, tmp_path / "whole" / "fhvhv_trips.parquet")
    shutil.copy(os.path.join(tables("sf0.001"), "taxi_zones.parquet"), tmp_path / "whole")
    for got, build in ((store.cube(), loads.build_trip_cube), (store.zone_summary(), loads.build_zone_summary)):
        full = build(spark, str(tmp_path / "whole"))
        assert diff([tuple(r) for r in got.select(*full.columns).collect()], [tuple(r) for r in full.collect()]) is None


def test_upsert_reads_only_chosen_files(spark, published, scratch):
    """The first file is overwritten with text once the folder was listed."""
    folder = f"{scratch}/tables"
    shutil.copytree(published, folder)
    names, read = incremental.trip_source(Tables(spark, folder))
    assert names == ["fhvhv_tripdata_2025-05.parquet", "fhvhv_tripdata_2025-06.parquet"]
    first, last = (f"{folder}/fhvhv_trips.parquet/{n}" for n in names)
    with open(first, "w") as f:
        f.write("applied")
    assert read(names[1:]).count() == pq.read_metadata(last).num_rows


def test_comparison_allows_rounding_edges_only():
    assert diff([(0.9490624999,)], [(0.9490625001,)]) is None
    assert diff([(0.949062,)], [(0.949072,)]) is not None
