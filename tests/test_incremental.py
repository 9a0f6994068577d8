"""Per-file merges into the stored aggregates: order, repeats and resuming after a stop."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ridelens.operators import cube as cube_ops
from ridelens.plans import incremental
from ridelens.sources.tables import Tables
from tests.compare import diff
from tests.conftest import tables


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_cube_upsert_equals_rebuild(spark, scratch):
    folder = tables("sf0.001")
    got = incremental.cube_monthly_upsert(spark, folder, os.path.join(scratch, "store"))
    t = Tables(spark, folder)
    want = cube_ops.trip_cube(t.trips(), t.zones()).select(*got.columns)
    assert diff(_rows(got), _rows(want)) is None


def test_cube_upsert_resumes_without_repeating(spark, scratch):
    folder = tables("sf0.001")
    t = Tables(spark, folder)
    zones, trips = t.zones(), t.trips()
    names = incremental.file_order(trips)
    root = os.path.join(scratch, "store")
    first = incremental.cube_store(spark, root)
    for name in names[:5]:
        assert first.apply(name, cube_ops.trip_cube(trips.filter(F.col("source_file") == name), zones))
    assert not first.apply(names[0], cube_ops.trip_cube(trips.filter(F.col("source_file") == names[0]), zones))
    # A new run over the same store picks up after the files its ledger holds.
    resumed = incremental.cube_store(spark, root)
    assert set(resumed.applied()) == set(names[:5])
    got = incremental.apply_files(resumed, trips, lambda rows: cube_ops.trip_cube(rows, zones, by=("source_file",)))
    want = cube_ops.trip_cube(trips, zones).select(*got.columns)
    assert diff(_rows(got), _rows(want)) is None
    assert sorted(resumed.applied().values()) == list(range(1, len(names) + 1))


def test_zone_summary_upsert_equals_rebuild(spark, scratch):
    folder = tables("odd")
    got = incremental.zone_summary_upsert(spark, folder, os.path.join(scratch, "zones"))
    t = Tables(spark, folder)
    want = cube_ops.zone_summary(t.trip_zones(), t.zones()).select(*got.columns)
    assert diff(_rows(got), _rows(want)) is None
