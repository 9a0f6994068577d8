"""Streaming aggregates: the final table equals the batch result across a stop and restart."""

from __future__ import annotations

import os

from ridelens.operators import cube as cube_ops
from ridelens.sources.tables import Tables
from ridelens.streaming.aggregates import stream_trip_cube, stream_zone_summary
from tests.compare import diff
from tests.conftest import tables


def _split_by_file(spark, folder, out_dir):
    """Write each source file's rows of the trip table as its own Parquet folder; return their paths."""
    raw = spark.read.parquet(os.path.join(folder, "fhvhv_trips.parquet"))
    names = sorted(r.source_file for r in raw.select("source_file").distinct().collect())
    paths = []
    for i, name in enumerate(names):
        p = os.path.join(out_dir, f"part-{i:03d}")
        raw.filter(raw.source_file == name).write.parquet(p)
        paths.append(p)
    return paths


def _link_files(parts, inbox):
    """Make the Parquet files of ``parts`` appear in the watched folder."""
    for p in parts:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(inbox, f"{os.path.basename(p)}-{f}"))


def test_stream_cube_survives_restart(spark, scratch):
    folder = tables("sf0.001")
    parts = _split_by_file(spark, folder, os.path.join(scratch, "parts"))
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    t = Tables(spark, folder)
    table, ckpt = os.path.join(scratch, "cube"), os.path.join(scratch, "ckpt")
    # Late files arrive first: the newest half, then the rest, with a stop in between.
    _link_files(parts[len(parts) // 2 :], inbox)
    stream_trip_cube(spark, inbox, t.zones(), table, ckpt, max_files_per_trigger=2)
    _link_files(parts[: len(parts) // 2], inbox)
    stream_trip_cube(spark, inbox, t.zones(), table, ckpt, max_files_per_trigger=3)
    got = spark.read.parquet(table)
    want = cube_ops.trip_cube(t.trips(), t.zones()).select(*got.columns)
    assert diff([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) is None


def test_stream_zone_summary_survives_restart(spark, scratch):
    folder = tables("sf0.001")
    parts = _split_by_file(spark, folder, os.path.join(scratch, "parts"))
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    t = Tables(spark, folder)
    table, ckpt = os.path.join(scratch, "zones"), os.path.join(scratch, "ckpt")
    _link_files(parts[:3], inbox)
    stream_zone_summary(spark, inbox, t.zones(), table, ckpt)
    _link_files(parts[3:], inbox)
    stream_zone_summary(spark, inbox, t.zones(), table, ckpt, max_files_per_trigger=4)
    got = spark.read.parquet(table)
    want = cube_ops.zone_summary(t.trip_zones(), t.zones()).select(*got.columns)
    assert diff([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) is None


def test_running_stream_can_be_stopped_and_resumed(spark, scratch):
    folder = tables("sf0.001")
    parts = _split_by_file(spark, folder, os.path.join(scratch, "parts"))
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    t = Tables(spark, folder)
    table, ckpt = os.path.join(scratch, "cube"), os.path.join(scratch, "ckpt")
    _link_files(parts[:4], inbox)
    query = stream_trip_cube(spark, inbox, t.zones(), table, ckpt, max_files_per_trigger=1, until_caught_up=False)
    query.processAllAvailable()
    query.stop()
    _link_files(parts[4:], inbox)
    query = stream_trip_cube(spark, inbox, t.zones(), table, ckpt, max_files_per_trigger=5, until_caught_up=False)
    query.processAllAvailable()
    query.stop()
    got = spark.read.parquet(table)
    want = cube_ops.trip_cube(t.trips(), t.zones()).select(*got.columns)
    assert diff([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) is None
