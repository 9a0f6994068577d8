"""Physical plan checks: pushdown, pruning, broadcast dimensions, one shuffle, no Python."""

from __future__ import annotations

import re

from ridelens.operators import cube as cube_ops
from ridelens.plans import reports
from ridelens.sources.tables import Tables
from tests.conftest import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cube_plan(spark):
    t = Tables(spark, tables("sf0.001"))
    plan = _plan(cube_ops.trip_cube(t.trips(), t.zones()))
    assert "PushedFilters: [In(hvfhs_license_num, [HV0003,HV0005]), IsNotNull(request_datetime)]" in plan
    assert "BroadcastHashJoin" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    for unused in ("dispatching_base_num", "dropoff_datetime", "DOLocationID", "on_scene_datetime"):
        assert unused not in plan


def test_zone_summary_reads_two_columns(spark):
    t = Tables(spark, tables("sf0.001"))
    plan = _plan(cube_ops.zone_summary(t.trip_zones(), t.zones()))
    assert "ReadSchema: struct<hvfhs_license_num:string,PULocationID:bigint>" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    # The lookup join sits above the aggregate: one row per zone and provider meets it.
    assert plan.index("BroadcastHashJoin") < plan.index("HashAggregate")


def test_dropoff_volume_reads_two_columns(spark):
    plan = _plan(reports.dropoff_zone_volume(spark, tables("sf0.001")))
    assert "ReadSchema: struct<hvfhs_license_num:string,DOLocationID:bigint>" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.index("BroadcastHashJoin") < plan.index("HashAggregate")


def test_congestion_share_reads_four_columns(spark):
    plan = _plan(reports.congestion_trip_share(spark, tables("sf0.001")))
    # Plan text abbreviates long read schemas, so check the scan's column list.
    scanned = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    assert [c.split("#")[0] for c in scanned.split(",")] == [
        "hvfhs_license_num",
        "request_datetime",
        "PULocationID",
        "congestion_surcharge",
    ]
    assert "PushedFilters: [In(hvfhs_license_num, [HV0003,HV0005])" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_zone_change_scans_only_its_two_windows(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)  # the default cuts the list of filters
    try:
        plan = _plan(reports.zone_change(spark, tables("sf0.001")))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = re.search(r"PushedFilters: \[IsNotNull\(request_datetime\).*", plan).group()
    assert "GreaterThanOrEqual(request_datetime,20" in pushed and "LessThan(request_datetime,20" in pushed


def test_reports_run_over_the_stored_cube(spark):
    df = reports.kpi_change(spark, tables("sf0.001"))
    plan = _plan(df)
    assert "fhvhv_trips" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


# Reports that read trip rows directly instead of the stored cube.
TRIP_LEVEL_REPORTS = {
    "zone_daily_cube",
    "zone_weekly_share",
    "zone_change",
    "airport_trip_share_by_zone",
    "borough_flows",
    "dropoff_zone_volume",
    "congestion_trip_share",
    "zone_share",
    "zone_share_map",
    "zone_volume",
    "zone_volume_map",
    "top_zones_by_borough",
}


def test_no_python_or_cartesian_plans_in_reports(spark):
    import inspect

    from ridelens.plans import reports as report_jobs

    folder = tables("sf0.001")
    names = [
        n
        for n, f in inspect.getmembers(report_jobs, inspect.isfunction)
        if f.__module__ == report_jobs.__name__ and not n.startswith("_")
    ]
    assert len(names) > 40
    for name in names:
        plan = _plan(getattr(report_jobs, name)(spark, folder))
        for bad in ("PythonUDF", "EvalPython", "FlatMapGroupsInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (name, bad)
        if name not in TRIP_LEVEL_REPORTS:
            assert "fhvhv_trips" not in plan, name
