"""Exact duplicate counts against a brute-force count on made-up rows."""

from __future__ import annotations

import math
import re

import pytest

from ridelens.operators.quality import duplicate_report
from ridelens.plans import loads
from tests.conftest import tables


def _key(row):
    # Grouping semantics: NULL equals NULL, NaN equals NaN, -0.0 equals 0.0.
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else (0.0 if v == 0 else v) for v in row)


def test_duplicates_match_brute_force(spark):
    nan = float("nan")
    rows = [
        ("f1", "HV0003", 1.0, None),
        ("f1", "HV0003", 1.0, None),
        ("f1", "HV0003", nan, 2.0),
        ("f1", "HV0003", nan, 2.0),
        ("f1", "HV0003", -0.0, 2.0),
        ("f1", "HV0003", 0.0, 2.0),
        ("f1", "hv0003", 0.0, 2.0),
        ("f1", "HV0003 ", 0.0, 2.0),
        ("f2", "HV0003", 1.0, None),
        ("f2", None, None, None),
        ("f2", None, None, None),
        ("f2", None, None, None),
    ]
    df = spark.createDataFrame(rows, "source_file string, lic string, miles double, fare double")
    got = {r.source_file: (r.rows, r.distinct_rows, r.extra_copies) for r in duplicate_report(df).collect()}
    want = {}
    for f in ("f1", "f2"):
        mine = [r for r in rows if r[0] == f]
        distinct = len({_key(r) for r in mine})
        want[f] = (len(mine), distinct, len(mine) - distinct)
    assert got == want == {"f1": (8, 5, 3), "f2": (4, 2, 2)}


def test_duplicates_take_one_scan_and_one_shuffle_of_rows(spark):
    df = loads.duplicate_trip_report(spark, tables("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*trip_miles", plan)) == 1


@pytest.mark.parametrize("job", [loads.duplicate_trip_report, loads.pooling_potential])
def test_whole_rows_are_not_held_where_they_are_read(spark, job):
    """Between the scan of the trips and the first shuffle nothing is grouped."""
    plan = job(spark, tables("sf0.001"))._jdf.queryExecution().executedPlan().toString().splitlines()
    scan = next(i for i, line in enumerate(plan) if "FileScan parquet" in line and "trip_miles" in line)
    shuffle = max(i for i, line in enumerate(plan[:scan]) if "Exchange hashpartitioning" in line)
    assert not [line for line in plan[shuffle:scan] if "Aggregate" in line]
