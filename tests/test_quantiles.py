"""Distributed percentiles against a brute-force computation on small made-up groups."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from ridelens.operators.prepare import attach_borough, decode_providers, wait_seconds
from ridelens.operators import quantiles
from ridelens.operators.quality import fare_per_mile_cap_approx, fare_per_mile_capped, raw_fare_per_mile, wait_time_quantiles
from ridelens.operators.quantiles import approx_quantiles, exact_percentile
from ridelens.sources.tables import Tables
from tests.conftest import tables


def _groups():
    rng = random.Random(7)
    rows = []
    rows += [("hot", rng.lognormvariate(2, 1)) for _ in range(6000)]  # one group holds most rows
    rows += [("ties", float(rng.randint(0, 3))) for _ in range(500)]
    rows += [("one", 4.5)]
    rows += [("two", 1.0), ("two", 3.0)]
    rows += [("nulls", None), ("nulls", 2.0), ("nulls", None)]
    rows += [("empty", None)]
    return rows


def _uneven():
    """A cluster of close values with two far outliers."""
    rng = random.Random(11)
    return [("uneven", 1.0 + rng.random() * 1e-6) for _ in range(3000)] + [("uneven", 1e9), ("uneven", -5.0)]


@pytest.mark.parametrize("accuracy", [10_000, 500, 20])
@pytest.mark.parametrize("p", [0.99, 0.5, 0.0, 1.0])
def test_exact_percentile_matches_numpy(spark, p, accuracy):
    rows = _groups() + _uneven()
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    res = exact_percentile(df, ["g"], "v", p, accuracy)
    got = {r.g: (r.n, r.cap) for r in res.collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        n, cap = got[g]
        assert n == len(vals)
        assert cap == pytest.approx(float(np.percentile(vals, p * 100)), rel=1e-12)


def test_two_repeated_values_are_counted_not_ranked(spark, monkeypatch):
    # The median lies on the border between two values of 10,000 rows each.
    stored = {}
    real = quantiles.materialize
    monkeypatch.setattr(quantiles, "materialize", lambda df, name: stored.setdefault(name, real(df, name)))
    df = spark.range(20_000).select(F.lit("g").alias("g"), (F.col("id") % 2).cast("double").alias("v"))
    assert [tuple(r) for r in exact_percentile(df, ["g"], "v", 0.5).collect()] == [("g", 20_000, 0.5)]
    assert stored["percentile_counts"].count() == 2


def test_trip_scans_are_bounded(spark, monkeypatch):
    trips = Tables(spark, tables("sf0.001")).trips()

    def scans(df):
        return df._jdf.queryExecution().executedPlan().toString().count("fhvhv_trips")

    real, stored = quantiles.materialize, []
    monkeypatch.setattr(quantiles, "materialize", lambda df, name: stored.append(scans(df)) or real(df, name))
    result = fare_per_mile_capped(trips)
    assert stored == [1, 1] and scans(result) == 1
    assert scans(fare_per_mile_cap_approx(trips)) == 1


def test_approx_quantile_rank_bound(spark):
    rows = _groups()
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r._q) for r in approx_quantiles(df, ["g"], "v", [0.5, 0.9], 10000).collect()}
    for g in ("hot", "ties"):
        vals = sorted(v for gg, v in rows if gg == g)
        n, qs = got[g]
        for p, q in zip((0.5, 0.9), qs):
            lo, hi = np.searchsorted(vals, q, "left"), np.searchsorted(vals, q, "right") - 1
            target = p * (n - 1)
            assert q in vals
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_fare_cap_approx_rank_bound(spark):
    trips = Tables(spark, tables("sf0.01")).trips()
    got = {r.source_file: (r.n_values, r.cap) for r in fare_per_mile_cap_approx(trips).collect()}
    vals = raw_fare_per_mile(decode_providers(trips)).filter("raw IS NOT NULL").groupBy("source_file")
    exact = {r.source_file: sorted(r.v) for r in vals.agg(F.collect_list("raw").alias("v")).collect()}
    assert set(got) == set(exact)
    for f, v in exact.items():
        n, cap = got[f]
        assert n == len(v)
        lo, hi = np.searchsorted(v, cap, "left"), np.searchsorted(v, cap, "right") - 1
        target = 0.99 * (n - 1)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_wait_quantiles_rank_bound(spark):
    t = Tables(spark, tables("odd"))
    got = {(r.Borough, r.provider): (r.n, r.p50, r.p90) for r in wait_time_quantiles(t.trips(), t.zones()).collect()}
    kept = decode_providers(t.trips()).filter("request_datetime IS NOT NULL AND pickup_datetime IS NOT NULL")
    kept = attach_borough(kept.withColumn("wait", wait_seconds()), t.zones())
    exact = {(r.Borough, r.provider): sorted(r.v) for r in kept.groupBy("Borough", "provider").agg(F.collect_list("wait").alias("v")).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        n, p50, p90 = got[k]
        assert n == len(v)
        # Half a rank is the closest any single value can be when p * (n - 1) falls between two ranks.
        tol = max(0.01 * n, 0.5)
        for p, q in ((0.5, p50), (0.9, p90)):
            lo, hi = np.searchsorted(v, q, "left"), np.searchsorted(v, q, "right") - 1
            assert lo - tol <= p * (n - 1) <= hi + tol


@settings(max_examples=6, deadline=None)
@given(
    values=st.lists(
        st.one_of(st.sampled_from([0.0, 1.0, 1.0, 2.5, 1e6]), st.floats(-1e3, 1e3, allow_nan=False)),
        min_size=1,
        max_size=400,
    ),
    p=st.sampled_from([0.0, 0.25, 0.5, 0.9, 0.99, 1.0]),
)
def test_percentile_of_tied_values_matches_numpy(spark, values, p):
    rows = [("a" if i % 3 else "b", v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.cap for r in exact_percentile(df, ["g"], "v", p, accuracy=200).collect()}
    for g in {g for g, _ in rows}:
        vals = [v for k, v in rows if k == g]
        assert got[g] == pytest.approx(float(np.percentile(vals, p * 100)), rel=1e-9, abs=1e-9)
