"""Breaks in weekly series and unusual days against plain loops. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import pytest

from ridelens.operators.breaks import level_breaks
from ridelens.operators.smoothing import unusual_days

MONDAY = dt.date(2025, 1, 6)


def cheapest_split(values: list[float]) -> tuple[int, ...]:
    """The starts of the best split, by trying all of them."""
    n = len(values)
    if n < 8:
        return (0,)
    penalty = math.log(n) * sum((a - b) ** 2 for a, b in itertools.pairwise(values)) / (n - 1)
    tried = []
    for count in range(n // 4):
        for starts in itertools.combinations(range(4, n - 3), count):
            parts = [values[a:b] for a, b in itertools.pairwise((0, *starts, n))]
            if min(map(len, parts)) >= 4:
                tried.append((sum(sum((x - sum(p) / len(p)) ** 2 for x in p) + penalty for p in parts), len(parts), (0, *starts)))
    least = min(tried)[0]
    return min(t[1:] for t in tried if t[0] <= least + 1e-6)[1]


def test_breaks_are_those_of_the_cheapest_split(spark):
    rng = random.Random(5)
    series = {1: [50.0] * 16, 2: [50.0] * 7 + [60.0] * 9, 3: [40.0] * 3, 4: [1.0] * 4 + [9.0] * 3, 5: [70.0], 6: [1.0, 2.0] * 8}
    for i in range(10, 40):
        jump = rng.choice((0, 3, 10))
        series[i] = [50 + jump * (t // rng.choice((5, 6))) % 20 + rng.gauss(0, 1) for t in range(rng.randint(8, 17))]
    rows = [(i, MONDAY + dt.timedelta(7 * (t + t // 6)), v) for i, values in series.items() for t, v in enumerate(values)]
    weekly = spark.createDataFrame([*rows, (1, MONDAY - dt.timedelta(7), None)], "zone int, week date, share double").repartition(4)
    got: dict[int, list] = {}
    for r in sorted(level_breaks(weekly, "zone", "share").collect()):
        got.setdefault(r.zone, []).append(r)
    assert set(got) == set(series) and len(got[1]) == 1 and len(got[2]) == 2
    for i, values in series.items():
        starts, before = cheapest_split(values), None
        weeks = [r[1] for r in rows if r[0] == i]
        assert [r.stretch for r in got[i]] == list(range(1, len(starts) + 1))
        for r, (a, b) in zip(got[i], itertools.pairwise((*starts, len(values)))):
            assert (r.first_week, r.last_week, r.weeks) == (weeks[a], weeks[b - 1], b - a)
            assert r.mean == pytest.approx(sum(values[a:b]) / (b - a))
            assert r.change == (before if before is None else pytest.approx(r.mean - before))
            before = r.mean
    assert level_breaks(weekly.limit(0), "zone", "share").count() == 0


def plain_days(rides: list[int]) -> dict[int, tuple[float, float]]:
    level, trend, misses, found = sum(rides[:28]) / 28, 0.0, [], {}
    season = [sum(rides[k:28:7]) / 4 - level for k in range(7)]
    for i in range(28, len(rides)):
        expected = level + trend + season[i % 7]
        miss = rides[i] - expected
        usual = math.sqrt(sum(m * m for m in misses[-28:]) / 28)
        if i >= 56 and abs(miss) > max(0.5, 3 * usual):
            found[i] = (expected, usual)
        level, trend = level + trend + 0.2 * miss, trend + 0.01 * miss
        season[i % 7] += 0.1 * miss
        misses.append(miss)
    return found


def test_unusual_days_equal_a_plain_loop(spark):
    rng = random.Random(9)
    zones = {z: [max(0, int(rng.gauss(30 + 10 * (i % 7 == 5), 3))) for i in range(120)] for z in range(5)}
    zones[1][80], zones[2][100] = 300, 0
    zones[5] = [0] * 90 + [1] + [0] * 29
    rows = [(z, MONDAY + dt.timedelta(i), n) for z, rides in zones.items() for i, n in enumerate(rides) if n]

    def run(last: int) -> dict:
        period = spark.createDataFrame([(MONDAY, MONDAY + dt.timedelta(last))], "min_date date, max_date date")
        found = unusual_days(spark.createDataFrame(rows, "zone int, date date, rides long"), period, "zone").collect()
        return {(r.zone, (r.date - MONDAY).days): (r.rides, r.expected, r.usual_miss) for r in found}

    got = run(119)
    want = {(z, i): (rides[i], *f) for z, rides in zones.items() for i, f in plain_days(rides).items()}
    assert {(1, 80), (2, 100), (5, 90)} <= set(got) == set(want)
    assert all(got[k] == pytest.approx(want[k]) for k in want)
    assert run(99) == {k: v for k, v in got.items() if k[1] < 100}
    assert run(20) == {}
