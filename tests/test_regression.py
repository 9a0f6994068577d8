"""Least squares on many factors against NumPy, on numbers made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from ridelens.functions.regression import factor_rows, fit_factors

SCHEMA = "g string, a double, b double, c double, y double"
FACTORS = ("a", "b", "c")


def test_fits_equal_numpy(spark):
    rng = np.random.default_rng(5)
    rows, wanted = [], {}
    for g, n in (("far", 200), ("small", 6)):
        x = rng.normal(size=(n, 3)) * [1.0, 1000.0, 0.01] + [1e5, 0, 3]
        y = 2e6 + x @ [3.0, -0.5, 40.0] + rng.normal(size=n)
        rows += [(g, *map(float, r), float(v)) for r, v in zip(x, y)]
        full = np.column_stack([np.ones(n), x])
        wanted[g] = full, y
    rows += [("alike", float(i), 2.0 * i, float(i % 3), float(i)) for i in range(50)]  # b follows a
    rows += [("few", float(i), float(i * i), float(i % 2), 1.0) for i in range(4)]
    rows += [("far", None, 1.0, 1.0, 9e9), ("far", 1.0, 1.0, 1.0, None)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = {(r.g, r.factor): r for r in factor_rows(fit_factors(table, "y", FACTORS, ["g"]), FACTORS, ["g"]).collect()}
    assert {g for g, _ in got} == {"far", "small"}
    for g, (x, y) in wanted.items():
        centre = x.mean(axis=0) * [0, 1, 1, 1]
        solved, *_ = np.linalg.lstsq(x - centre, y, rcond=None)
        solved[0] -= centre @ solved
        left = ((y - x @ solved) ** 2).sum()
        size = np.linalg.norm(x, axis=0)
        errors = np.sqrt(left / (len(y) - 4) * np.diag(np.linalg.inv((x / size).T @ (x / size)))) / size
        for i, f in enumerate(("intercept", *FACTORS)):
            assert got[g, f].coefficient == pytest.approx(solved[i], rel=1e-6)
            assert got[g, f].std_error == pytest.approx(errors[i], rel=1e-4)
            assert got[g, f].n == len(y)
        assert got[g, "a"].r2 == pytest.approx(1 - left / ((y - y.mean()) ** 2).sum())


def test_exact_and_constant_outcomes(spark):
    rows = [("line", float(i), float(i * i), float(i % 3), 4.0 + 2.0 * i) for i in range(20)]
    rows += [("flat", float(i), float(i * i), float(i % 3), 7.0) for i in range(20)]
    got = {(r.g, r.factor): r for r in factor_rows(fit_factors(spark.createDataFrame(rows, SCHEMA), "y", FACTORS, ["g"]), FACTORS, ["g"]).collect()}
    assert got["line", "a"].coefficient == pytest.approx(2.0) and got["line", "a"].r2 == pytest.approx(1.0)
    assert got["flat", "intercept"].coefficient == 7.0 and got["flat", "a"].r2 is None
    assert all(r.std_error == 0 and r.t_value is None for r in got.values())
