"""Every query with reference SQL agrees with DuckDB running that SQL on the same tables."""

from __future__ import annotations

import pytest

from ridelens.plans.reference_sql import reference_queries
from tests.compare import diff, duck_connection
from tests.conftest import tables
from tests.jobs import job

NAMES = sorted(reference_queries())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return tables(request.param)


@pytest.fixture(scope="module")
def duck(folder):
    return duck_connection(folder)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, folder, duck, name):
    got = job(name)(spark, folder)
    res = duck.execute(reference_queries()[name])
    cols = [d[0] for d in res.description]
    assert got.columns == cols
    problem = diff([tuple(r) for r in got.collect()], res.fetchall())
    assert problem is None, problem
