"""The refresh run writes every report, each with the rows the report gives when run alone."""

from __future__ import annotations

import os

from ridelens.plans import refresh
from tests.conftest import tables


def test_refresh_writes_every_report(spark, scratch):
    folder = tables("sf0.001")
    out = os.path.join(scratch, "refresh")
    got = {r.report: (r.rows, r.path) for r in refresh.dashboard_refresh(spark, folder, out).collect()}
    assert set(got) == set(refresh.REFRESH_REPORTS) | {"report_labels"}
    for name in ("kpi_change", "demand_heatmap", "wait_gap", "zone_share_map", "holiday_impact", "weekly_forecast"):
        rows, path = got[name]
        assert path.startswith(out)
        assert rows == refresh.REFRESH_REPORTS[name](spark, folder).count(), name
    assert got["kpi_change"][0] == 4 and got["demand_heatmap"][0] == 168
