"""Shared inputs of the runnable jobs.

A ``Workspace`` binds a session to one tables folder. The trip cube is built
from raw trips at most once per workspace and written as a table in the
shared checkpoint folder, so every report plan over it (including the scalar subquery of the
reporting period) reads the small stored aggregate rather than rescanning trips.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ridelens import constants as C
from ridelens.operators import cube as cube_ops
from ridelens.operators.period import filter_scope, reporting_period
from ridelens.sources.tables import Tables
from ridelens.storage import materialize

# Stands for the boroughs that a workspace is set to.
CHOSEN = ()


class Workspace:
    """Lazy, memoised inputs for the reports over one tables folder.

    A stored cube or zone summary can be handed in, so that a refresh run
    builds each aggregate once and every report reads the stored copy. ``boroughs``
    limits the operations and market reports to some of the five boroughs.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        cube: DataFrame | None = None,
        zone_summary: DataFrame | None = None,
        boroughs: Sequence[str] | None = None,
    ):
        self.spark = spark
        self.tables_dir = tables_dir
        self.tables = Tables(spark, tables_dir)
        self._cube = cube
        self._zone_summary = zone_summary
        self.boroughs = boroughs

    def cube(self) -> DataFrame:
        """The hourly cube over all trip rows, materialised once."""
        if self._cube is None:
            self._cube = materialize(cube_ops.trip_cube(self.tables.trips(), self.tables.zones()), "trip_cube")
        return self._cube

    def scope(self, boroughs: Sequence[str] | None = CHOSEN, provider: str | None = C.FOCUS) -> DataFrame:
        """Cube rows of the selected boroughs and provider (None keeps all); by default those the workspace is set to."""
        if boroughs is CHOSEN:
            boroughs = C.BOROUGHS if self.boroughs is None else self.boroughs
        return filter_scope(self.cube(), boroughs, provider)

    def period(self) -> DataFrame:
        """The one-row reporting period over the whole cube."""
        return reporting_period(self.cube())

    def zone_summary(self) -> DataFrame:
        """Per-zone, per-provider trip counts with zone names."""
        if self._zone_summary is not None:
            return self._zone_summary
        return cube_ops.zone_summary(self.tables.trip_zones(), self.tables.zones())
