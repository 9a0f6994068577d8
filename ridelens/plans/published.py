"""Keep the stored tables up to date from a folder of published monthly trip files.

Each run lists the folder, reads the files that no earlier run applied, and
merges them into the stored cube and zone summary, whose measures only add. A
file is found by its name, so applied files may move or go.

    <store>/cube/run=N           the cube after run N
    <store>/zone_summary/run=N   the zone summary after run N
    <store>/files                one row per applied file, with what it brought

A run counts once its rows are in ``files``, which is written last. A run that
was stopped before that is done again in full.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens import constants as C
from ridelens.operators import cube as cube_ops
from ridelens.operators.quality import fare_per_mile_caps
from ridelens.sources.trips import missing_columns, scan_trips, trip_files
from ridelens.storage import materialize, read_table

FILES_SCHEMA = "source_file string, run int, rows long, kept_rows long, cube_trips long, zone_trips long, fare_cap double, missing_columns string"


class PublishedStore:
    """The stored cube, zone summary and list of applied files under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def files(self) -> DataFrame:
        """One row per applied file; empty before the first run."""
        found = read_table(self.spark, posixpath.join(self.root, "files"))
        return self.spark.createDataFrame([], FILES_SCHEMA) if found is None else found

    def _path(self, name: str, run: int) -> str:
        return posixpath.join(self.root, name, f"run={run}")

    def _stored(self, name: str) -> DataFrame | None:
        run = self.files().agg(F.max("run")).first()[0]
        return None if run is None else self.spark.read.parquet(self._path(name, run))

    def cube(self) -> DataFrame | None:
        """The hourly cube over all applied files, or None before the first run."""
        return self._stored("cube")

    def zone_summary(self) -> DataFrame | None:
        """The zone summary over all applied files, or None before the first run."""
        return self._stored("zone_summary")

    def refresh(self, folder: str, zones: DataFrame) -> int:
        """Apply the trip files in ``folder`` that are new, all in one pass; returns how many there were."""
        applied = {r.source_file: r.run for r in self.files().select("source_file", "run").collect()}  # a row per monthly file
        new = {name: path for name, path in trip_files(self.spark, folder).items() if name not in applied}
        if not new:
            return 0
        run = max(applied.values(), default=0) + 1
        trips = scan_trips(self.spark, list(new.values()), name_from_path=True)
        cube = materialize(cube_ops.trip_cube(trips, zones, by=("source_file",)), "file_cubes")
        counts = materialize(cube_ops.zone_counts(trips, by=("source_file",)), "file_zones")

        total = cube.drop("source_file")
        before = self.cube()
        total = total if before is None else total.unionByName(before)
        cube_ops.merge_cubes(total).write.mode("overwrite").parquet(self._path("cube", run))
        held = counts.drop("source_file")
        before = self.zone_summary()
        held = held if before is None else held.unionByName(before.select(*held.columns))
        held = cube_ops.merge_partials(held, C.ZONE_KEYS)
        cube_ops.name_zones(held, zones).write.mode("overwrite").parquet(self._path("zone_summary", run))

        lacking = [(name, run, missing_columns(self.spark, path)) for name, path in new.items()]
        entries = self.spark.createDataFrame(lacking, "source_file string, run int, missing_columns string")
        rows = trips.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col("hvfhs_license_num").isin(*C.PROVIDERS)).alias("kept_rows")
        )
        for part in (
            rows,
            cube.groupBy("source_file").agg(F.sum("trip_count").alias("cube_trips")),
            counts.groupBy("source_file").agg(F.sum("trip_count").alias("zone_trips")),
            fare_per_mile_caps(trips).select("source_file", F.col("cap").alias("fare_cap")),
        ):
            entries = entries.join(part, "source_file", "left")
        entries = entries.fillna(0, ["rows", "kept_rows", "cube_trips", "zone_trips"])
        columns = [c.split()[0] for c in FILES_SCHEMA.split(", ")]
        entries.select(*columns).coalesce(1).write.mode("append").parquet(posixpath.join(self.root, "files"))
        return len(new)
