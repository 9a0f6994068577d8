"""Keep the stored cube and zone summary current as monthly trip files arrive.

Each file's rows are reduced to a partial aggregate and merged into the stored
table by key (measures add), so late rows requested in an earlier month land
in existing keys. A ledger of applied files makes every application
idempotent and lets a stopped run resume:

    <store>/data/version=N   one complete table per applied file
    <store>/applied          ledger rows (source_file, version); a row is the commit

A version becomes current only once its ledger row exists, so a run stopped
between writing data and writing the ledger simply redoes that file. The
stored aggregates are small (bounded by calendar days, zones and hours, not by
trip volume), so rewriting one per file is cheap; the cost that grows with the
data is reducing the new file, which reads only that file's rows.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelens import constants as C
from ridelens.operators import cube as cube_ops
from ridelens.sources.tables import Tables
from ridelens.sources.trips import scan_trips
from ridelens.storage import materialize, read_table, run_location


class FileLedgerStore:
    """A stored aggregate updated one source file at a time, with an applied-file ledger."""

    def __init__(self, spark: SparkSession, root: str, merge: Callable[[DataFrame], DataFrame]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.merge = merge
        self._applied: dict[str, int] | None = None
        self._schema: T.StructType | None = None

    @property
    def ledger_path(self) -> str:
        return posixpath.join(self.root, "applied")

    def version_path(self, version: int) -> str:
        return posixpath.join(self.root, "data", f"version={version}")

    def ledger(self) -> DataFrame:
        led = read_table(self.spark, self.ledger_path)
        if led is not None:
            return led
        return self.spark.range(0).select(F.lit("").alias("source_file"), F.lit(0).cast("bigint").alias("version"))

    def applied(self) -> dict[str, int]:
        """Applied files and the version each produced (one small row per file).

        Read from the ledger once; this store's own applications keep it current.
        """
        if self._applied is None:
            self._applied = {r.source_file: r.version for r in self.ledger().collect()}
        return self._applied

    def current_version(self) -> int:
        return max(self.applied().values(), default=0)

    def current(self) -> DataFrame | None:
        """The latest committed table, or None before the first file."""
        v = self.current_version()
        if not v:
            return None
        reader = self.spark.read if self._schema is None else self.spark.read.schema(self._schema)
        table = reader.parquet(self.version_path(v))
        self._schema = table.schema
        return table

    def apply(self, source_file: str, partial: DataFrame) -> bool:
        """Merge one file's partial aggregate; False when the file was applied before."""
        applied = self.applied()
        if source_file in applied:
            return False
        version = max(applied.values(), default=0) + 1
        base = self.current()
        combined = partial if base is None else base.unionByName(partial.select(*base.columns))
        merged = self.merge(combined)
        merged.write.mode("overwrite").parquet(self.version_path(version))
        self._schema = merged.schema
        # Built on the JVM side (no Python rows to ship), one small file per commit.
        entry = self.spark.range(1).select(
            F.lit(source_file).alias("source_file"), F.lit(version).cast("bigint").alias("version")
        )
        entry.write.mode("append").parquet(self.ledger_path)
        applied[source_file] = version
        return True


def file_order(trips: DataFrame) -> list[str]:
    """Distinct source files in name order (one small row per file); rows without a file name are an error."""
    names = [r.source_file for r in trips.select("source_file").distinct().orderBy("source_file").collect()]
    if None in names:
        raise ValueError("some trip rows have no source_file, so their file can't be applied")
    return names


Reader = Callable[[Sequence[str]], DataFrame]


def table_source(trips: DataFrame) -> tuple[list[str], Reader]:
    """The names of all files whose rows are in ``trips``, and a reader for the rows of some of them."""
    return file_order(trips), lambda chosen: trips.filter(F.col("source_file").isin(*chosen))


def trip_source(t: Tables) -> tuple[list[str], Reader]:
    """The same for a tables folder. Published files are listed by name, and only the chosen ones are read."""
    files = t.trip_files()
    if files is None:
        return table_source(t.trips())
    return list(files), lambda chosen: scan_trips(t.spark, [files[n] for n in chosen], name_from_path=True)


def apply_new(store: FileLedgerStore, names: Sequence[str], read: Reader, partial_of: Callable[[DataFrame], DataFrame], repeat_last: bool = True) -> DataFrame:
    """Apply each file of ``names`` in order (and the last once more) and return the stored table.

    ``partial_of`` reduces trip rows to a partial aggregate that keeps
    ``source_file`` as its leading key. Files the ledger does not hold yet are reduced in one scan, grouped by
    source file as well as by key, and that small per-file table is stored;
    each application then merges one file's rows of it into the stored table.
    """
    pending = [n for n in names if n not in store.applied()]
    if pending:
        partials = materialize(partial_of(read(pending)), "file_partials")
        order = [*pending, *names[-1:]] if repeat_last else pending
        for name in order:
            part = partials.filter(F.col("source_file") == name).drop("source_file")
            store.apply(name, part)
    out = store.current()
    if out is None:
        raise ValueError("no trip files to apply")
    return out


def apply_files(
    store: FileLedgerStore, trips: DataFrame, partial_of: Callable[[DataFrame], DataFrame], repeat_last: bool = True
) -> DataFrame:
    """Apply the files whose rows are in ``trips``, as :func:`apply_new` does."""
    return apply_new(store, *table_source(trips), partial_of, repeat_last)


def cube_store(spark: SparkSession, root: str) -> FileLedgerStore:
    """A ledger store holding the hourly cube."""
    return FileLedgerStore(spark, root, cube_ops.merge_cubes)


def zone_summary_store(spark: SparkSession, root: str, zones: DataFrame) -> FileLedgerStore:
    """A ledger store holding the named zone summary."""

    def merge(rows: DataFrame) -> DataFrame:
        counts = rows.groupBy(*C.ZONE_KEYS).agg(F.sum("trip_count").cast("bigint").alias("trip_count"))
        return cube_ops.name_zones(counts, zones)

    return FileLedgerStore(spark, root, merge)


def cube_monthly_upsert(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Apply every trip file to the stored cube in file order, then the last file again.

    Without ``store_root`` a fresh store is started; pass the same root again to
    resume a stopped run, which skips the files its ledger already holds.
    """
    t = Tables(spark, tables_dir)
    zones = t.zones()
    store = cube_store(spark, store_root or run_location(spark, "trip_cube_store"))
    return apply_new(store, *trip_source(t), lambda rows: cube_ops.trip_cube(rows, zones, by=("source_file",)))


def zone_summary_upsert(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Apply every trip file to the stored zone summary in file order, then the last file again.

    Without ``store_root`` a fresh store is started; pass the same root to resume.
    """
    t = Tables(spark, tables_dir)
    zones = t.zones()
    store = zone_summary_store(spark, store_root or run_location(spark, "zone_summary_store"), zones)

    def partial(rows: DataFrame) -> DataFrame:
        return cube_ops.name_zones(cube_ops.zone_counts(rows, by=("source_file",)), zones)

    return apply_new(store, *trip_source(t), partial)
