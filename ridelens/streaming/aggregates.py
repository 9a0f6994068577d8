"""Continuously maintained cube and zone summary with Structured Streaming.

Trip files dropped into a folder are read as a file stream with the declared
trip schema. The cube (or zone count) is a streaming aggregation whose running
totals live in the state store under the checkpoint, together with the source
progress, so a stopped query resumes where it left off and no file is counted
twice or missed. No watermark is set: a trip requested months before others
still lands in its key. State holds one row per key, and the keys are bounded
by calendar days, boroughs, hours and providers (or zones and providers), not
by trip volume.

After each micro-batch the complete current table is written out from
``foreachBatch``, replacing the previous copy. A batch replayed after a failure
rewrites the same complete table, so the stored copy converges.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ridelens import constants as C
from ridelens.operators import cube as cube_ops
from ridelens.sources.trips import TRIP_SCHEMA, clean_trips


def trip_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Trip rows of every Parquet file arriving under ``source``, NaN read as NULL."""
    reader = spark.readStream.schema(TRIP_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return clean_trips(reader.parquet(source))


def _overwrite(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def _run(result: DataFrame, table: str, checkpoint: str, until_caught_up: bool) -> StreamingQuery:
    writer = (
        result.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_overwrite(table))
    )
    if until_caught_up:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if until_caught_up:
        query.awaitTermination()
    return query


def stream_trip_cube(
    spark: SparkSession,
    source: str,
    zones: DataFrame,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    until_caught_up: bool = True,
    mapping: Mapping[str, str] = C.PROVIDERS,
) -> StreamingQuery:
    """Maintain the hourly cube at ``table`` from trip files arriving under ``source``.

    With ``until_caught_up`` the query processes everything present and stops
    (a scheduled run); otherwise it keeps running and the caller manages it.
    """
    cube = cube_ops.trip_cube(trip_stream(spark, source, max_files_per_trigger), zones, mapping)
    return _run(cube, table, checkpoint, until_caught_up)


def stream_zone_summary(
    spark: SparkSession,
    source: str,
    zones: DataFrame,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    until_caught_up: bool = True,
    mapping: Mapping[str, str] = C.PROVIDERS,
) -> StreamingQuery:
    """Maintain the named zone summary at ``table`` from trip files arriving under ``source``."""
    rows = trip_stream(spark, source, max_files_per_trigger).select("hvfhs_license_num", "PULocationID")
    summary = cube_ops.zone_summary(rows, zones, mapping)
    return _run(summary, table, checkpoint, until_caught_up)
