"""Runnable jobs: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def find_job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The job called ``name`` in loads, reports, incremental, streams or refresh."""
    from ridelens.plans import incremental, loads, refresh, reports, streams

    for module in (loads, reports, incremental, streams, refresh):
        job = getattr(module, name, None)
        if callable(job) and getattr(job, "__module__", "") == module.__name__ and not name.startswith("_"):
            return job
    raise KeyError(f"no job named {name!r}")
