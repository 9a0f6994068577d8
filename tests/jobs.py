"""Find a runnable job of the library by its query name."""

from __future__ import annotations

from ridelens.plans import find_job


def job(name: str):
    return find_job(name)
