"""Compare a Spark result with reference SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("fhvhv_trips", "taxi_zones", "zone_shapes", "weather_archive", "search_trends", "holiday_dates")


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int | None):
    """A value in one form for both engines, rounded if ``digits`` is given."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if digits is None:
            return v
        return round(v, digits) if abs(v) < 1e6 else float(f"{v:.{digits + 6}g}")
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "__float__") and not isinstance(v, (str, bytes)):
        return _norm(float(v), digits)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) if not isinstance(x, float) else (False, "num", x) for x in row)


def normalise(rows, digits: int = 6):
    """Rows in the order of their rounded values, themselves unrounded."""
    order = sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in (_norm(v, digits) for v in r)))
    return [tuple(_norm(v, None) for v in r) for r in order]


def close(a, b, rel: float = 1e-6) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-6)
    return a == b


def diff(spark_rows, duck_rows, digits: int = 6) -> str | None:
    """None when the two row multisets agree (floats to ``digits`` places), else a description."""
    a, b = normalise(spark_rows, digits), normalise(duck_rows, digits)
    if len(a) != len(b):
        return f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(close(p, q) for p, q in zip(x, y)):
            return f"first difference: spark={x} reference={y}"
    return None
