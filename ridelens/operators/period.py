"""Reporting period and scope filters.

The reporting period is a one-row DataFrame. Operators read its fields as
scalar subqueries (``DataFrame.scalar()``), which Spark evaluates once and
inlines as a literal, so no cross join and no driver round trip is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens import constants as C


def daily_totals(cube: DataFrame) -> DataFrame:
    """Total trip_count per request_date over the whole cube."""
    return cube.groupBy("request_date").agg(F.sum("trip_count").alias("trips"))


def reporting_period(cube: DataFrame, stub_ratio: float = C.STUB_DAY_RATIO, days: int = C.WINDOW_DAYS) -> DataFrame:
    """First and last usable day and the two trailing windows, as one row.

    The last day moves back once when its total is under ``stub_ratio`` times
    the median daily total (the median includes that day). The current window
    is the ``days`` days ending at ``max_date``, the previous one the ``days``
    before it.
    """
    d = daily_totals(cube)
    stats = d.agg(
        F.min("request_date").alias("min_date"),
        F.max("request_date").alias("last"),
        F.max_by("trips", "request_date").alias("last_trips"),
        F.median("trips").alias("typical"),
    )
    max_date = F.when(F.col("last_trips") < F.col("typical") * stub_ratio, F.date_sub("last", 1)).otherwise(
        F.col("last")
    )
    return stats.select(
        "min_date",
        max_date.alias("max_date"),
    ).select(
        "min_date",
        "max_date",
        F.date_sub("max_date", days - 1).alias("cur_start"),
        F.col("max_date").alias("cur_end"),
        F.date_sub("max_date", 2 * days - 1).alias("prv_start"),
        F.date_sub("max_date", days).alias("prv_end"),
    )


def period_row(period: DataFrame | Column) -> Column:
    """The one-row period as a single struct-valued scalar subquery.

    Build it once per plan and read fields from it, so the plan holds one
    subquery however many bounds it compares against.
    """
    if isinstance(period, Column):
        return period
    return period.select(F.struct(*period.columns)).scalar()


def period_value(period: DataFrame | Column, name: str) -> Column:
    """A field of the period (a DataFrame or a ``period_row`` column)."""
    return period_row(period)[name]


def in_window(date_col: str | Column, period: DataFrame | Column, which: str) -> Column:
    """True when the date lies in the 'cur' or 'prv' window, ends included."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    p = period_row(period)
    return d.between(p[f"{which}_start"], p[f"{which}_end"])


def in_span(date_col: str | Column, period: DataFrame | Column) -> Column:
    """True when the date lies between min_date and max_date, ends included."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    p = period_row(period)
    return d.between(p["min_date"], p["max_date"])


def filter_scope(
    cube: DataFrame, boroughs: Sequence[str] | None = C.BOROUGHS, provider: str | None = None
) -> DataFrame:
    """Rows of the selected boroughs (None keeps every label) and provider (None keeps both)."""
    out = cube
    if boroughs is not None:
        out = out.filter(F.col("Borough").isin(*boroughs))
    if provider is not None:
        out = out.filter(F.col("provider") == provider)
    return out


def tag_periods(df: DataFrame, period: DataFrame | Column, date_col: str = "request_date") -> DataFrame:
    """Keep rows of the two windows and tag them 'cur' or 'prv'."""
    period = period_row(period)
    tag = F.when(in_window(date_col, period, "cur"), F.lit("cur")).when(
        in_window(date_col, period, "prv"), F.lit("prv")
    )
    return df.withColumn("period_tag", tag).filter(F.col("period_tag").isNotNull())
