"""Column-level helpers built from Spark's native functions."""

from ridelens.functions.columns import (
    change_label,
    change_pct,
    change_tone,
    dow_label,
    month_label,
    month_start,
    nan_to_null,
    ratio,
    segment_of_hour,
    strip_ws,
    week_start,
)
from ridelens.functions.fit import line_fit_aggs

__all__ = [
    "change_label",
    "change_pct",
    "change_tone",
    "dow_label",
    "line_fit_aggs",
    "month_label",
    "month_start",
    "nan_to_null",
    "ratio",
    "segment_of_hour",
    "strip_ws",
    "week_start",
]
