"""Scalar column expressions.

All helpers return native Spark expressions so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelens import constants as C


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so that comparisons and sums treat it as missing."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def ratio(num: str | Column, den: str | Column, scale: float = 1.0) -> Column:
    """num / den * scale, NULL when the denominator is 0 or NULL."""
    out = F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
    return out * F.lit(scale) if scale != 1.0 else out


def week_start(d: str | Column) -> Column:
    """Monday on or before the date."""
    return F.trunc(_col(d), "week")


def month_start(d: str | Column) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(d), "month")


def month_label(d: str | Column) -> Column:
    """English three-letter month, a space and the year, e.g. 'Mar 2025'."""
    return F.date_format(_col(d), "MMM yyyy")


def dow_label(day_of_week: str | Column) -> Column:
    """'Mon'..'Sun' for a Monday-0 weekday number."""
    labels = F.array(*[F.lit(x) for x in C.DOW_LABELS])
    return F.element_at(labels, _col(day_of_week).cast("int") + 1)


def segment_of_hour(hour: str | Column) -> Column:
    """Time-of-day segment of a request hour (0..23)."""
    h = _col(hour)
    return (
        F.when(h.between(7, 9), F.lit(C.SEGMENT_AM_RUSH))
        .when(h.between(16, 19), F.lit(C.SEGMENT_PM_RUSH))
        .when(h.isin(22, 23, 0, 1, 2), F.lit(C.SEGMENT_LATE_NIGHT))
        .when(h.between(10, 15), F.lit(C.SEGMENT_MIDDAY))
        .when(h.isNotNull(), F.lit(C.SEGMENT_OTHER))
    )


def change_pct(cur: str | Column, prev: str | Column) -> Column:
    """(cur - prev) / |prev| * 100, NULL when prev is 0 or NULL."""
    cur, prev = _col(cur), _col(prev)
    return F.try_divide((cur - prev).cast("double"), F.abs(prev).cast("double")) * F.lit(100.0)


def change_label(pct: str | Column, suffix: str = "% WoW", digits: int = 1) -> Column:
    """Signed percent text such as '+10.0% WoW'; 'N/A' when pct is NULL."""
    p = _col(pct)
    body = F.format_string(f"%.{digits}f", p)
    sign = F.when(p >= 0, F.lit("+")).otherwise(F.lit(""))
    return F.when(p.isNull(), F.lit("N/A")).otherwise(F.concat(sign, body, F.lit(suffix)))


def change_tone(pct: str | Column, inverse: bool | Column = False) -> Column:
    """'normal' for a rise and 'inverse' for a fall, swapped when inverse; 'off' without pct."""
    p = _col(pct)
    inv = inverse if isinstance(inverse, Column) else F.lit(bool(inverse))
    up = p >= 0
    return (
        F.when(p.isNull(), F.lit("off"))
        .when(up != inv, F.lit("normal"))
        .otherwise(F.lit("inverse"))
    )
