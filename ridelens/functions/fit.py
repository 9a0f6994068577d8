"""Ordinary least squares as one pass of Spark aggregates.

The fit uses Spark's regression aggregates, which accumulate centred moments
(count, Sxx, Syy, Sxy) in mergeable buffers, so one ``groupBy`` fits any number
of series in a single shuffle of tiny partial states and nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(c: Column) -> Column:
    """The value when it is a finite number, otherwise NULL."""
    d = c.cast("double")
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def line_fit_aggs(x: str | Column, y: str | Column) -> list[Column]:
    """Aggregates of a least-squares line of y on x over rows where both are finite.

    Returns columns n, slope, intercept, r, r2, x_min, x_max, sse. ``r`` is the
    Pearson correlation, NULL when x or y is constant; ``sse`` is the residual
    sum of squares.
    """
    xc = finite(F.col(x) if isinstance(x, str) else x)
    yc = finite(F.col(y) if isinstance(y, str) else y)
    both = xc.isNotNull() & yc.isNotNull()
    xp = F.when(both, xc)
    yp = F.when(both, yc)
    sxx = F.regr_sxx(yp, xp)
    syy = F.regr_syy(yp, xp)
    sxy = F.regr_sxy(yp, xp)
    slope = F.regr_slope(yp, xp)
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    return [
        F.regr_count(yp, xp).alias("n"),
        slope.alias("slope"),
        F.regr_intercept(yp, xp).alias("intercept"),
        r.alias("r"),
        (r * r).alias("r2"),
        F.min(xp).alias("x_min"),
        F.max(xp).alias("x_max"),
        F.greatest(syy - F.coalesce(slope, F.lit(0.0)) * sxy, F.lit(0.0)).alias("sse"),
    ]
