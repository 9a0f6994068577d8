"""Weekly trend smoothing and straight-line forecasts, per series.

Series are keyed by ``by`` (empty for a single series). Weekly tables hold at
most one row per series and week, so every window here spans one series' weeks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens import constants as C
from ridelens.functions.fit import line_fit_aggs
from ridelens.operators.period import period_row


def drop_partial_week(weekly: DataFrame, period: DataFrame, by: Sequence[str] = (), min_days: int = C.MIN_WEEK_DAYS) -> DataFrame:
    """Drop each series' latest week when fewer than ``min_days`` of it fall on or before max_date."""
    max_date = period_row(period)["max_date"]
    latest = weekly.withColumn("_latest", F.max("week").over(Window.partitionBy(*by)))
    short = (F.col("week") == F.col("_latest")) & (F.datediff(max_date, F.col("week")) + 1 < min_days)
    return latest.filter(~short).drop("_latest")


def rolling_mean(weekly: DataFrame, value: str = "trips", size: int = 4, min_periods: int = 2, by: Sequence[str] = ()) -> DataFrame:
    """Mean of ``value`` over this row and the ``size - 1`` rows before it, in week order.

    Rows, not calendar weeks, so a missing week closes up; NULL with fewer than
    ``min_periods`` rows in the frame.
    """
    w = Window.partitionBy(*by).orderBy("week").rowsBetween(-(size - 1), 0)
    mean = F.when(F.count(value).over(w) >= min_periods, F.avg(value).over(w))
    return weekly.withColumn(f"rolling{size}", mean)


def latest_weeks(weekly: DataFrame, n: int = 12, by: Sequence[str] = ()) -> DataFrame:
    """The last ``n`` weeks of each series, or all of them when there are fewer."""
    w = Window.partitionBy(*by).orderBy(F.desc("week"))
    return weekly.withColumn("_recent", F.row_number().over(w)).filter(F.col("_recent") <= n).drop("_recent")


def weekly_forecast(
    weekly: DataFrame, history: int = 12, ahead: int = 4, by: Sequence[str] = (), value: str = "trips"
) -> DataFrame:
    """Straight-line forecast of the next ``ahead`` weeks from the last ``history`` weeks.

    Weeks are numbered x = 0..n-1; the fit is least squares and the band is the
    population standard deviation of the residuals. Series with fewer than two
    weeks give no rows.
    """
    recent = latest_weeks(weekly, history, by)
    x = F.row_number().over(Window.partitionBy(*by).orderBy("week")) - 1
    recent = recent.withColumn("_x", x.cast("double"))
    fit = recent.groupBy(*by).agg(*line_fit_aggs("_x", value), F.max("week").alias("last_week"))
    fit = fit.filter(F.col("n") >= 2).withColumn("band", F.sqrt(F.col("sse") / F.col("n")))
    steps = fit.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(ahead))))
    yhat = F.col("slope") * (F.col("n") - 1 + F.col("step")) + F.col("intercept")
    return steps.select(
        *by,
        F.col("step").cast("int").alias("step"),
        F.date_add("last_week", F.col("step") * 7).alias("week"),
        yhat.alias("yhat"),
        (yhat - F.col("band")).alias("lower"),
        (yhat + F.col("band")).alias("upper"),
    )


def forecast_backtest(weekly: DataFrame, history: int = 12, ahead: int = 4, by: Sequence[str] = (), value: str = "trips") -> DataFrame:
    """How far ``weekly_forecast`` was off, per series and step, had it been made in each past week.

    A forecast is made in every week with ``history - 1`` earlier ones and uses
    nothing later. The naive forecast repeats that week's value.
    """
    order = Window.partitionBy(*by).orderBy("week")
    seen = order.rowsBetween(-(history - 1), 0)
    numbered = weekly.select(*by, "week", F.col(value).cast("double").alias("_y"), F.row_number().over(order).cast("double").alias("_x"))
    slope, intercept = F.regr_slope("_y", "_x").over(seen), F.regr_intercept("_y", "_x").over(seen)
    sse = F.regr_syy("_y", "_x").over(seen) - slope * F.regr_sxy("_y", "_x").over(seen)
    fits = numbered.withColumns({"_slope": slope, "_end": intercept + slope * F.col("_x"), "_band": F.sqrt(F.greatest(sse, F.lit(0.0)) / history)})
    steps = fits.filter(F.col("_x") >= history).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(ahead))))
    made = steps.select(
        *by, "step", F.date_add("week", F.col("step") * 7).alias("week"), F.col("_y").alias("_naive"), "_band",
        (F.col("_end") + F.col("_slope") * F.col("step")).alias("_yhat"),
    )
    miss = F.col("_yhat") - F.col("_y")
    return made.join(numbered.select(*by, "week", "_y"), [*by, "week"]).groupBy(*by, "step").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(miss)).alias("mae"),
        F.avg(miss).alias("bias"),
        F.avg(F.abs(F.col("_naive") - F.col("_y"))).alias("naive_mae"),
        (F.avg((F.abs(miss) <= F.col("_band") + 1e-6).cast("double")) * 100.0).alias("in_band_pct"),
    )
