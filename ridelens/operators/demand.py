"""Demand drivers: weather, holidays, seasonality, weekday spread and search interest.

Inputs are daily or weekly ride totals (a few hundred rows per series) joined
to small dated dimensions; the fits are single-pass aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens import constants as C
from ridelens.functions.columns import dow_label, week_start
from ridelens.functions.fit import line_fit_aggs
from ridelens.functions.regression import factor_rows, fit_factors
from ridelens.operators.operations import rank_within
from ridelens.operators.period import in_span, period_row

FIT_COLUMNS = ("n", "slope", "intercept", "r", "r2", "x_min", "x_max")


def daily_rides(cube: DataFrame) -> DataFrame:
    """Total trip_count per request_date."""
    return cube.groupBy("request_date").agg(F.sum("trip_count").cast("bigint").alias("trips"))


def weekly_rides(cube: DataFrame) -> DataFrame:
    """Total trip_count per Monday week; partial weeks stay."""
    return cube.groupBy(week_start("request_date").alias("week")).agg(F.sum("trip_count").cast("bigint").alias("trips"))


def season_of(d: Column) -> Column:
    """Meteorological season of a date."""
    m = F.month(d)
    return (
        F.when(m.isin(12, 1, 2), F.lit("Winter"))
        .when(m.isin(3, 4, 5), F.lit("Spring"))
        .when(m.isin(6, 7, 8), F.lit("Summer"))
        .when(m.isin(9, 10, 11), F.lit("Fall"))
    )


def weather_classes(df: DataFrame, date: str = "request_date", snow_cm: float = C.SNOW_THRESHOLD_CM) -> DataFrame:
    """Add season (by month), rain ('Rainy' above 0 mm, 'Dry' at 0) and is_snow (above ``snow_cm``)."""
    precip = F.col("precip_mm")
    return df.withColumns(
        {
            "season": season_of(F.col(date)),
            "rain": F.when(precip > 0, F.lit("Rainy")).when(precip.isNotNull(), F.lit("Dry")),
            "is_snow": F.col("snow_cm") > snow_cm,
        }
    )


def join_weather(daily: DataFrame, weather: DataFrame, require: Sequence[str] = ("temp_c", "precip_mm")) -> DataFrame:
    """Inner-join daily rows to the day's weather and drop rows missing any ``require`` value."""
    j = daily.join(weather, daily["request_date"] == weather["date"], "inner").drop("date")
    return j.dropna(subset=list(require)) if require else j


def daily_weather_rides(daily: DataFrame, weather: DataFrame, period: DataFrame, snow_cm: float = C.SNOW_THRESHOLD_CM) -> DataFrame:
    """Daily rides joined with that day's weather inside the reporting span, with weather classes."""
    period = period_row(period)
    j = join_weather(daily, weather.filter(in_span("date", period)), require=())
    j = weather_classes(j, snow_cm=snow_cm)
    return j.select(
        "request_date",
        dow_label(F.weekday("request_date")).alias("dow"),
        "trips",
        "precip_mm",
        "temp_c",
        "snow_cm",
        "season",
        "rain",
        "is_snow",
    )


def line_fit(df: DataFrame, x: str, y: str, min_n: int = 2, by: Sequence[str] = ()) -> DataFrame:
    """Least-squares fit of y on x per series ``by`` (one row without ``by``).

    Series with fewer than ``min_n`` finite pairs give no row. All series are
    fitted in one aggregate.
    """
    return df.groupBy(*by).agg(*line_fit_aggs(x, y)).filter(F.col("n") >= min_n).select(*by, *FIT_COLUMNS)


def temperature_effect(rides_weather: DataFrame, weak_r2: float = C.WEAK_R2) -> DataFrame:
    """Daily rides against maximum temperature, with a verdict that needs R squared above ``weak_r2``."""
    pairs = rides_weather.filter(F.col("temp_c").isNotNull() & F.col("precip_mm").isNotNull())
    fit = line_fit(pairs, "temp_c", "trips")
    verdict = (
        F.when(F.col("r").isNull(), F.lit(None))
        .when(F.col("r2") <= weak_r2, F.lit("weak"))
        .when(F.col("r") > 0, F.lit("positive"))
        .otherwise(F.lit("negative"))
    )
    return fit.withColumn("verdict", verdict.cast("string"))


def rain_effect(rides_weather: DataFrame) -> DataFrame:
    """Daily rides against precipitation, with the sign of the correlation as the verdict."""
    pairs = rides_weather.filter(F.col("temp_c").isNotNull() & F.col("precip_mm").isNotNull())
    fit = line_fit(pairs, "precip_mm", "trips")
    verdict = F.when(F.col("r") > 0, F.lit("positive")).when(F.col("r").isNotNull(), F.lit("negative"))
    return fit.withColumn("verdict", verdict)


def trend_line(fit: DataFrame, points: int = 100) -> DataFrame:
    """``points`` evenly spaced points on a fitted line from x_min to x_max, ends included."""
    i = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i")
    pts = fit.select("slope", "intercept", "x_min", "x_max", i)
    x = F.col("x_min") + F.col("i") * (F.col("x_max") - F.col("x_min")) / F.lit(points - 1)
    return pts.select(F.col("i").cast("int").alias("i"), x.alias("x"), (F.col("slope") * x + F.col("intercept")).alias("y"))


def non_holiday_days(daily: DataFrame, holidays: DataFrame) -> DataFrame:
    """Days that are not on the holiday calendar."""
    dates = holidays.select(F.col("date").alias("request_date")).distinct()
    return daily.join(dates, "request_date", "left_anti")


def weekday_baseline(daily: DataFrame, holidays: DataFrame) -> DataFrame:
    """Median daily rides per weekday over ordinary (non-holiday) days."""
    ordinary = non_holiday_days(daily, holidays)
    return ordinary.groupBy(F.weekday("request_date").alias("day_of_week")).agg(
        F.median("trips").cast("double").alias("baseline"), F.count(F.lit(1)).alias("days")
    )


def holiday_impact(daily: DataFrame, holidays: DataFrame, baseline: DataFrame) -> DataFrame:
    """Each holiday's rides against its weekday's ordinary-day median, as a percent change."""
    h = holidays.join(daily, holidays["date"] == daily["request_date"], "inner")
    h = h.withColumn("day_of_week", F.weekday("date"))
    h = h.join(baseline.select("day_of_week", "baseline"), "day_of_week", "inner").filter(F.col("baseline") != 0)
    h = h.select(
        "name",
        "date",
        dow_label("day_of_week").alias("dow"),
        F.col("trips").cast("bigint").alias("actual"),
        "baseline",
        ((F.col("trips") - F.col("baseline")) / F.col("baseline") * 100.0).alias("pct"),
    )
    return rank_within(h, [], [F.asc("pct"), F.asc("date"), F.asc("name")])


def snow_impact(rides_weather: DataFrame, snow_cm: float = C.SNOW_THRESHOLD_CM) -> DataFrame:
    """Mean daily rides on snow days against other days; no row without snow data."""
    d = rides_weather.filter(F.col("snow_cm").isNotNull())
    snow = F.col("snow_cm") > snow_cm
    t = d.agg(
        F.avg(F.when(snow, F.col("trips"))).alias("avg_snow"),
        F.avg(F.when(~snow, F.col("trips"))).alias("avg_no_snow"),
        F.count_if(snow).alias("snow_days"),
        F.count(F.lit(1)).alias("_n"),
    ).filter(F.col("_n") > 0)
    impact = F.when(
        F.col("avg_snow").isNotNull() & (F.col("avg_no_snow") > 0),
        (F.col("avg_snow") - F.col("avg_no_snow")) / F.col("avg_no_snow") * 100.0,
    )
    return t.select("avg_snow", "avg_no_snow", impact.alias("impact_pct"), "snow_days")


def weekly_precipitation(weather: DataFrame, period: DataFrame) -> DataFrame:
    """Precipitation summed per Monday week inside the reporting span; an all-missing week is 0."""
    w = weather.filter(in_span("date", period_row(period)))
    return w.groupBy(week_start("date").alias("week")).agg(F.coalesce(F.sum("precip_mm"), F.lit(0.0)).alias("precip_mm"))


def align_search_week(week: Column) -> Column:
    """Monday of the week holding label + 1 day: a Sunday label moves to the next day, a Monday stays."""
    return F.trunc(F.date_add(week, 1), "week")


def weekly_search_rides(weekly: DataFrame, search: DataFrame, term: str = "uber", align: bool = True) -> DataFrame:
    """Weekly rides matched with a search term's weekly index; weeks with a missing index drop."""
    wk = align_search_week(F.col("week")) if align else F.col("week")
    s = search.select(wk.alias("week"), F.col(term).alias("interest")).filter(F.col("interest").isNotNull())
    return weekly.join(s, "week", "inner").select("week", "interest", F.col("trips").cast("bigint").alias("trips"))


def search_effect(search_rides: DataFrame, min_weeks: int = C.MIN_SEARCH_WEEKS) -> DataFrame:
    """Weekly rides against the search index; a row only with more than ``min_weeks`` pairs."""
    return line_fit(search_rides, "interest", "trips", min_n=min_weeks + 1)


def weekday_distribution(daily: DataFrame) -> DataFrame:
    """Box-plot statistics of daily rides per weekday.

    Quantile p sits at zero-based position n * p - 0.5, clamped to 0..n-1 and
    interpolated; whiskers end at the last values within 1.5 IQR. The values of
    one weekday are one per calendar day, so sorting them in one array stays small.
    """
    g = daily.groupBy(F.weekday("request_date").alias("day_of_week")).agg(
        F.sort_array(F.collect_list(F.col("trips").cast("bigint"))).alias("v"),
        F.avg("trips").alias("mean"),
    )
    n = F.size("v")

    def q(p: float) -> Column:
        pos = F.least(F.greatest(n * F.lit(p) - F.lit(0.5), F.lit(0.0)), (n - 1).cast("double"))
        lo = F.floor(pos).cast("int")
        hi = F.ceil(pos).cast("int")
        vlo = F.element_at("v", lo + 1).cast("double")
        vhi = F.element_at("v", hi + 1).cast("double")
        return vlo + (pos - lo) * (vhi - vlo)

    g = g.withColumns({"q1": q(0.25), "median": q(0.5), "q3": q(0.75)})
    iqr = F.col("q3") - F.col("q1")
    g = g.withColumns({"_lo": F.col("q1") - 1.5 * iqr, "_hi": F.col("q3") + 1.5 * iqr})
    g = g.withColumns(
        {
            "whisker_low": F.array_min(F.filter("v", lambda x: x >= F.col("_lo"))),
            "whisker_high": F.array_max(F.filter("v", lambda x: x <= F.col("_hi"))),
        }
    )
    outliers = F.size(F.filter("v", lambda x: (x < F.col("whisker_low")) | (x > F.col("whisker_high"))))
    return g.select(
        "day_of_week",
        dow_label("day_of_week").alias("dow"),
        n.cast("bigint").alias("n"),
        "mean",
        F.array_min("v").alias("min"),
        "q1",
        "median",
        "q3",
        F.array_max("v").alias("max"),
        "whisker_low",
        "whisker_high",
        outliers.cast("bigint").alias("n_outliers"),
    )


def weather_gaps(weather: DataFrame, period: DataFrame) -> DataFrame:
    """Reporting days whose weather row is missing or has a missing value."""
    p = period_row(period)
    days = weather.sparkSession.range(1).select(F.explode(F.sequence(p["min_date"], p["max_date"])).alias("date"))
    w = weather.select("date", F.lit(True).alias("has_row"), "precip_mm", "temp_c", "snow_cm")
    j = days.join(w, "date", "left")
    out = j.select(
        "date",
        F.coalesce("has_row", F.lit(False)).alias("has_row"),
        F.col("precip_mm").isNull().alias("missing_precip"),
        F.col("temp_c").isNull().alias("missing_temp"),
        F.col("snow_cm").isNull().alias("missing_snow"),
    )
    return out.filter(~F.col("has_row") | F.col("missing_precip") | F.col("missing_temp") | F.col("missing_snow"))


DRIVERS = ("temp_c", "precip_mm", "snow_cm", "holiday", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


def driver_model(days: DataFrame, holidays: DataFrame) -> DataFrame:
    """One least-squares fit of daily rides on weather, holidays and weekdays together, a row per factor.

    Each coefficient holds with the other factors equal; Monday is the base of the
    weekdays. No rows when the days can't tell the factors apart.
    """
    dates = holidays.select(F.col("date").alias("request_date"), F.lit(1.0).alias("holiday")).distinct()
    full = days.dropna(subset=["temp_c", "precip_mm", "snow_cm"]).join(dates, "request_date", "left").fillna(0.0, ["holiday"])
    weekdays = [(F.col("dow") == d).cast("double").alias(d) for d in DRIVERS[4:]]
    fit = fit_factors(full.select("trips", *DRIVERS[:4], *weekdays), "trips", DRIVERS)
    return factor_rows(fit, DRIVERS).withColumnRenamed("n", "days")
