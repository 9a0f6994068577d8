"""Unusual days of zones, against a level, a trend and a weekly rhythm that follow the rides day by day.

Each zone has one value per day, so its arrays stay short however many trips there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.operators.period import period_row
from ridelens.storage import materialize

WEEK, START_DAYS = 7, 28
#: How far one day's miss moves the level, the trend and its weekday.
LEVEL, TREND, SEASON = 0.2, 0.01, 0.1
#: A day is unusual if it misses by more rides than this, and by so many times the usual miss.
LEAST_MISS, LEAST_RATIO = 0.5, 3.0


def daily_series(rides: DataFrame, period: DataFrame, by: str) -> DataFrame:
    """(by, first date, rides of every date of the period in order); ``rides`` has (by, date, rides), absent dates count 0."""
    p = period_row(period)
    dates = F.explode(F.sequence(p["min_date"], p["max_date"]))
    grid = rides.select(by).distinct().withColumn("date", dates)
    filled = grid.join(rides, [by, "date"], "left").select(by, F.struct("date", F.coalesce("rides", F.lit(0)).cast("long").alias("rides")).alias("day"))
    days = filled.groupBy(by).agg(F.array_sort(F.collect_list("day")).alias("days"))
    return days.select(by, F.get("days", F.lit(0))["date"].alias("first"), F.transform("days", lambda d: d["rides"]).alias("rides"))


def expected_days(rides: Column) -> Column:
    """For every day after the first four weeks, in order: (rides, expected), the latter from the days before alone."""
    start = F.slice(rides, 1, START_DAYS)
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
    level = total(start) / START_DAYS
    weekday = lambda k: total(F.filter(start, lambda _, i: i % WEEK == k)) / (START_DAYS // WEEK) - level

    def state(level: Column, trend: Column, season: Column, days: Column) -> Column:
        return F.struct(level.alias("level"), trend.alias("trend"), season.alias("season"), days.alias("days"))

    def follow(s: Column, i: Column) -> Column:
        place = i % WEEK
        day = F.struct(F.get(rides, i).alias("rides"), (s["level"] + s["trend"] + F.get(s["season"], place)).alias("expected"))

        def moved(d: Column) -> Column:
            miss = d["rides"] - d["expected"]
            season = F.transform(s["season"], lambda x, k: F.when(k == place, x + SEASON * miss).otherwise(x))
            return state(s["level"] + s["trend"] + LEVEL * miss, s["trend"] + TREND * miss, season, F.concat(s["days"], F.array(d)))

        return F.get(F.transform(F.array(day), moved), F.lit(0))

    none = F.array().cast("array<struct<rides:bigint,expected:double>>")
    first = state(level, F.lit(0.0), F.array(*map(weekday, range(WEEK))), none)
    known = F.aggregate(F.sequence(F.lit(START_DAYS), F.size(rides) - 1), first, follow)["days"]
    return F.when(F.size(rides) > START_DAYS, known).otherwise(none)


def unusual_days(rides: DataFrame, period: DataFrame, by: str) -> DataFrame:
    """Days with far more or fewer rides than expected; ``rides`` has (by, date, rides) for days with any.

    The usual miss is the root mean square of the four weeks of misses before a day, so the first
    eight weeks give no rows. Later rides change no earlier row.
    """
    series = materialize(daily_series(materialize(rides, "daily_rides"), period, by), "daily_series")
    days = series.select(by, "first", F.posexplode(expected_days(F.col("rides"))).alias("place", "day"))
    days = days.select(by, F.date_add("first", F.col("place") + START_DAYS).alias("date"), "place", "day.*")
    miss = F.col("rides") - F.col("expected")
    before = Window.partitionBy(by).orderBy("date").rowsBetween(-START_DAYS, -1)
    days = days.withColumn("usual_miss", F.sqrt(F.avg(miss * miss).over(before)))
    far = (F.abs(miss) > LEAST_MISS) & (F.abs(miss) > LEAST_RATIO * F.col("usual_miss"))
    return days.where((F.col("place") >= START_DAYS) & far).select(by, "date", "rides", "expected", "usual_miss")
