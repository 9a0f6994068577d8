"""Next week's rides per borough and hour, learned from the stored cube.

Days are dealt into blocks of seven that end with the reporting period, so each
borough, weekday and hour has one value per block. What a block is expected to
bring follows from earlier blocks alone: the cell's long-run mean, moved to the
borough's recent level. A regression over all past blocks then learns how far
to correct that by the last four weeks, the city-wide rhythm, holidays and weather.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens import constants as C
from ridelens.functions.regression import fit_factors
from ridelens.operators.period import filter_scope, period_row
from ridelens.storage import materialize

#: Blocks behind the long-run mean, and behind the recent level.
LONG, RECENT = 26, 4
#: Share added to each factor's variance, which keeps corrections small while the history is short.
RIDGE = 0.05
FACTORS = ("recent", "rhythm", "rise", "holiday", "rain", "snow", "cold")


def hourly_grid(cube: DataFrame, period: Column, boroughs: Sequence[str], provider: str) -> DataFrame:
    """Rides per borough, date and hour from the first date to a week after the last, 0 when none, with their block."""
    rides = filter_scope(cube, boroughs, provider).groupBy("Borough", "request_date", "request_hour").agg(F.sum("trip_count").alias("rides"))
    start, end = period["min_date"], period["max_date"]
    first = F.date_sub(start, F.pmod(F.datediff(start, period["cur_start"]), F.lit(C.WINDOW_DAYS)))
    days = cube.sparkSession.range(1).select(F.explode(F.sequence(first, F.date_add(end, C.WINDOW_DAYS))).alias("request_date"))
    grid = days.withColumn("request_hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    grid = grid.withColumn("Borough", F.explode(F.array(*map(F.lit, boroughs))))
    block = F.floor(F.datediff("request_date", period["cur_start"]) / C.WINDOW_DAYS).cast("int")
    filled = grid.join(rides, ["Borough", "request_date", "request_hour"], "left").fillna(0, ["rides"])
    return filled.withColumns({"block": block, "day_of_week": F.weekday("request_date")})


def expectations(grid: DataFrame) -> DataFrame:
    """Add what earlier blocks lead to expect: ``typical``, ``expected``, and the factors that come from rides."""

    def before(keys: Sequence[str], blocks: int):
        return Window.partitionBy(*keys).orderBy("block").rowsBetween(-blocks, -1)

    city, borough, cell = ["day_of_week", "request_hour"], ["Borough"], ["Borough", "day_of_week", "request_hour"]
    levels = grid.groupBy("Borough", "block").agg(F.sum("rides").alias("rides")).select(
        "Borough", "block", F.avg("rides").over(before(borough, LONG)).alias("long_level"),
        F.avg("rides").over(before(borough, RECENT)).alias("level"), F.lag("rides").over(Window.partitionBy("Borough").orderBy("block")).alias("last"),
    )
    hours = grid.groupBy(*city, "block").agg(F.sum("rides").alias("rides"))
    whole = Window.partitionBy("block")
    hours = hours.withColumn("usual", F.avg("rides").over(before(city, LONG)))
    hours = hours.select(*city, "block", F.try_divide("usual", F.sum("usual").over(whole)).alias("part"))
    found = grid.withColumns(
        {
            "typical": F.coalesce(F.sum("rides").over(before(cell, RECENT)), F.lit(0)) / RECENT,
            "usual": F.avg("rides").over(before(cell, LONG)),
        }
    )
    found = found.join(levels, ["Borough", "block"]).join(hours, [*city, "block"])
    found = found.withColumn("expected", F.coalesce(F.col("usual") * F.try_divide("level", "long_level"), F.lit(0.0)))
    return found.withColumns(
        {
            "recent": F.col("typical") - F.col("expected"),
            "rhythm": F.coalesce(F.col("part") * F.col("level"), F.lit(0.0)) - F.col("expected"),
            "rise": F.col("expected") * F.coalesce(F.try_divide("last", "level") - 1, F.lit(0.0)),
        }
    )


def with_day_factors(rows: DataFrame, weather: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add each day's holiday and weather, in proportion to the expected rides; unknown weather counts as mild and dry."""
    dates = holidays.select(F.col("date").alias("request_date"), F.lit(1).alias("is_holiday")).distinct()
    known = weather.withColumnRenamed("date", "request_date")
    found = rows.join(known, "request_date", "left").join(dates, "request_date", "left")
    shares = {"holiday": F.col("is_holiday"), "rain": F.col("precip_mm") / 10, "snow": F.col("snow_cm"), "cold": F.greatest(15 - F.col("temp_c"), F.lit(0)) / 10}
    return found.withColumns({name: F.col("expected") * F.coalesce(v, F.lit(0)) for name, v in shares.items()})


def hourly_forecast(
    cube: DataFrame, period: DataFrame, weather: DataFrame, holidays: DataFrame, boroughs: Sequence[str] = C.BOROUGHS, provider: str = C.FOCUS
) -> DataFrame:
    """Forecast rides per borough, date and hour for the last seven days ('test') and the next seven ('next').

    Each window is forecast from the days before it. ``typical`` is the plain mean
    of the four same weekdays before.
    """
    rows = with_day_factors(expectations(hourly_grid(cube, period_row(period), boroughs, provider)), weather, holidays)
    rows = materialize(rows.withColumn("miss", F.col("rides") - F.col("expected")), "hourly_expectations")  # read by the fit and the forecast
    # Block 0 is the last seven days, block 1 the next. A block trains the models of those after it.
    past = F.explode(F.sequence(F.greatest(F.col("block") + 1, F.lit(0)), F.lit(1)))
    learned = rows.filter("block < 1 and expected > 0").withColumn("model", past)
    models = fit_factors(learned, "miss", FACTORS, ["model"], RIDGE).select(F.col("model").alias("block"), "intercept", "coefficients")
    wanted = rows.filter("block >= 0").join(models, "block", "left")
    correction = F.col("intercept") + sum((F.col("coefficients")[i] * F.col(f) for i, f in enumerate(FACTORS)), F.lit(0.0))
    return wanted.select(
        F.when(F.col("block") == 0, "test").otherwise("next").alias("window"),
        "request_date",
        "request_hour",
        "Borough",
        F.when(F.col("block") == 0, F.col("rides")).cast("bigint").alias("actual"),
        "typical",
        # Sums of fractions end in other digits when their parts arrive in another order, so the last ones are dropped.
        F.round(F.greatest(F.col("expected") + F.coalesce(correction, F.lit(0.0)), F.lit(0.0)), 10).alias("forecast"),
    )
