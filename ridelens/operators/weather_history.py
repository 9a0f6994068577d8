"""The weather findings as they stood each time weather was saved.

A date's weather holds from the response that brought it until one that revises
it. Each version meets the rides of its date once and is then counted at all
times of saving in between, so every past state is fitted in one aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens import constants as C
from ridelens.functions.fit import line_fit_aggs
from ridelens.operators.period import in_span, period_row
from ridelens.sources.dimensions import weather_values


def weather_versions(responses: DataFrame) -> DataFrame:
    """(date, fetched_at, until, v, revised): each date's weather from one response to the next that has the date.

    ``until`` is null for the latest; ``revised`` tells whether a value differs from the version before.
    """
    once = weather_values(responses).groupBy("date", "fetched_at").agg(F.any_value("v").alias("v"))  # repeated responses are equal
    of_date = Window.partitionBy("date").orderBy("fetched_at")
    known = F.lag("fetched_at").over(of_date).isNotNull()
    return once.select(
        "date", "fetched_at", F.lead("fetched_at").over(of_date).alias("until"), "v", (known & ~F.col("v").eqNullSafe(F.lag("v").over(of_date))).alias("revised")
    )


def effect_history(daily: DataFrame, responses: DataFrame, period: DataFrame, snow_cm: float = C.SNOW_THRESHOLD_CM) -> DataFrame:
    """One row per time of saving: the fits of daily rides on temperature and rain and the impact of snow, by the weather known then.

    ``revised_dates`` counts the dates whose known weather that response changed.
    """
    saves = responses.select(F.col("fetched_at").alias("saved_at")).distinct()
    versions = weather_versions(responses)
    times = saves.agg(F.collect_list("saved_at")).scalar()  # one per saved response
    valid = F.filter("times", lambda t: (t >= F.col("fetched_at")) & (F.col("until").isNull() | (t < F.col("until"))))
    known = versions.filter(in_span("date", period_row(period))).withColumn("times", times).join(daily, F.col("date") == F.col("request_date"))
    known = known.select(F.explode(valid).alias("saved_at"), "trips", "v.*")

    both = F.col("temp_c").isNotNull() & F.col("precip_mm").isNotNull()
    n, temp_slope, _, _, temp_r2, *_ = line_fit_aggs(F.when(both, F.col("temp_c")), "trips")
    _, rain_slope, *_ = line_fit_aggs(F.when(both, F.col("precip_mm")), "trips")
    on_snow = F.avg(F.when(F.col("snow_cm") > snow_cm, F.col("trips")))
    on_others = F.avg(F.when(F.col("snow_cm") <= snow_cm, F.col("trips")))
    fits = known.groupBy("saved_at").agg(
        n.alias("days"), temp_slope.alias("temp_slope"), temp_r2.alias("temp_r2"), rain_slope.alias("rain_slope"),
        F.when(on_others > 0, (on_snow - on_others) / on_others * 100.0).alias("snow_impact_pct"),
    )
    revised = versions.groupBy(F.col("fetched_at").alias("saved_at")).agg(F.count_if("revised").alias("revised_dates"))
    found = saves.join(fits, "saved_at", "left").join(revised, "saved_at", "left").fillna(0, ["days", "revised_dates"])
    return found.select("saved_at", "days", "revised_dates", "temp_slope", "temp_r2", "rain_slope", "snow_impact_pct")
