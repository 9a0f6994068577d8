"""Fares and routes over any run of days, from one small stored row per day.

Medians and distinct counts can't be added up like sums. A day's row therefore
holds sketches that merge: one of the fares, which answers any quantile with a
rank error below one percent, and one of the routes, which answers their number
to within about one percent. Both are exact for few values, and their size is
bounded however many trips a day has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens import constants as C
from ridelens.functions.fit import finite
from ridelens.operators.prepare import attach_borough, decode_providers

#: Sizes of the fare and the route sketch; more is more exact.
FARE_SKETCH, ROUTE_SKETCH = 400, 14
KEYS = ("date", "Borough", "provider")


def daily_summaries(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """(date, Borough, provider, trips, fares, routes) of all tracked trips with a request time.

    A route is a pickup zone with a drop-off zone; trips that lack one count as
    trips alone, and so do those without a fare.
    """
    kept = decode_providers(trips).filter(F.col("request_datetime").isNotNull())
    kept = attach_borough(kept.withColumn("date", F.to_date("request_datetime")), zones)
    route = F.when(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull(), F.concat_ws(">", "PULocationID", "DOLocationID"))
    return kept.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("trips"),
        F.kll_sketch_agg_double(finite(F.col("base_passenger_fare")), FARE_SKETCH).alias("fares"),
        F.hll_sketch_agg(route, ROUTE_SKETCH).alias("routes"),
    )


def merged(summaries: DataFrame, by: Sequence[str]) -> DataFrame:
    """One summary per group ``by`` of any number of them."""
    return summaries.groupBy(*by).agg(
        F.sum("trips").alias("trips"), F.kll_merge_agg_double("fares", FARE_SKETCH).alias("fares"), F.hll_union_agg("routes").alias("routes")
    )


def rolling(summaries: DataFrame, weeks: int = 4) -> DataFrame:
    """The merged summary of the ``weeks`` that end on each date.

    Days are merged into weeks first and these into longer runs, so that each
    summary is merged 7 + ``weeks`` times and not on every day of the run.
    """
    for count, step in ((C.WINDOW_DAYS, 1), (weeks, C.WINDOW_DAYS)):
        later = F.explode(F.sequence(F.lit(0), F.lit((count - 1) * step), F.lit(step)))
        spread = summaries.withColumn("_days", later).withColumn("date", F.date_add("date", F.col("_days"))).drop("_days")
        summaries = merged(spread, KEYS)
    return summaries


def fare_quantile(p: float) -> Column:
    """The fare at the share ``p`` of the ranks, or null without fares."""
    return F.when(F.kll_sketch_get_n_double("fares") > 0, F.kll_sketch_get_quantile_double("fares", F.lit(p)))


def fares_and_routes(summaries: DataFrame) -> DataFrame:
    """Add the median fare, the 90th-percentile fare and the number of routes, and leave out the sketches."""
    found = summaries.withColumns({"fare_p50": fare_quantile(0.5), "fare_p90": fare_quantile(0.9), "route_count": F.hll_sketch_estimate("routes")})
    return found.drop("fares", "routes").withColumnRenamed("route_count", "routes")
