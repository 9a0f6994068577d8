"""Reports over single rides: vehicles in use at once, rides that could be shared, and surge pricing.

Each one splits the work by time or counts equal values first, so a busy route
or borough never lies in one task as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.fit import finite
from ridelens.operators.prepare import attach_borough, copies_together, decode_providers
from ridelens.operators.quantiles import exact_percentile
from ridelens.storage import materialize

SECOND = 1_000_000
HOUR = 3600 * SECOND


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _micros(ts: str) -> Column:
    """A wall-clock time as whole microseconds, free of time zones."""
    return ((F.col(ts) - _epoch()).cast("interval second").cast("decimal(20,6)") * SECOND).cast("long")


def _wall_clock(micros: str) -> Column:
    """The wall-clock time of a number of microseconds."""
    return _epoch() + F.make_dt_interval(secs=(F.col(micros).cast("decimal(24,0)") / SECOND).cast("decimal(18,6)"))


def peak_rides(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per date, pickup borough and provider: most rides in progress at once, when first, and hours of riding.

    A ride lasts from its pickup to just before its drop-off. Rides are cut at
    full hours, and each hour's starts and ends are summed up on their own.
    """
    rides = attach_borough(decode_providers(trips), zones)
    rides = rides.select("Borough", "provider", _micros("pickup_datetime").alias("_from"), _micros("dropoff_datetime").alias("_to"))
    rides = rides.filter(F.col("_from") < F.col("_to"))
    last = F.col("_to") - 1
    hours = F.sequence(F.col("_from") - F.pmod("_from", F.lit(HOUR)), last - F.pmod(last, F.lit(HOUR)), F.lit(HOUR).cast("long"))
    parts = rides.select("*", F.explode(hours).alias("_hour"))
    start, end = F.greatest("_from", "_hour"), F.least("_to", F.col("_hour") + HOUR)
    none = F.lit(0).cast("long")
    changes = F.array(
        F.struct(start.alias("_at"), F.lit(1).alias("_change"), (end - start).alias("_length")),
        # The next hour counts its own rides, so an end on the full hour changes nothing in this one.
        F.struct(end.alias("_at"), F.lit(-1).alias("_change"), none.alias("_length")),
    )
    key = ["Borough", "provider", "_hour"]
    moments = parts.select(*key, F.inline(changes)).filter(F.col("_at") < F.col("_hour") + HOUR)
    moments = moments.groupBy(*key, "_at").agg(F.sum("_change").alias("_change"), F.sum("_length").alias("_length"))
    upto = Window.partitionBy(*key).orderBy("_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = moments.withColumn("_rides", F.sum("_change").over(upto))
    days = running.groupBy(F.to_date(_wall_clock("_hour")).alias("date"), "Borough", "provider").agg(
        F.min(F.struct((-F.col("_rides")).alias("less"), F.col("_at").alias("at"))).alias("_top"), F.sum("_length").alias("_length")
    )
    days = days.withColumn("_at", F.col("_top.at"))
    peak = (-F.col("_top.less")).cast("bigint")
    return days.select("date", "Borough", "provider", peak.alias("peak"), _wall_clock("_at").alias("peak_at"), (F.col("_length") / HOUR).alias("ride_hours"))


def pooling_potential(all_columns: DataFrame, zones: DataFrame, minutes: int = 5) -> DataFrame:
    """Per pickup borough and provider: rides, shared ones, and the most pairs that could have shared a vehicle.

    Two rides can pair on the same route when their requests lie at most
    ``minutes`` apart; repeated rows are one ride. Rides whose requests follow
    each other that closely form a run, and neighbours in a run can always pair,
    so a run of n rides gives n // 2 pairs. Runs are formed per hour first and
    then joined, so a busy route is split; the second step sees no more than a
    few runs per hour.
    """
    reach = minutes * 60 * SECOND
    rides = decode_providers(all_columns).dropna(subset=["request_datetime", "PULocationID", "DOLocationID"])
    rides = copies_together(rides).distinct()
    route = ["provider", "PULocationID", "DOLocationID"]
    shared = F.when(F.col("shared_match_flag") == "Y", 1).otherwise(0)
    moments = rides.groupBy(*route, _micros("request_datetime").alias("_first")).agg(F.count(F.lit(1)).alias("_n"), F.sum(shared).alias("_shared"))
    moments = moments.withColumns({"_last": F.col("_first"), "_hour": F.col("_first") - F.pmod("_first", F.lit(HOUR))})

    def join_runs(rows: DataFrame, key: list[str]) -> DataFrame:
        order = Window.partitionBy(*key).orderBy("_first")
        apart = F.coalesce(F.col("_first") - F.lag("_last").over(order) > reach, F.lit(True))
        rows = rows.withColumn("_new", apart.cast("int"))
        rows = rows.withColumn("_run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        sums = [F.sum(c).alias(c) for c in ("_n", "_shared")]
        return rows.groupBy(*key, "_run").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"), *sums).drop("_run")

    runs = join_runs(join_runs(moments, [*route, "_hour"]), route)
    totals = runs.groupBy("provider", "PULocationID").agg(
        F.sum("_n").alias("_n"), F.sum("_shared").alias("_shared"), F.sum(F.floor(F.col("_n") / 2)).alias("_pairs")
    )
    out = attach_borough(totals, zones).groupBy("Borough", "provider").agg(
        F.sum("_n").cast("bigint").alias("rides"), F.sum("_shared").cast("bigint").alias("shared_rides"), F.sum("_pairs").cast("bigint").alias("pairs")
    )
    return out.withColumn("saved_pct", F.col("pairs") / F.col("rides") * 100.0)


def fare_surge(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per pickup borough, provider, weekday and hour: how far fares lie above the median fare of their route.

    Routes without a positive median fare are left out. There are at most as many
    routes as pairs of zones, so their medians stay small however many trips there are.
    """
    fares = decode_providers(trips).withColumn("fare", finite(F.col("base_passenger_fare")))
    fares = fares.dropna(subset=["request_datetime", "PULocationID", "DOLocationID", "fare"])
    route = ["provider", "PULocationID", "DOLocationID"]
    usual = exact_percentile(fares, route, "fare", 0.5).filter(F.col("cap") > 0).select(*route, F.col("cap").alias("usual"))
    cell = ["Borough", "provider", "day_of_week", "request_hour"]
    ratios = attach_borough(fares.join(usual, route), zones).select(
        "Borough", "provider", F.weekday("request_datetime").alias("day_of_week"), F.hour("request_datetime").alias("request_hour"),
        (F.col("fare") / F.col("usual")).alias("ratio"),
    )
    ratios = materialize(ratios, "fare_ratios")
    middle = exact_percentile(ratios, cell, "ratio", 0.5).select(*cell, F.col("n").cast("bigint").alias("trips"), F.col("cap").alias("ratio_p50"))
    high = exact_percentile(ratios, cell, "ratio", 0.9).select(*cell, F.col("cap").alias("ratio_p90"))
    return middle.join(high, cell)
