"""Market-share reports: provider shares by period, week, borough, month and zone,
the wait-time gap grid, price and trip-profile comparisons and zone rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens import constants as C
from ridelens.functions.columns import month_start, ratio, week_start
from ridelens.operators.operations import hour_grid, with_averages
from ridelens.operators.period import in_window, period_row, tag_periods
from ridelens.operators.cube import name_zones
from ridelens.operators.prepare import decode_providers


def _provider_sum(provider: str, measure: str = "trip_count") -> Column:
    return F.coalesce(F.sum(F.when(F.col("provider") == provider, F.col(measure))), F.lit(0)).cast("bigint")


def provider_share(cube: DataFrame, focus: str = C.FOCUS, rival: str = C.RIVAL) -> DataFrame:
    """Whole-period rides and percent share for the two providers (always two rows)."""
    t = cube.agg(_provider_sum(focus).alias("f"), _provider_sum(rival).alias("r"))
    total = F.col("f") + F.col("r")
    rows = F.array(
        F.struct(F.lit(focus).alias("provider"), F.col("f").alias("trips"), ratio("f", total, 100.0).alias("share")),
        F.struct(F.lit(rival).alias("provider"), F.col("r").alias("trips"), ratio("r", total, 100.0).alias("share")),
    )
    return t.select(F.inline(rows))


def share_change(cube: DataFrame, period: DataFrame, focus: str = C.FOCUS, rival: str = C.RIVAL) -> DataFrame:
    """Focus share in the current and previous window (0 for an empty window) and the change in points."""
    p = F.col("provider")
    tag = F.col("period_tag")

    def win(which: str, who: str) -> Column:
        return F.coalesce(F.sum(F.when((tag == which) & (p == who), F.col("trip_count"))), F.lit(0))

    t = tag_periods(cube, period).agg(
        win("cur", focus).alias("cf"), win("cur", rival).alias("cr"), win("prv", focus).alias("pf"), win("prv", rival).alias("pr")
    )
    cur = F.coalesce(ratio("cf", F.col("cf") + F.col("cr"), 100.0), F.lit(0.0))
    prv = F.coalesce(ratio("pf", F.col("pf") + F.col("pr"), 100.0), F.lit(0.0))
    t = t.select(cur.alias("cur_share"), prv.alias("prev_share"))
    delta = F.col("cur_share") - F.col("prev_share")
    return t.select("cur_share", "prev_share", delta.alias("focus_delta_pp"), (-delta).alias("rival_delta_pp"))


def weekly_share(cube: DataFrame, focus: str = C.FOCUS, rival: str = C.RIVAL) -> DataFrame:
    """Providers' rides per Monday week with the focus percent share; partial weeks stay."""
    w = cube.groupBy(week_start("request_date").alias("week")).agg(
        _provider_sum(focus).alias("focus_trips"), _provider_sum(rival).alias("rival_trips")
    )
    w = w.withColumn("total", F.col("focus_trips") + F.col("rival_trips"))
    return w.withColumn("focus_pct", ratio("focus_trips", "total", 100.0))


def latest_share(weekly: DataFrame) -> DataFrame:
    """The latest week whose share is known (no row when none is)."""
    return weekly.filter(F.col("focus_pct").isNotNull()).orderBy(F.desc("week")).limit(1).select("week", "focus_pct")


def zone_share(summary: DataFrame, boroughs: Sequence[str] = C.BOROUGHS, focus: str = C.FOCUS, rival: str = C.RIVAL) -> DataFrame:
    """Providers' rides per pickup zone with the focus share; 50.0 when the zone has no trips."""
    z = (
        summary.filter(F.col("Borough").isin(*boroughs))
        .groupBy("PULocationID")
        .agg(
            F.first("Zone").alias("Zone"),
            F.first("Borough").alias("Borough"),
            _provider_sum(focus).alias("focus_trips"),
            _provider_sum(rival).alias("rival_trips"),
        )
    )
    z = z.withColumn("total", F.col("focus_trips") + F.col("rival_trips"))
    pct = F.when(F.col("total") > 0, F.col("focus_trips") / F.col("total") * 100.0).otherwise(F.lit(50.0))
    return z.withColumn("focus_pct", pct)


def zone_volume(summary: DataFrame, boroughs: Sequence[str] = C.BOROUGHS, focus: str = C.FOCUS) -> DataFrame:
    """Focus rides per pickup zone from the zone summary."""
    z = summary.filter(F.col("Borough").isin(*boroughs) & (F.col("provider") == focus))
    return z.select("LocationID", "Zone", "Borough", "trip_count")


def attach_zone_shapes(df: DataFrame, shapes: DataFrame, key: str = "LocationID") -> DataFrame:
    """Pair zone rows with their boundary geometry (JSON text); zones without a shape drop.

    ``shapes`` is one row per zone, a fixed-size dimension the optimizer broadcasts by size.
    """
    s = shapes.select(F.col("LocationID").alias(key), "geometry")
    return df.join(s, key, "inner")


def borough_share(cube: DataFrame) -> DataFrame:
    """Each provider's percent of its borough's whole-period rides."""
    g = cube.groupBy("Borough", "provider").agg(F.sum("trip_count").cast("bigint").alias("trip_count"))
    g = g.withColumn("total", F.sum("trip_count").over(Window.partitionBy("Borough")).cast("bigint"))
    return g.withColumn("share", ratio("trip_count", "total", 100.0))


def monthly_borough_share(cube: DataFrame, focus: str = C.FOCUS) -> DataFrame:
    """Focus percent of rides per month and borough; groups without focus rows are absent."""
    g = cube.groupBy(month_start("request_date").alias("month"), "Borough", "provider").agg(
        F.sum("trip_count").cast("bigint").alias("trip_count")
    )
    g = g.withColumn("total", F.sum("trip_count").over(Window.partitionBy("month", "Borough")).cast("bigint"))
    g = g.filter(F.col("provider") == focus)
    return g.select("month", "Borough", "trip_count", "total", ratio("trip_count", "total", 100.0).alias("focus_pct"))


def wait_gap(cube: DataFrame, focus: str = C.FOCUS, rival: str = C.RIVAL, floor: float = 0.5) -> DataFrame:
    """Focus minus rival average wait (minutes) in every weekday-hour cell.

    A cell missing either side has gap 0; ``abs_max`` is the largest absolute
    gap over the grid, at least ``floor``.
    """
    p = F.col("provider")

    def avg_wait(who: str) -> Column:
        w = F.sum(F.when(p == who, F.col("wait_time_sum")))
        n = F.sum(F.when(p == who, F.col("trip_count")))
        return ratio(w, n) / 60.0

    cells = cube.groupBy("day_of_week", "request_hour").agg(
        avg_wait(focus).alias("focus_wait"), avg_wait(rival).alias("rival_wait")
    )
    g = hour_grid(cube.sparkSession).join(cells, ["day_of_week", "request_hour"], "left")
    both = F.col("focus_wait").isNotNull() & F.col("rival_wait").isNotNull()
    g = g.withColumn("gap", F.when(both, F.col("focus_wait") - F.col("rival_wait")).otherwise(F.lit(0.0)))
    # The grid has 168 rows, so one window over all of it is small.
    abs_max = F.greatest(F.max(F.abs("gap")).over(Window.partitionBy()), F.lit(floor))
    return g.select("day_of_week", "request_hour", "focus_wait", "rival_wait", "gap", abs_max.alias("abs_max"))


def fare_wait_by_borough(cube: DataFrame) -> DataFrame:
    """Average fare and wait per borough and provider over the whole period."""
    g = cube.groupBy("Borough", "provider").agg(
        F.sum("trip_count").cast("bigint").alias("trips"),
        F.sum("base_fare_sum").alias("fare_sum"),
        F.sum("wait_time_sum").alias("wait_sum"),
    )
    return with_averages(g, miles=False)


def trip_profile(cube: DataFrame) -> DataFrame:
    """Distance, driver pay ratio and airport share per borough and provider."""
    g = cube.groupBy("Borough", "provider").agg(
        F.sum("trip_count").cast("bigint").alias("trips"),
        F.sum("trip_miles_sum").alias("miles_sum"),
        F.sum("driver_pay_sum").alias("driver_pay_sum"),
        F.sum("base_fare_sum").alias("fare_sum"),
        F.sum("airport_trips").cast("bigint").alias("airport_trips"),
    )
    return g.withColumns(
        {
            "avg_miles": ratio("miles_sum", "trips"),
            "driver_ratio": ratio("driver_pay_sum", "fare_sum", 100.0),
            "airport_pct": ratio("airport_trips", "trips", 100.0),
        }
    )


def top_zones(summary: DataFrame, boroughs: Sequence[str] = C.BOROUGHS, k: int = 10) -> DataFrame:
    """The ``k`` busiest pickup zones of each borough by both providers' trips.

    Ties go to the smaller zone id. The ranking window runs per borough over at
    most one row per zone, and Spark pushes the rank limit below the window.
    """
    z = (
        summary.filter(F.col("Borough").isin(*boroughs))
        .groupBy("Borough", "PULocationID")
        .agg(F.first("Zone").alias("Zone"), F.sum("trip_count").cast("bigint").alias("trips"))
    )
    w = Window.partitionBy("Borough").orderBy(F.desc("trips"), F.asc("PULocationID"))
    ranked = z.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("Borough", "rank", "PULocationID", "Zone", "trips")


def _zone_trips(trips: DataFrame) -> DataFrame:
    kept = decode_providers(trips).filter(F.col("request_datetime").isNotNull() & F.col("PULocationID").isNotNull())
    return kept.withColumn("request_date", F.to_date("request_datetime"))


def zone_weekly_share(trips: DataFrame, focus: str = C.FOCUS, rival: str = C.RIVAL) -> DataFrame:
    """Focus share of trips per pickup zone and Monday week, from raw trips."""
    p = F.col("provider")
    z = (
        _zone_trips(trips)
        .groupBy("PULocationID", week_start("request_date").alias("week"))
        .agg(F.count_if(p == focus).alias("focus_trips"), F.count_if(p == rival).alias("rival_trips"))
    )
    z = z.withColumn("total", F.col("focus_trips") + F.col("rival_trips"))
    return z.withColumn("focus_pct", ratio("focus_trips", "total", 100.0))


def zone_daily_rides(trips: DataFrame, provider: str = C.FOCUS) -> DataFrame:
    """One provider's rides per pickup zone and request date, from raw trips."""
    own = _zone_trips(trips).filter(F.col("provider") == provider)
    return own.groupBy("PULocationID", F.col("request_date").alias("date")).agg(F.count(F.lit(1)).alias("rides"))


def zone_change(trips: DataFrame, period: DataFrame) -> DataFrame:
    """Trips per pickup zone and provider in the current and previous window.

    The one-row period is read first: as plain dates, its bounds let the trip
    scan skip everything outside the two windows.
    """
    tag = F.col("period_tag")
    bounds = period.select("prv_start", F.date_add("cur_end", 1).alias("after")).first()
    start, after = (F.lit(d).cast("date").cast(trips.schema["request_datetime"].dataType) for d in (bounds or (None, None)))
    recent = trips.filter((F.col("request_datetime") >= start) & (F.col("request_datetime") < after))
    z = tag_periods(_zone_trips(recent), period)
    g = z.groupBy("PULocationID", "provider").agg(
        F.count_if(tag == "cur").alias("cur"),
        F.count_if(tag == "prv").alias("prev"),
    )
    g = g.filter((F.col("cur") > 0) | (F.col("prev") > 0))
    return g.withColumn("pct", ratio(F.col("cur") - F.col("prev"), "prev", 100.0))


def zone_airport_share(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Airport-fee trips as a percent of rides per pickup zone and provider, with zone names.

    Counts every tracked trip row with a pickup zone, as the zone summary does;
    a positive airport fee marks an airport trip.
    """
    kept = decode_providers(trips).filter(F.col("PULocationID").isNotNull())
    g = kept.groupBy("PULocationID", "provider").agg(
        F.count(F.lit(1)).alias("trips"), F.count_if(F.col("airport_fee") > 0).alias("airport_trips")
    )
    named = name_zones(g.withColumnRenamed("trips", "trip_count"), zones).withColumnRenamed("trip_count", "trips")
    return named.select(
        "PULocationID", "provider", "Borough", "Zone", "trips", "airport_trips",
        ratio("airport_trips", "trips", 100.0).alias("airport_pct"),
    )


def borough_flows(flows: DataFrame, zones: DataFrame) -> DataFrame:
    """Monthly trips from each pickup borough to each drop-off borough, per provider.

    Trips need a request time; a zone id that is missing, absent from the
    lookup or without a borough gives 'Unknown' on that side. The trips are
    reduced to (month, pickup zone, drop-off zone, provider) before the two
    lookups are joined, so the joins see one row per zone pair.
    """
    kept = decode_providers(flows).filter(F.col("request_datetime").isNotNull())
    pairs = kept.groupBy(
        month_start(F.to_date("request_datetime")).alias("month"), "PULocationID", "DOLocationID", "provider"
    ).agg(F.count(F.lit(1)).alias("trips"))
    pu = zones.select(F.col("LocationID").alias("PULocationID"), F.col("Borough").alias("_pu"))
    do = zones.select(F.col("LocationID").alias("DOLocationID"), F.col("Borough").alias("_do"))
    named = pairs.join(pu, "PULocationID", "left").join(do, "DOLocationID", "left")
    named = named.select(
        "month",
        F.coalesce("_pu", F.lit(C.UNKNOWN)).alias("pickup_borough"),
        F.coalesce("_do", F.lit(C.UNKNOWN)).alias("dropoff_borough"),
        "provider",
        "trips",
    )
    g = named.groupBy("month", "pickup_borough", "dropoff_borough", "provider").agg(
        F.sum("trips").cast("bigint").alias("trips")
    )
    out_total = F.sum("trips").over(Window.partitionBy("month", "pickup_borough", "provider"))
    return g.withColumn("share_of_pickups", ratio("trips", out_total, 100.0))


def dropoff_zone_volume(flows: DataFrame, zones: DataFrame) -> DataFrame:
    """Rides per drop-off zone and provider over the whole period, with the zone's borough and name.

    Counts every tracked trip with a drop-off zone. The count combines
    map-side, so a busy zone (an airport) is folded in each task, and the
    lookup joins above the aggregate: one row per zone and provider meets it.
    A zone id absent from the lookup keeps its id with 'Unknown' names.
    """
    kept = decode_providers(flows.select("hvfhs_license_num", "DOLocationID")).filter(F.col("DOLocationID").isNotNull())
    counts = kept.groupBy("DOLocationID", "provider").agg(F.count(F.lit(1)).cast("bigint").alias("trip_count"))
    dim = zones.select("LocationID", F.col("Borough").alias("_borough"), F.col("Zone").alias("_zone"))
    joined = counts.join(dim, counts["DOLocationID"] == dim["LocationID"], "left")
    return joined.select(
        "DOLocationID",
        "provider",
        "trip_count",
        F.coalesce("_borough", F.lit(C.UNKNOWN)).alias("Borough"),
        F.coalesce("_zone", F.lit(C.UNKNOWN)).alias("Zone"),
    )


def congestion_trip_share(trips: DataFrame) -> DataFrame:
    """Trips charged a congestion surcharge per request month, pickup zone and provider, and their percent.

    Counts tracked trips with a request time and a pickup zone; a NULL
    surcharge counts as not charged. Both counts combine map-side, so the
    shuffle carries one row per key and task.
    """
    kept = decode_providers(
        trips.select("hvfhs_license_num", "request_datetime", "PULocationID", "congestion_surcharge")
    ).filter(F.col("request_datetime").isNotNull() & F.col("PULocationID").isNotNull())
    g = kept.groupBy(month_start(F.to_date("request_datetime")).alias("month"), "PULocationID", "provider").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("congestion_surcharge") > 0).alias("congestion_trips"),
    )
    return g.withColumn("congestion_pct", ratio("congestion_trips", "trips", 100.0))


def selection_report(cube: DataFrame, period: DataFrame, boroughs: Sequence[str] = C.BOROUGHS, focus: str = C.FOCUS, rival: str = C.RIVAL) -> DataFrame:
    """Headline figures of every non-empty choice of ``boroughs``: both windows' rides and averages, and the focus share.

    The cube is summed per borough once; choices only add those few rows up.
    """
    row = period_row(period)
    tag = F.when(in_window("request_date", row, "cur"), "cur").when(in_window("request_date", row, "prv"), "prv")
    measures = ("trip_count", "base_fare_sum", "wait_time_sum", "trip_miles_sum")
    tagged = cube.select("Borough", "provider", *measures, tag.alias("tag"))
    sums = tagged.groupBy("Borough", "provider", "tag").agg(*[F.sum(m).alias(m) for m in measures])

    chosen = [F.when(F.col("id").bitwiseAND(F.lit(1 << i)) != 0, b) for i, b in enumerate(boroughs)]
    choices = cube.sparkSession.range(1, 1 << len(boroughs)).select(
        F.concat_ws(", ", *chosen).alias("boroughs"), F.explode(F.array_compact(F.array(*chosen))).alias("Borough")
    )

    def total(who: str, measure: str = "trip_count", which: str | None = None) -> Column:
        inside = (F.col("provider") == who) & (F.col("tag") == which if which else F.lit(True))
        return F.coalesce(F.sum(F.when(inside, F.col(measure))), F.lit(0))

    windows = {"": "cur", "prev_": "prv"}
    aggs = [total(focus, m, w).alias(f"{w}_{m}") for w in windows.values() for m in measures]
    aggs += [total(rival, which=w).alias(f"{w}_rival") for w in windows.values()]
    t = choices.join(sums, "Borough", "left").groupBy("boroughs").agg(*aggs, total(focus).alias("focus"), total(rival).alias("rival"))

    def average(which: str, measure: str, scale: float = 1.0) -> Column:
        return F.coalesce(ratio(f"{which}_{measure}", f"{which}_trip_count", scale), F.lit(0.0))

    def share(which: str) -> Column:
        return F.coalesce(ratio(f"{which}_trip_count", F.col(f"{which}_trip_count") + F.col(f"{which}_rival"), 100.0), F.lit(0.0))

    figures = [
        ("rides", lambda w: F.col(f"{w}_trip_count").cast("bigint")),
        ("avg_fare", lambda w: average(w, "base_fare_sum")),
        ("avg_wait_min", lambda w: average(w, "wait_time_sum", 1 / 60.0)),
        ("avg_miles", lambda w: average(w, "trip_miles_sum")),
    ]
    return t.select(
        "boroughs", *[of(w).alias(prefix + name) for name, of in figures for prefix, w in windows.items()],
        ratio("focus", F.col("focus") + F.col("rival"), 100.0).alias("focus_share"), (share("cur") - share("prv")).alias("focus_delta_pp"),
    )
