"""Operations reports over the cube: daily, weekly and monthly roll-ups,
window-over-window KPIs, the weekday-by-hour demand grid and borough rankings.

Every per-trip average is a ratio of sums taken after regrouping; an average
of averages never appears.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.functions.columns import (
    change_label,
    change_pct,
    change_tone,
    dow_label,
    month_label,
    month_start,
    ratio,
    segment_of_hour,
    week_start,
)
from ridelens.operators.period import period_row, tag_periods

SUMS = {
    "trips": "trip_count",
    "fare_sum": "base_fare_sum",
    "wait_sum": "wait_time_sum",
    "miles_sum": "trip_miles_sum",
}


def _sums(names: Sequence[str] = tuple(SUMS)) -> list[Column]:
    return [F.sum(SUMS[n]).alias(n) for n in names]


def with_averages(df: DataFrame, fare: bool = True, wait: bool = True, miles: bool = True) -> DataFrame:
    """Per-trip averages from sums: avg_fare, avg_wait_min, avg_miles (NULL without trips)."""
    cols = {}
    if fare:
        cols["avg_fare"] = ratio("fare_sum", "trips")
    if wait:
        cols["avg_wait_min"] = ratio("wait_sum", "trips") / 60.0
    if miles:
        cols["avg_miles"] = ratio("miles_sum", "trips")
    return df.withColumns(cols)


def daily_metrics(cube: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Daily trips, fare, wait and miles sums and averages per series ``by``."""
    d = cube.groupBy("request_date", *by).agg(*_sums())
    return with_averages(d).select("request_date", *by, *SUMS, "avg_fare", "avg_wait_min", "avg_miles")


def weekly_metrics(cube: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Monday-week trips and sums per series ``by``, with average fare."""
    w = cube.groupBy(week_start("request_date").alias("week"), *by).agg(*_sums())
    return with_averages(w, wait=False, miles=False).select("week", *by, *SUMS, "avg_fare")


def _window_sums() -> list[Column]:
    """Per-window sums over rows tagged by ``tag_periods``; 0 for an empty window."""
    out = []
    for tag in ("cur", "prv"):
        inside = F.col("period_tag") == tag
        for name, src in SUMS.items():
            out.append(F.coalesce(F.sum(F.when(inside, F.col(src))), F.lit(0)).alias(f"{tag}_{name}"))
    return out


def _kpi_rows(sums: DataFrame, by: Sequence[str]) -> DataFrame:
    """Unpivot window sums to rows (metric, cur, prev); averages are 0 without rides."""

    def avg(tag: str, name: str, scale: float = 1.0) -> Column:
        return F.coalesce(ratio(f"{tag}_{name}", f"{tag}_trips", scale), F.lit(0.0))

    metrics = F.array(
        *[
            F.struct(F.lit(m).alias("metric"), cur.alias("cur"), prv.alias("prev"))
            for m, cur, prv in (
                ("rides", F.col("cur_trips").cast("double"), F.col("prv_trips").cast("double")),
                ("avg_fare", avg("cur", "fare_sum"), avg("prv", "fare_sum")),
                ("avg_wait_min", avg("cur", "wait_sum", 1 / 60.0), avg("prv", "wait_sum", 1 / 60.0)),
                ("avg_miles", avg("cur", "miles_sum"), avg("prv", "miles_sum")),
            )
        ]
    )
    return sums.select(*by, F.inline(metrics)).withColumn("pct", change_pct("cur", "prev"))


def kpi_change(cube: DataFrame, period: DataFrame) -> DataFrame:
    """Rides, average fare, wait (minutes) and miles: current against previous window.

    Four rows with the percent change, its label (e.g. '+10.0% WoW') and the
    display tone, which is inverted for wait time.
    """
    sums = tag_periods(cube, period).agg(*_window_sums())
    rows = _kpi_rows(sums, ())
    return rows.select(
        "metric",
        "cur",
        "prev",
        "pct",
        change_label("pct").alias("label"),
        change_tone("pct", F.col("metric") == "avg_wait_min").alias("tone"),
    )


def kpi_change_by_borough(cube: DataFrame, period: DataFrame) -> DataFrame:
    """kpi_change per Borough that has scope rows."""
    present = cube.select("Borough").distinct()
    sums = tag_periods(cube, period).groupBy("Borough").agg(*_window_sums())
    sums = present.join(sums, "Borough", "left").fillna(0)
    return _kpi_rows(sums, ("Borough",)).select("Borough", "metric", "cur", "prev", "pct")


def calendar_buckets(df: DataFrame, date: str = "request_date") -> DataFrame:
    """Add week (Monday), month (first day), month_str ('Mar 2025'), day_of_week (Monday 0) and dow ('Mon')."""
    d = F.col(date)
    return df.withColumns(
        {
            "week": week_start(d),
            "month": month_start(d),
            "month_str": month_label(month_start(d)),
            "day_of_week": F.weekday(d),
            "dow": dow_label(F.weekday(d)),
        }
    )


def weekday_hour_grid(df: DataFrame, value: str, wide: bool = False) -> DataFrame:
    """Complete a (day_of_week, request_hour, value) table to all 168 cells, gaps as 0.

    Rows are labelled 'Mon'..'Sun'. With ``wide`` the result has one row per
    weekday and one column per hour ("0".."23"), pivoted on explicit values.
    """
    cells = df.select("day_of_week", "request_hour", F.col(value).alias("_v"))
    g = hour_grid(df.sparkSession).join(cells, ["day_of_week", "request_hour"], "left")
    g = g.select("day_of_week", dow_label("day_of_week").alias("dow"), "request_hour", F.coalesce("_v", F.lit(0)).alias(value))
    if not wide:
        return g
    return g.groupBy("day_of_week", "dow").pivot("request_hour", list(range(24))).agg(F.first(value))


def order_report(df: DataFrame, keys: Sequence[str | Column], categories: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """Add a 1-based ``position`` ordering a small result by ``keys``.

    A key named in ``categories`` sorts by its place in the given list (for
    example boroughs, weekdays or segments in report order); other keys sort
    ascending with nulls last. Every column is a final tie-break, so the order
    is total.
    """
    categories = categories or {}
    order = []
    for k in keys:
        if isinstance(k, str) and k in categories:
            labels = F.array(*[F.lit(x) for x in categories[k]])
            order.append(F.asc_nulls_last(F.array_position(labels, F.col(k))))
        else:
            order.append(F.asc_nulls_last(k) if isinstance(k, str) else k)
    order += [F.asc_nulls_last(c) for c in df.columns]
    return rank_within(df, [], order)


def hour_grid(spark: SparkSession, boroughs: Sequence[str] | None = None) -> DataFrame:
    """Every weekday-hour cell (168 rows), per borough when ``boroughs`` is given."""
    cells = spark.range(7 * 24).select(
        (F.col("id") / 24).cast("int").alias("day_of_week"), (F.col("id") % 24).cast("int").alias("request_hour")
    )
    if boroughs is None:
        return cells
    return cells.select(F.explode(F.array(*[F.lit(b) for b in boroughs])).alias("Borough"), "*")


def _weeks_in_span(period: DataFrame) -> Column:
    p = period_row(period)
    span = F.datediff(p["max_date"], p["min_date"])
    return F.greatest(F.lit(1), F.floor(span / 7)).cast("double")


def demand_heatmap(cube: DataFrame, period: DataFrame, boroughs: Sequence[str] | None = None) -> DataFrame:
    """Average rides per weekday-hour cell: the cell's trips over whole weeks in the span.

    With ``boroughs`` the grid is produced per borough (168 rows each).
    """
    by = ["Borough"] if boroughs is not None else []
    cells = cube.groupBy(*by, "day_of_week", "request_hour").agg(F.sum("trip_count").alias("trips"))
    grid = hour_grid(cube.sparkSession, boroughs)
    out = grid.join(cells, [*by, "day_of_week", "request_hour"], "left")
    avg = F.coalesce(F.col("trips"), F.lit(0)) / _weeks_in_span(period)
    if boroughs is None:
        return out.select("day_of_week", dow_label("day_of_week").alias("dow"), "request_hour", avg.alias("avg_rides"))
    return out.select("Borough", "day_of_week", "request_hour", avg.alias("avg_rides"))


def weekday_comparison(cube: DataFrame, period: DataFrame) -> DataFrame:
    """Rides per weekday in the current and previous window; always seven rows."""
    tag = F.col("period_tag")
    sums = (
        tag_periods(cube, period)
        .groupBy("day_of_week")
        .agg(
            F.sum(F.when(tag == "cur", F.col("trip_count"))).alias("cur"),
            F.sum(F.when(tag == "prv", F.col("trip_count"))).alias("prev"),
        )
    )
    days = cube.sparkSession.range(7).select(F.col("id").cast("int").alias("day_of_week"))
    out = days.join(sums, "day_of_week", "left")
    return out.select(
        "day_of_week",
        dow_label("day_of_week").alias("dow"),
        F.coalesce("cur", F.lit(0)).cast("bigint").alias("cur"),
        F.coalesce("prev", F.lit(0)).cast("bigint").alias("prev"),
    )


def rank_within(df: DataFrame, part: Sequence[str], order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position within each partition (a small result, ordered by ``order``)."""
    w = Window.partitionBy(*part).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def borough_change(cube: DataFrame, period: DataFrame) -> DataFrame:
    """Per borough: rides, average fare and average wait, current against previous window.

    Boroughs without current-window rows are absent; ``prev`` is NULL without
    previous-window rows. Ranked ascending by the current value per metric.
    """
    cur = F.col("period_tag") == "cur"
    prv = F.col("period_tag") == "prv"
    g = (
        tag_periods(cube, period)
        .groupBy("Borough")
        .agg(
            F.count_if(cur).alias("cur_rows"),
            F.count_if(prv).alias("prv_rows"),
            *[F.sum(F.when(cur, F.col(s))).alias(f"cur_{n}") for n, s in SUMS.items() if n != "miles_sum"],
            *[F.sum(F.when(prv, F.col(s))).alias(f"prv_{n}") for n, s in SUMS.items() if n != "miles_sum"],
        )
        .filter(F.col("cur_rows") > 0)
    )
    has_prev = F.col("prv_rows") > 0

    def pair(metric: str, cur_v: Column, prv_v: Column) -> Column:
        return F.struct(F.lit(metric).alias("metric"), cur_v.alias("cur"), F.when(has_prev, prv_v).alias("prev"))

    rows = g.select(
        "Borough",
        F.inline(
            F.array(
                pair("rides", F.col("cur_trips").cast("double"), F.col("prv_trips").cast("double")),
                pair("avg_fare", ratio("cur_fare_sum", "cur_trips"), ratio("prv_fare_sum", "prv_trips")),
                pair(
                    "avg_wait_min", ratio("cur_wait_sum", "cur_trips") / 60.0, ratio("prv_wait_sum", "prv_trips") / 60.0
                ),
            )
        ),
    ).withColumn("wow", change_pct("cur", "prev"))
    ranked = rank_within(rows, ["metric"], [F.asc_nulls_last("cur"), F.asc("Borough")])
    return ranked.select("metric", "Borough", "cur", "prev", "wow", "position")


def rate_by_borough(cube: DataFrame, measure: str, name: str) -> DataFrame:
    """Flagged trips as a percent of rides per borough, ranked ascending."""
    g = cube.groupBy("Borough").agg(
        F.sum(measure).cast("bigint").alias(name), F.sum("trip_count").cast("bigint").alias("trips")
    )
    g = g.withColumn(f"{name}_pct", ratio(name, "trips", 100.0))
    return rank_within(g, [], [F.asc_nulls_last(f"{name}_pct"), F.asc("Borough")]).select(
        "Borough", name, "trips", f"{name}_pct", "position"
    )


def airport_rate_by_borough(cube: DataFrame) -> DataFrame:
    """Airport trips as a percent of rides per borough, ranked ascending."""
    return rate_by_borough(cube, "airport_trips", "airport")


def shared_rate_by_borough(cube: DataFrame) -> DataFrame:
    """Shared trips as a percent of rides per borough, ranked ascending."""
    return rate_by_borough(cube, "shared_trips", "shared")


def monthly_volume(cube: DataFrame) -> DataFrame:
    """Rides per calendar month; partial months stay unscaled."""
    m = cube.groupBy(month_start("request_date").alias("month")).agg(F.sum("trip_count").cast("bigint").alias("trips"))
    return m.select("month", month_label("month").alias("month_str"), "trips")


def monthly_operations(cube: DataFrame) -> DataFrame:
    """Monthly operating sums and their ratios."""
    m = cube.groupBy(month_start("request_date").alias("month")).agg(
        F.sum("trip_count").cast("bigint").alias("trips"),
        F.sum("base_fare_sum").alias("fare_sum"),
        F.sum("wait_time_sum").alias("wait_sum"),
        F.sum("trip_miles_sum").alias("miles_sum"),
        F.sum("driver_pay_sum").alias("driver_pay_sum"),
        F.sum("airport_trips").cast("bigint").alias("airport_trips"),
        F.sum("shared_trips").cast("bigint").alias("shared_trips"),
    )
    m = with_averages(m).withColumns(
        {
            "driver_ratio": ratio("driver_pay_sum", "fare_sum", 100.0),
            "airport_pct": ratio("airport_trips", "trips", 100.0),
            "shared_pct": ratio("shared_trips", "trips", 100.0),
        }
    )
    return m.select(
        "month",
        month_label("month").alias("month_str"),
        "trips",
        "fare_sum",
        "wait_sum",
        "miles_sum",
        "driver_pay_sum",
        "airport_trips",
        "shared_trips",
        "avg_fare",
        "avg_wait_min",
        "avg_miles",
        "driver_ratio",
        "airport_pct",
        "shared_pct",
    )


def segment_mix(cube: DataFrame) -> DataFrame:
    """Monthly rides per time-of-day segment and their percent of the month."""
    g = cube.groupBy(month_start("request_date").alias("month"), segment_of_hour("request_hour").alias("segment")).agg(
        F.sum("trip_count").cast("bigint").alias("trip_count")
    )
    total = F.sum("trip_count").over(Window.partitionBy("month")).cast("bigint")
    g = g.withColumn("total", total)
    return g.select("month", "segment", "trip_count", "total", ratio("trip_count", "total", 100.0).alias("share_pct"))


def trip_speed_by_hour(cube: DataFrame) -> DataFrame:
    """Average trip speed per borough, provider, weekday and hour: miles over trip hours, from sums.

    ``avg_mph`` = trip_miles_sum / (trip_time_sum / 3600), NULL when no trip time was recorded.
    """
    g = cube.groupBy("Borough", "provider", "day_of_week", "request_hour").agg(
        F.sum("trip_miles_sum").alias("miles_sum"), F.sum("trip_time_sum").cast("bigint").alias("trip_time_sum")
    )
    return g.withColumn("avg_mph", ratio("miles_sum", F.col("trip_time_sum") / 3600.0))


def tips_congestion_monthly(cube: DataFrame) -> DataFrame:
    """Monthly tips and congestion surcharges per borough and provider, from sums.

    ``avg_tip`` and ``avg_congestion`` are per trip; ``tip_pct`` is tips as a
    percent of base fares. Each is NULL when its denominator is zero.
    """
    g = cube.groupBy(month_start("request_date").alias("month"), "Borough", "provider").agg(
        F.sum("trip_count").cast("bigint").alias("trips"),
        F.sum("base_fare_sum").alias("fare_sum"),
        F.sum("tips_sum").alias("tips_sum"),
        F.sum("congestion_sum").alias("congestion_sum"),
    )
    return g.withColumns(
        {
            "avg_tip": ratio("tips_sum", "trips"),
            "tip_pct": ratio("tips_sum", "fare_sum", 100.0),
            "avg_congestion": ratio("congestion_sum", "trips"),
        }
    )


def driver_pay_per_hour(cube: DataFrame) -> DataFrame:
    """Monthly driver pay per trip and per hour of trip time, per borough and provider.

    ``pay_per_hour`` = driver_pay_sum / (trip_time_sum / 3600), NULL when no
    trip time was recorded; ``pay_per_trip`` is NULL without trips.
    """
    g = cube.groupBy(month_start("request_date").alias("month"), "Borough", "provider").agg(
        F.sum("trip_count").cast("bigint").alias("trips"),
        F.sum("driver_pay_sum").alias("driver_pay_sum"),
        F.sum("trip_time_sum").cast("bigint").alias("trip_time_sum"),
    )
    return g.withColumns(
        {
            "pay_per_trip": ratio("driver_pay_sum", "trips"),
            "pay_per_hour": ratio("driver_pay_sum", F.col("trip_time_sum") / 3600.0),
        }
    )


def segment_wait_by_borough(cube: DataFrame) -> DataFrame:
    """Trips, average wait and average fare per borough, provider and time-of-day segment, from sums."""
    g = cube.groupBy("Borough", "provider", segment_of_hour("request_hour").alias("segment")).agg(
        *_sums(("trips", "fare_sum", "wait_sum"))
    )
    g = with_averages(g.withColumn("trips", F.col("trips").cast("bigint")), miles=False)
    return g.select("Borough", "provider", "segment", "trips", "fare_sum", "wait_sum", "avg_fare", "avg_wait_min")
