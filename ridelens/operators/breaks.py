"""Lasting changes of level in weekly series, by dynamic programming over each series.

A series is cut into stretches so that its values lie close to their stretch's
mean. Every stretch costs a penalty that grows with the noise between
neighbouring weeks, so a noisy series isn't cut for its noise. The best split of
the first i weeks follows from the best splits of fewer weeks. A series has one
value per week, so its arrays stay short however many trips there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.storage import materialize

LEAST_WEEKS = 4
TIE = 1e-6  # costs this close count as equal


def _split(count: Column, starts: Column, cost: Column) -> Column:
    return F.struct(count.alias("count"), starts.alias("starts"), cost.alias("cost"))


def best_starts(totals: Column, weeks: Column, penalty: Column, least: int) -> Column:
    """Where the stretches of the cheapest split start, from 0.

    ``totals`` holds the running sums of the values and of their squares, with a zero in front.
    Of equally cheap splits the one with fewer stretches wins, then the one whose breaks come earlier.
    """

    def spread(start: Column, stop: Column) -> Column:
        low, high = F.get(totals, start), F.get(totals, stop)
        total = high["sum"] - low["sum"]
        return F.greatest(high["squares"] - low["squares"] - total * total / (stop - start), F.lit(0.0))

    def cheapest(done: Column, stop: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), stop - least), lambda j: (j == 0) | (j >= least))
        tried = F.transform(starts, lambda j: F.struct((F.get(done, j)["cost"] + spread(j, stop) + penalty).alias("cost"), j.alias("start")))
        # One-element arrays name a value, so that it is worked out once and not for every candidate.
        known = F.transform(F.array(tried), lambda t: F.struct(t.alias("tried"), (F.array_min(F.transform(t, lambda x: x["cost"])) + TIE).alias("most")))

        def chosen(k: Column) -> Column:
            near = F.filter(k["tried"], lambda t: t["cost"] <= k["most"])
            before = lambda t: F.get(done, t["start"])
            return F.array_min(F.transform(near, lambda t: _split(before(t)["count"] + 1, F.concat(before(t)["starts"], F.array(t["start"])), t["cost"])))

        return F.get(F.transform(known, chosen), F.lit(0))

    none = F.array().cast("array<int>")
    unreachable = _split(F.lit(0), none, F.lit(float("inf")))
    splits = F.aggregate(
        F.sequence(F.lit(1), weeks),
        F.array(_split(F.lit(0), none, F.lit(0.0))),
        lambda done, stop: F.concat(done, F.array(F.when(stop >= least, cheapest(done, stop)).otherwise(unreachable))),
    )
    return F.when(weeks >= 2 * least, F.element_at(splits, -1)["starts"]).otherwise(F.array(F.lit(0)))


def level_breaks(weekly: DataFrame, by: str, value: str, least: int = LEAST_WEEKS) -> DataFrame:
    """One row per stretch of each series in ``weekly`` (by, week, value): its weeks, mean and change from the stretch before.

    Missing weeks and null values are skipped. A series of fewer than two stretches' weeks stays whole.
    """
    whole, order = Window.partitionBy(by), Window.partitionBy(by).orderBy("week")
    rows = weekly.where(F.col(value).isNotNull()).select(by, "week", F.col(value).cast("double").alias("value"))
    rows = rows.withColumns({"away": F.col("value") - F.avg("value").over(whole), "step": F.col("value") - F.lag("value").over(order)})
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({"sum": F.sum("away").over(running), "squares": F.sum(F.col("away") * F.col("away")).over(running)})
    series = rows.groupBy(by).agg(
        F.array_sort(F.collect_list(F.struct("week", "value", "sum", "squares"))).alias("rows"),
        F.coalesce(F.avg(F.col("step") * F.col("step")) / 2, F.lit(0.0)).alias("noise"),
    )
    zero = F.array(F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("squares")))
    totals = F.concat(zero, F.transform("rows", lambda r: F.struct(r["sum"].alias("sum"), r["squares"].alias("squares"))))
    weeks = F.size("rows")
    series = series.select(by, "rows", totals.alias("totals"), weeks.alias("n"), (2 * F.log(weeks) * F.col("noise")).alias("penalty"))
    series = materialize(series, "weekly_series")  # so that no array is built anew for every step
    found = series.select(by, "rows", "n", best_starts(F.col("totals"), F.col("n"), F.col("penalty"), least).alias("starts"))
    found = found.select(by, "rows", "n", "starts", F.posexplode("starts").alias("place", "start"))
    stop = F.coalesce(F.get("starts", F.col("place") + 1), F.col("n"))
    found = found.select(by, (F.col("place") + 1).alias("stretch"), F.slice("rows", F.col("start") + 1, stop - F.col("start")).alias("part"))
    mean = F.aggregate("part", F.lit(0.0), lambda total, r: total + r["value"]) / F.size("part")
    found = found.select(
        by, "stretch", F.get("part", F.lit(0))["week"].alias("first_week"), F.element_at("part", -1)["week"].alias("last_week"),
        F.size("part").cast("long").alias("weeks"), mean.alias("mean"),
    )
    return found.withColumn("change", F.col("mean") - F.lag("mean").over(Window.partitionBy(by).orderBy("stretch")))
