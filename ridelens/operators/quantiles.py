"""Per-group percentiles that stay distributed, for groups of any size.

``approx_quantiles`` reads the values once: Spark's quantile sketch has a fixed
size per group and merges across tasks.

``exact_percentile`` returns the linearly interpolated percentile per group
(sorted v0..v(n-1), position (n - 1) * p) in two reads:

1. A sketch per group encloses the two target ranks in a band [lo, hi].
2. The band's rows are counted per distinct value, and those below it in one
   row of their own. Repeated values fold before the shuffle.
3. The counts are stored in ranges of (group, value). A running sum inside each
   range, on top of the sums of the ranges before it, gives every value's rank,
   so no task holds more than one range, however large a group is.

Spark's own exact ``percentile`` keeps every distinct value of a group in one buffer.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.storage import materialize

DEFAULT_ACCURACY = 10_000

# Even steps from the smallest to the largest value that a sketch is asked for.
STEPS = 400


def approx_quantiles(df: DataFrame, by: Sequence[str], value: str, probs: Sequence[float], accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Exact non-null count ``n`` and, in ``_q``, one value of the group per probability.

    Each value's 0-based rank is near p * (n - 1): the nearest one in groups of
    fewer than ``STEPS`` values, else within n / STEPS. The sketch answers for
    shares of n, so the share in the middle of the wanted rank is looked up.
    """
    n = F.count(value)
    steps = F.percentile_approx(value, [i / STEPS for i in range(STEPS + 1)], accuracy)
    sketch = df.groupBy(*by).agg(n.alias("n"), steps.alias("_steps")).filter(F.col("n") > 0)
    shares = [(F.round((F.col("n") - 1) * F.lit(p)) + 0.5) / F.col("n") for p in probs]
    return sketch.select(*by, "n", F.array(*[F.get("_steps", F.round(s * STEPS).cast("int")) for s in shares]).alias("_q"))


def _bands(vals: DataFrame, by: Sequence[str], p: float, accuracy: int) -> DataFrame:
    """Per group: count ``n`` and two values ``_lo`` and ``_hi`` that enclose the ranks around p * (n - 1).

    The sketch is asked at distances 1, 1/2, 1/4, ... from p. Each group takes the
    smallest distance that covers the sketch's error and a few ranks.
    """
    distances = [2.0**-i for i in range(max(1, int(math.log2(accuracy))))]
    shares = [max(0.0, p - d) for d in distances] + [min(1.0, p + d) for d in distances]
    sketch = vals.groupBy(*by).agg(F.count("_v").alias("n"), F.percentile_approx("_v", shares, accuracy).alias("_s"))
    nearest = F.floor(-F.log2(F.lit(2.0 / accuracy) + F.lit(3.0) / F.col("n")))
    at = F.greatest(F.lit(0), F.least(nearest, F.lit(len(distances) - 1))).cast("int")
    return sketch.select(*by, "n", F.get("_s", at).alias("_lo"), F.get("_s", at + len(distances)).alias("_hi"))


def exact_percentile(df: DataFrame, by: Sequence[str], value: str, p: float, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Exact interpolated ``p`` percentile of ``value`` per group: columns ``by``, n, cap.

    Groups with no non-null value are absent.
    """
    keys = list(by)
    vals = df.select(*keys, F.col(value).alias("_v")).filter(F.col("_v").isNotNull())
    # One row per group, read by the scan below and by the result.
    bands = materialize(_bands(vals, keys, p, accuracy), "percentile_bands")
    inside = vals.join(F.broadcast(bands), keys).filter(F.col("_v") <= F.col("_hi"))
    # Values below the band share the null value, which sorts first.
    counts = inside.groupBy(*keys, F.when(F.col("_v") >= F.col("_lo"), F.col("_v")).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    counts = materialize(counts.repartitionByRange(*keys, "_v").withColumn("_range", F.spark_partition_id()), "percentile_counts")

    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy(*keys, "_range").agg(F.sum("_c").alias("_sum"))
    ranges = ranges.select(*keys, "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    upto = Window.partitionBy(*keys, "_range").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("_end", F.sum("_c").over(upto)).join(ranges, [*keys, "_range"]).join(F.broadcast(bands), keys)

    position = (F.col("n") - 1) * F.lit(p)
    lower = F.floor(position)
    end = F.col("_before") + F.col("_end")

    def holds(rank: Column) -> Column:
        return (end - F.col("_c") <= rank) & (rank < end)

    upper = F.least(lower + 1, F.col("n") - 1)
    found = ranked.groupBy(*keys, "n").agg(
        F.max(F.when(holds(lower), F.col("_v"))).alias("_v0"), F.max(F.when(holds(upper), F.col("_v"))).alias("_v1")
    )
    cap = F.col("_v0") + (position - lower) * (F.col("_v1") - F.col("_v0"))
    missed = F.raise_error(F.lit("the quantile sketch did not enclose the percentile; raise its accuracy"))
    return found.select(*keys, "n", F.when(cap.isNull(), missed).otherwise(cap).alias("cap"))


def cap_column(value: Column, cap: Column) -> Column:
    """The value limited from above by ``cap``; NULL stays NULL."""
    return F.when(value > cap, cap).otherwise(value)
