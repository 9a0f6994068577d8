"""Connected components of a graph given by its links, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.storage import materialize


def _link_to_least(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours (the larger ones, or the smaller ones and itself) to the least of them."""
    if larger:
        around = links.union(links.select("b", "a"))
        least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        out = around.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        near = links.join(least, "a")
        out = near.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
    return out.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def connected(links: DataFrame) -> DataFrame:
    """(id, class_id) of every linked node: the smallest id that it can reach.

    ``links`` has two id columns. Every round halves the paths to the smallest
    id, so the rounds grow with the logarithm of the longest path. No node's
    neighbours are gathered; a hot node costs a minimum, taken before shuffling.
    """
    a, b = (F.col(c) for c in links.columns)
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct()
    links, before = materialize(links, "links"), None
    while True:
        links = materialize(_link_to_least(_link_to_least(links, larger=True), larger=False), "links")
        state = links.agg(F.count("*"), F.sum("b"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("id"), F.col("b").alias("class_id")).union(links.select("b", "b").distinct())
