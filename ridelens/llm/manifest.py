"""A Merkle manifest of a table: digests that prove each row's content.

Every row is a leaf. The leaves of a group, in the order of their ids, are
hashed eight at a time into parents, these again, and so on up to the group's
subroot; the subroots, in the order of their groups, likewise up to the root.
A row's proof holds the digests beside its path, so the root can be recomputed
from the row and its proof alone.

Rows are numbered across the cluster: they are dealt out in ranges, numbered
within each, and moved up by the sizes of earlier ranges. On each level, lag and
lead columns with fixed offsets, masked by a node's slot in its run and by the
run's length, supply its siblings, and the first child of a run hashes the
parent. Windows span STRETCH nodes, so a group may hold most rows of the table.

A null group is a group of its own and comes first. Rows with equal ids are
ordered by their digests. An empty table has an empty manifest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.storage import materialize

FAN_OUT = 8
#: Nodes in one window, a multiple of FAN_OUT.
STRETCH = 4096
#: Digests left and right of a node, from its leaf up.
NO_PROOF = "cast(array() as array<struct<before: string, after: string>>)"


def row_digest(*values: Column) -> Column:
    """SHA-256 of all values, each written with its length in bytes, a null as ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def numbered(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add each node's place in its ``tree`` (from 0), and the tree's size ``n``."""
    by = ["tree", *order]
    dealt = nodes.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("row", F.monotonically_increasing_id())
    dealt = materialize(dealt.withColumn("range", F.shiftright("row", 33)), "manifest-rows")
    ranges = dealt.groupBy("tree", "range").agg(F.min("row").alias("first"), F.count("*").alias("held"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("held").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.select("tree", "range", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"), F.sum("held").over(tree).alias("n"))
    placed = dealt.join(materialize(ranges, "manifest-ranges"), ["tree", "range"])
    return placed.withColumn("place", F.col("row") + F.col("shift")).drop("row", "range", "shift")


def with_siblings(nodes: DataFrame) -> DataFrame:
    """Add the digests before and after each node in its run, and the parent's to each first child."""
    stretch = Window.partitionBy("tree", F.floor(F.col("place") / STRETCH)).orderBy("place")
    slot = F.col("place") % FAN_OUT
    run = F.least(F.lit(FAN_OUT), F.col("n") - F.col("place") + slot)
    before = [F.when(slot >= k, F.lag("digest", k).over(stretch)) for k in range(FAN_OUT - 1, 0, -1)]
    after = [F.when(slot + k < run, F.lead("digest", k).over(stretch)) for k in range(1, FAN_OUT)]
    found = nodes.withColumns({"before": F.concat_ws("", *before), "after": F.concat_ws("", *after)})
    first = (slot == 0) & (F.col("n") > 1)
    return found.withColumn("parent", F.when(first, F.sha2(F.concat("digest", "after"), 256)))


def levels(nodes: DataFrame) -> list[DataFrame]:
    """The stored nodes of all levels, from the leaves up to the largest tree's top."""
    found = [materialize(with_siblings(nodes), "manifest-level")]
    most = found[0].agg(F.max("n")).first()[0] or 0
    while most > 1:
        up = F.ceil(F.col("n") / FAN_OUT).alias("n")
        parents = found[-1].where("parent is not null").select("tree", F.floor(F.col("place") / FAN_OUT).alias("place"), up, F.col("parent").alias("digest"))
        found.append(materialize(with_siblings(parents), "manifest-level"))
        most = -(-most // FAN_OUT)
    return found


def tops(found: Sequence[DataFrame]) -> DataFrame:
    """The top node of every tree."""
    ends = [level.where("n = 1").select("tree", "digest") for level in found]
    top = ends[0]
    for other in ends[1:]:
        top = top.union(other)
    return top


def with_proofs(found: Sequence[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with the columns of ``above`` (one row per tree), whose ``proof`` is continued down to each leaf."""
    passed = [c for c in above.columns if c not in ("tree", "proof")]
    proofs = None
    for level in reversed(found):
        level = level.drop("parent")
        ended = level.where("n = 1").join(above, "tree")
        if proofs is not None:
            own = F.array(F.struct("before", "after"))
            parents = proofs.select("tree", F.col("place").alias("up"), *passed, "proof")
            inner = level.where("n > 1").withColumn("up", F.floor(F.col("place") / FAN_OUT)).join(parents, ["tree", "up"])
            ended = ended.unionByName(inner.withColumn("proof", F.concat(own, "proof")).drop("up"))
        proofs = ended
    return proofs.drop("before", "after", "n", "place")


def manifest(rows: DataFrame, columns: Sequence[str], row_id: str, group: str, **kept: Column) -> DataFrame:
    """(id, leaf, subroot, root, proof) of every row, and each further column named in ``kept``.

    ``columns`` are the ones whose content is proved, in this order.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))  # sorts null first
    leaf = row_digest(*(F.col(f"`{c}`") for c in columns)).alias("digest")
    carried = [v.alias(f"kept_{k}") for k, v in kept.items()]
    leaves = materialize(rows.select(tree.alias("tree"), F.col(f"`{row_id}`").alias("id"), leaf, *carried), "manifest-leaves")
    trees = levels(numbered(leaves, ["id", "digest"]))
    subroots = tops(trees).select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    joined = levels(numbered(subroots, ["name"]))
    root = tops(joined).select("tree", F.col("digest").alias("root"), F.expr(NO_PROOF).alias("proof"))
    above = with_proofs(joined, root).select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")
    found = with_proofs(trees, materialize(above, "manifest-roots"))
    return found.select(F.col("id").alias(row_id), F.col("digest").alias("leaf"), "subroot", "root", "proof", *(F.col(f"kept_{k}").alias(k) for k in kept))
