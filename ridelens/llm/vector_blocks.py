"""Search a stated set of query vectors against all vectors, block by block.

Vectors are dealt into blocks of bounded size by their ids. Every query visits
every block, which is indexed once and then answers its queries as they stream
by; a task holds one block and one batch of queries. Each block returns its best
``k`` for a query, and the best of these are the result.

Equal vectors give equal scores, so of each only the ``k + 1`` smallest ids can
be in a result; the rest are left out before the search. Vectors are compared
only with vectors of the same length. Vectors that are null or hold null or
non-finite components take no part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 8192
FOUND = "query_id long, vec_id long, score double"


class BlockIndex(Protocol):
    def search(self, query_id: int, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the block's best vectors for a query, itself left out."""


def usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    wrong = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & ~wrong, F.lit(False))


def search_blocks(
    vectors: DataFrame, is_query: Column, k: int, index: Callable[[np.ndarray, np.ndarray], BlockIndex], ascending: bool
) -> DataFrame:
    """(query_id, rank, vec_id, score) of each query's ``k`` best, ties to the smaller id; ``vectors`` has (id, vector)."""
    least = Window.partitionBy("vector").orderBy("id")
    kept = vectors.withColumn("n", F.row_number().over(least)).where(F.col("n") <= k + 1).drop("n")
    blocks = max(1, -(-vectors.count() // ROWS_PER_BLOCK))
    size = F.size("vector").alias("size")
    held = kept.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), size, F.lit(0).alias("query"), "id", "vector")
    asked = vectors.where(is_query).select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), size, F.lit(1).alias("query"), "id", "vector")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, parts, built = None, [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("block", "size", "query")], axis=1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), batch.num_rows]
            found = []
            for a, b in zip(cuts, cuts[1:]):
                block, length, query = keys[a].tolist()
                ids = batch.column("id").slice(a, b - a).to_numpy(zero_copy_only=False)
                matrix = batch.column("vector").slice(a, b - a).flatten().to_numpy(zero_copy_only=False).reshape(b - a, length).astype(np.float64)
                if (block, length) != key:
                    key, parts, built = (block, length), [], None
                if not query:
                    parts.append((ids, matrix))
                elif parts:
                    built = built or index(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]))
                    for q, vector in zip(ids.tolist(), matrix):
                        near, scores = built.search(q, vector)
                        found.append((np.full(len(near), q), near, scores))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["query_id", "vec_id", "score"])

    dealt = held.union(asked).repartition(blocks, "block").sortWithinPartitions("block", "size", "query")
    best = Window.partitionBy("query_id").orderBy(F.col("score") if ascending else F.desc("score"), "vec_id")
    ranked = dealt.mapInArrow(run, FOUND).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def first_k(ids: np.ndarray, order_by: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` smallest values, ties to the smaller id."""
    return np.lexsort((ids, order_by))[:k]
