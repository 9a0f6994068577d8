"""Exact search for the largest inner products of whole-number vectors.

A block's vectors are sorted by length and grouped into buckets of similar
length. With a query's present k-th best product, each bucket gets the least
cosine that a better vector in it must have. Above 1, this and all shorter
buckets are done. A high one restricts the vector's share along the query's
largest coordinate, which a sorted list per coordinate answers; a low one only
restricts the length. The products of the vectors that remain are computed.

Products are exact while they fit 53 bits. Null and non-finite vectors take no
part; a zero vector has a product of 0 with all.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.llm.vector_blocks import first_k, search_blocks, usable

BUCKET, COORDINATE_COSINE, SLACK = 512, 0.4, 1e-9


class LengthBuckets:
    """A block's vectors by falling length."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
        lengths = np.sqrt((vectors**2).sum(axis=1))
        order = np.argsort(-lengths, kind="stable")
        self.ids, self.vectors, self.lengths, self.k = ids[order], vectors[order], lengths[order], k
        self.starts = list(range(0, len(ids), BUCKET))
        shares = self.vectors / np.maximum(self.lengths, 1e-300)[:, None]
        self.orders = [np.argsort(shares[s : s + BUCKET], axis=0) for s in self.starts]
        self.sorted = [np.take_along_axis(shares[s : s + BUCKET], o, axis=0) for s, o in zip(self.starts, self.orders)]

    def search(self, query_id: int, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        length = float(np.sqrt(query @ query))
        axis = int(np.abs(query).argmax()) if length else 0
        share = query[axis] / length if length else 0.0
        ids, scores = np.zeros(0, np.int64), np.zeros(0)
        for b, start in enumerate(self.starts):
            stop = min(start + BUCKET, len(self.ids))
            rows = np.arange(start, stop)
            if len(ids) == self.k and length:
                least = scores[-1]
                cosine = least / (length * self.lengths[start]) - SLACK if self.lengths[start] else -1.0
                if cosine > 1 or (least > 0 and not self.lengths[start]):
                    break
                if cosine > COORDINATE_COSINE:
                    spread = np.sqrt(max(0.0, (1 - share * share) * (1 - cosine * cosine))) + SLACK
                    high = 1.0 if share >= cosine else share * cosine + spread
                    low = -1.0 if -share >= cosine else share * cosine - spread
                    values = self.sorted[b][:, axis]
                    rows = start + self.orders[b][np.searchsorted(values, low - SLACK) : np.searchsorted(values, high + SLACK, side="right"), axis]
                elif least > 0:
                    rows = rows[self.lengths[rows] * length >= least * (1 - SLACK)]
            rows = rows[self.ids[rows] != query_id]
            ids, scores = np.concatenate((ids, self.ids[rows])), np.concatenate((scores, self.vectors[rows] @ query))
            best = first_k(ids, -scores, self.k)
            ids, scores = ids[best], scores[best]
        return ids, scores


def whole_numbers(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))


def largest_products(vectors: DataFrame, is_query: Column, k: int, scale: int = 256, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` other vectors with the largest product with each query."""
    rows = vectors.where(usable(vector)).select(F.col(vec_id).cast("long").alias("id"), whole_numbers(F.col(vector), scale).alias("vector"))
    found = search_blocks(rows, is_query, k, lambda ids, matrix: LengthBuckets(ids, matrix, k), ascending=False)
    return found.withColumn("score", F.col("score").cast("long"))
