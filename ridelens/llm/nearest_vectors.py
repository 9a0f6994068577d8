"""Approximate nearest neighbours by stable random projections.

A block's vectors are projected to a few dimensions with normally distributed
weights and split into a kd-tree. A query visits the leaves by their projected
distance and verifies their vectors at full length. For a vector at distance d,
the squared projected distance over d squared follows a chi-square distribution;
the search stops when a vector closer than the present k-th neighbour would lie
beyond the next leaf with a probability below ``MISS``.

Zero vectors take no part, nor do those that :mod:`vector_blocks` leaves out.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.llm.vector_blocks import first_k, search_blocks, usable

DIMENSIONS, LEAF, MISS = 8, 64, 0.02


def chi_square_bound(dimensions: int, miss: float) -> float:
    """The value that a chi-square variable of an even number of dimensions exceeds with probability ``miss``."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        x = (low + high) / 2
        above = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dimensions // 2))
        low, high = (x, high) if above > miss else (low, x)
    return high


class ProjectedTree:
    """The kd-tree of a block's projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
        self.ids, self.vectors, self.k = ids, vectors, k
        self.weights = np.random.default_rng(7).standard_normal((vectors.shape[1], DIMENSIONS))
        self.bound = chi_square_bound(DIMENSIONS, MISS)
        self.squares = (vectors**2).sum(axis=1)
        points = vectors @ self.weights
        self.leaves, todo = [], [np.arange(len(ids))]
        while todo:
            rows = todo.pop()
            if len(rows) <= LEAF:
                self.leaves.append(rows)
                continue
            axis = np.ptp(points[rows], axis=0).argmax()
            half = np.argpartition(points[rows, axis], len(rows) // 2)
            todo += [rows[half[: len(rows) // 2]], rows[half[len(rows) // 2 :]]]
        self.low = np.stack([points[r].min(axis=0) for r in self.leaves])
        self.high = np.stack([points[r].max(axis=0) for r in self.leaves])

    def search(self, query_id: int, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = query @ self.weights
        reach = ((np.maximum(self.low - at, 0) + np.maximum(at - self.high, 0)) ** 2).sum(axis=1)
        order, square = np.argsort(reach), query @ query
        rows, near, step, done = np.zeros(0, np.int64), np.zeros(0), 2, 0
        while done < len(order):
            if len(near) > self.k and reach[order[done]] > self.bound * np.partition(near, self.k)[self.k]:
                break
            new = np.concatenate([self.leaves[i] for i in order[done : done + step]])
            rough = np.maximum(self.squares[new] + square - 2 * (self.vectors[new] @ query), 0)
            rows, near = np.concatenate((rows, new)), np.concatenate((near, rough))
            done, step = done + step, step * 2
        if len(near) > self.k + 1:  # the rough distances are off by rounding only
            rows = rows[near <= np.partition(near, self.k)[self.k] + 1e-9 * (square + self.squares.max())]
        rows = rows[self.ids[rows] != query_id]
        exact = np.sqrt(((self.vectors[rows] - query) ** 2).sum(axis=1))
        best = first_k(self.ids[rows], exact, self.k)
        return self.ids[rows][best], exact[best]


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest other vectors of each query by Euclidean distance."""
    rows = vectors.where(usable(vector) & F.exists(vector, lambda x: x != 0))
    rows = rows.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    return search_blocks(rows, is_query, k, lambda ids, matrix: ProjectedTree(ids, matrix, k), ascending=True)
