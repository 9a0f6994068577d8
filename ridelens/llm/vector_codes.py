"""Compress vectors to short codes: each part of a vector becomes the number of the nearest entry in a codebook.

Components are scaled to integers, so codes, codebooks and errors are the same
whatever the number of tasks. Codebooks start as the parts of the vectors with
the smallest ids and are refined in rounds: every part goes to its nearest
entry, and each entry becomes the rounded-down mean of its parts.

A part's distances to a few fixed pivots are computed once and stored. In each
round, the difference between a part's and an entry's distance to a pivot is a
lower bound of the distance between the two. Entries are tried in the order of
that bound until it exceeds the smallest distance found, which is computed
exactly, in integers. Only sums per entry leave the tasks.

Vectors that are null or hold null or non-finite components get no code. All
others must have one length, a multiple of the number of parts, and components
whose scaled size is below LARGEST; anything else is an error. Of equal distances, the lower entry
wins. An empty table has no codes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.llm.vector_blocks import usable
from ridelens.storage import materialize

PARTS, ENTRIES, ROUNDS, PIVOTS = 8, 16, 6, 4
#: Scaled components must be smaller than this, so that squared distances fit 64 bits.
LARGEST = 1 << 26
#: Relative slack for the rounding of stored pivot distances.
SLACK = 1e-5


@dataclass(frozen=True)
class Codebooks:
    """Entries by part, number and position in the part; and the pivots by part."""

    entries: np.ndarray
    pivots: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all integers in order, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distance of every row of ``a`` to every row of ``b``."""
    return np.sqrt(((a[:, None, :] - b[None]).astype(np.float64) ** 2).sum(axis=2))


def spread(entries: np.ndarray, count: int) -> np.ndarray:
    """``count`` of the entries, each the farthest from those taken before."""
    apart, taken = distances(entries, entries), [0]
    while len(taken) < min(count, len(entries)):
        taken.append(int(apart[taken].min(axis=0).argmax()))
    return entries[taken]


def nearest_entries(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest entry and its squared distance, ties to the lower entry."""
    own = distances(entries, pivots)
    bound = np.zeros((len(parts), len(entries)))
    for p in range(len(pivots)):
        gap = np.abs(to_pivots[:, p, None] - own[None, :, p]) - SLACK * (to_pivots[:, p, None] + own[None, :, p])
        np.maximum(bound, gap, out=bound)
    order, bound = np.argsort(bound, axis=1, kind="stable"), np.sort(bound, axis=1) ** 2
    best, code = np.full(len(parts), np.iinfo(np.int64).max), np.zeros(len(parts), np.int64)
    rows = np.arange(len(parts))
    for turn in range(len(entries)):
        rows = rows[bound[rows, turn] <= best[rows]]
        if not len(rows):
            break
        entry = order[rows, turn]
        found = ((parts[rows] - entries[entry]) ** 2).sum(axis=1)
        closer = (found < best[rows]) | ((found == best[rows]) & (entry < code[rows]))
        best[rows[closer]], code[rows[closer]] = found[closer], entry[closer]
    return code, best


def _matrix(column: pa.ListArray, rows: int) -> np.ndarray:
    """A column of equally long lists as (row, part, value)."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, PARTS, -1)


def assigned(batch: pa.RecordBatch, books: Codebooks) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(parts, their entries, squared distances) of a batch, each by row and part."""
    parts = _matrix(batch.column("parts"), batch.num_rows).astype(np.int64)
    far = _matrix(batch.column("to_pivots"), batch.num_rows).astype(np.float64)
    found = [nearest_entries(parts[:, p], far[:, p], books.entries[p], books.pivots[p]) for p in range(PARTS)]
    return parts, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add each part's distances to the pivots of its position."""
    schema = vectors.schema.simpleString()[7:-1] + ",to_pivots:array<float>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                parts = _matrix(batch.column("parts"), batch.num_rows)
                far = np.concatenate([distances(parts[:, p], pivots[p]) for p in range(PARTS)], axis=1).astype(np.float32)
                lists = pa.ListArray.from_arrays(np.arange(len(far) + 1, dtype=np.int32) * far.shape[1], pa.array(far.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "to_pivots"])

    return vectors.mapInArrow(run, schema)


def refined(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """One round: entries become the rounded-down means of their parts; unused entries stay."""
    shape = books.entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros(shape, np.int64), np.zeros(shape[:2], np.int64)
        for batch in batches:
            if batch.num_rows:
                parts, codes, _ = assigned(batch, books)
                for p in range(PARTS):
                    np.add.at(totals[p], codes[:, p], parts[:, p])
                    counts[p] += np.bincount(codes[:, p], minlength=shape[1])
        at = np.flatnonzero(np.repeat(counts.ravel(), shape[2]))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(totals.ravel()[at]), pa.array(counts.ravel()[at // shape[2]])], names=["at", "total", "used"])

    sums = vectors.mapInArrow(run, "at long, total long, used long").groupBy("at").agg(F.sum("total").alias("total"), F.sum("used").alias("used"))
    entries = books.entries.copy().ravel()
    for at, total, used in sums.collect():  # one row per integer of the codebooks
        entries[at] = total // used
    return Codebooks(entries.reshape(shape), books.pivots)


def coded(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """(id, label, code, error) of every vector: its entries as two hexadecimal digits each, and its squared distance."""
    label = vectors.schema["label"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, codes, errors = assigned(batch, books)
                names = [row.tobytes().hex() for row in codes.astype(np.uint8)]
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(names), pa.array(errors.sum(axis=1))], names=["id", "label", "code", "error"])

    return vectors.mapInArrow(run, f"id long, label {label}, code string, error long")


def integer_vectors(table: DataFrame, scale: int, row_id: str, vector: str, label: Column) -> DataFrame:
    """(id, label, parts) of all usable vectors, with rounded-down scaled components."""
    whole = F.transform(f"`{vector}`", lambda x: F.floor(x.cast("double") * scale))
    kept = table.where(usable(f"`{vector}`")).select(F.col(f"`{row_id}`").cast("long").alias("id"), label.alias("label"), whole.alias("parts"))
    size = F.when(F.size("parts") % PARTS != 0, F.raise_error(F.lit(f"vector lengths must be multiples of {PARTS}")))
    large = F.when(F.exists("parts", lambda x: F.abs(x) >= LARGEST), F.raise_error(F.lit(f"scaled components must be below {LARGEST}")))
    return kept.withColumn("parts", F.coalesce(size, large, F.col("parts").cast("array<int>")))


def vector_codes(table: DataFrame, scale: int = 4096, row_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> tuple[DataFrame, Codebooks]:
    """The (id, label, code, error) of every usable vector, and the codebooks that the codes refer to."""
    vectors = materialize(integer_vectors(table, scale, row_id, vector, F.col(f"`{label}`")), "integer-vectors")
    first = vectors.orderBy("id", "parts").limit(ENTRIES).select("parts").collect()
    if len({len(r.parts) for r in first}) > 1:
        raise ValueError("all vectors must have the same length")
    if not first:
        return vectors.select("id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), Codebooks(*2 * (np.zeros((PARTS, 0, 0), np.int64),))
    entries = np.array([r.parts for r in first], np.int64).reshape(len(first), PARTS, -1).swapaxes(0, 1)
    books = Codebooks(entries, np.stack([spread(e, PIVOTS) for e in entries]))
    vectors = materialize(with_pivot_distances(vectors, books.pivots), "pivot-distances")
    for _ in range(ROUNDS):
        books = refined(vectors, books)
    return coded(vectors, books), books
